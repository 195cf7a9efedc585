"""CSV fields of a single line, parsed inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.parsing import split_keep_inner

# One CSV field: a comma, then either a double-quoted run (a doubled quote
# inside stands for one quote) or any run of non-commas. The line gets a
# leading comma first, so every match is non-empty and a line of n commas has
# n + 1 fields; an empty line has one empty field. Possessive repeats keep long
# quoted fields from using up the stack.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_fields(line: str | Column) -> Column:
    """The fields of a comma-separated line, with quotes removed.

    ``1,"Heat, The",Action`` gives ``['1', 'Heat, The', 'Action']``. The
    number of elements is the number of fields on the line, so short and long
    rows can be told apart (an empty last field still counts).
    """
    t = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def split_set(text: str | Column, separator: str = "|") -> Column:
    """Split into a set: trailing empty pieces removed, inner ones kept,
    duplicates removed, sorted ascending by code point. Case and spaces are
    kept, so ``'Action '`` and ``'action'`` differ from ``'Action'``."""
    return F.array_sort(F.array_distinct(split_keep_inner(text, separator)))


def csv_quote(field: str | Column) -> Column:
    """A field as CSV text: double-quoted, with quotes doubled, when it holds
    a comma, a quote or a line break; as it is otherwise."""
    f = F.col(field) if isinstance(field, str) else field
    needs = f.contains(",") | f.contains('"') | f.contains("\n") | f.contains("\r")
    quoted = F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(f)
