"""Strict and lenient parsing of integers and delimited fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: optional sign, then ASCII digits, nothing else. Spark's own
# cast would trim padding and accept it, so the shape is checked first. The
# end anchor is \z: Java's $ would also match before a final line break.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_integer(text: str | Column) -> Column:
    """True where ``text`` is a signed decimal that fits a 64-bit integer.

    NULL input gives false, so the result can be used directly in filters.
    """
    t = _col(text)
    shaped = t.rlike(PLAIN_INTEGER)
    return F.coalesce(shaped & t.try_cast("bigint").isNotNull(), F.lit(False))


def parse_long(text: str | Column, strict: bool = False) -> Column:
    """Parse ``text`` as a 64-bit integer.

    Lenient mode yields NULL for anything that is not a plain integer
    (padding, decimals, words, overflow). Strict mode raises an error on the
    first such value instead, for jobs that must not skip input silently.
    """
    t = _col(text)
    # The cast is NULL on overflow, so the shape check is the only guard.
    value = F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))
    if not strict:
        return value
    return F.when(
        is_plain_integer(t), t.try_cast("bigint")
    ).otherwise(
        F.raise_error(F.concat(F.lit("not a plain 64-bit integer: "), F.coalesce(t, F.lit("NULL"))))
    )


def split_keep_inner(text: str | Column, separator: str) -> Column:
    """Split on a literal single-character separator, dropping trailing empty
    pieces but keeping inner ones (``'a,,b,,'`` gives ``['a', '', 'b']``).

    An empty string, or one made only of separators, gives an empty array.
    """
    t = _col(text)
    sep = "\\" + separator if separator in r"\^$.|?*+()[]{}" else separator
    stripped = F.regexp_replace(t, f"(?:{sep})+\\z", "")
    return F.when(t.isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, sep, -1))


def field_at(text: str | Column, separator: str, index: int) -> Column:
    """Zero-based field ``index`` of ``text`` split by ``separator``, quotes
    ignored and trailing empty pieces dropped; NULL when there are too few."""
    return F.get(split_keep_inner(text, separator), index)
