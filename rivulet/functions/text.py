"""Word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that is not an ASCII letter, ASCII digit or underscore separates
# words, so accented and non-Latin letters split words too ("café" -> "caf").
WORD_SEPARATOR = "[^A-Za-z0-9_]+"


def tokens(text: str | Column, separator: str = WORD_SEPARATOR) -> Column:
    """Lower-case ``text`` and split it into non-empty word tokens.

    Only the first and last pieces of the split can be empty, when the text
    starts or ends with a separator; they are filtered out.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), separator), lambda w: w != "")
