"""Column expressions shared by the operators.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from rivulet.functions.parsing import (
    field_at,
    is_plain_integer,
    parse_long,
    split_keep_inner,
)
from rivulet.functions.text import WORD_SEPARATOR, tokens
from rivulet.functions.csv import csv_fields, csv_quote, split_set

__all__ = [
    "WORD_SEPARATOR",
    "csv_fields",
    "csv_quote",
    "field_at",
    "is_plain_integer",
    "parse_long",
    "split_keep_inner",
    "split_set",
    "tokens",
]
