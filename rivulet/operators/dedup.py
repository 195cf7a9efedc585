"""Dropping repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_redelivered(df: DataFrame) -> DataFrame:
    """One row per repeated delivery, for inputs where rows sharing a key are
    identical copies.

    Project first: the shuffle then carries only the columns a job needs.
    Grouping on every projected column keeps a hash aggregate with no
    per-row buffers, where ``dropDuplicates(key)`` would carry the other
    columns through ``first()`` and, for strings, fall back to a sort-based
    aggregate.
    """
    return df.distinct()
