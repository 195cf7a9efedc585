"""Readings and probes sharing one stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import running_aggregates


def is_reading(kind: str, reading: str, reading_kind: int = 0) -> Column:
    return (F.col(kind) == F.lit(reading_kind)) & F.col(reading).isNotNull()


def running_reading_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    kind: str,
    reading: str,
    block_span: int | Column,
    reading_kind: int = 0,
) -> DataFrame:
    """Add ``reading_count`` (readings so far, from 0) and ``max_reading``
    (largest so far, NULL before the first) to every row. Only rows of
    ``reading_kind`` with a value are readings; others leave both unchanged."""
    r = is_reading(kind, reading, reading_kind)
    out = running_aggregates(
        df,
        keys,
        order,
        {
            "reading_count": ("sum", F.when(r, F.lit(1)).otherwise(F.lit(0)).cast("bigint")),
            "max_reading": ("max", F.when(r, F.col(reading))),
        },
        block_span,
    )
    return out.withColumn("reading_count", F.coalesce("reading_count", F.lit(0)).cast("bigint"))


def answer_probes(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    kind: str,
    reading: str,
    block_span: int | Column,
    reading_kind: int = 0,
    max_kind: int = 1,
    count_kind: int = 2,
) -> DataFrame:
    """Answer each probe row from the readings before it in its key: a
    ``max_kind`` probe gets the largest reading (NULL if none), a
    ``count_kind`` probe the number of readings (0 if none). A probe's own
    value is ignored and state is never reset. Other kinds produce nothing.

    The running state is computed over all rows first and probes are picked
    out only afterwards, so readings between probes are never lost. A
    streaming input keeps ``(count, max)`` per key in state and emits
    ``key, order, kind, answer``.
    """
    if df.isStreaming:
        from rivulet.streaming.dual import probe_stream

        if len(keys) != 1:
            raise ValueError("streaming probes take exactly one key column")
        return probe_stream(
            df, keys[0], order, kind, reading, reading_kind=reading_kind, max_kind=max_kind, count_kind=count_kind
        )
    stats = running_reading_stats(df, keys, order, kind, reading, block_span, reading_kind)
    probes = stats.where(F.col(kind).isin(max_kind, count_kind))
    answer = F.when(F.col(kind) == max_kind, F.col("max_reading").cast("bigint")).otherwise(F.col("reading_count"))
    return probes.withColumn("answer", answer)
