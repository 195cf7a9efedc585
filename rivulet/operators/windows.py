"""Tumbling time windows, aligned to the epoch, as ``[start, end)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import join_group_facts


def with_window(df: DataFrame, ts: str, width: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of
    ``width`` (for example ``"5 seconds"``) that holds ``ts``."""
    w = F.window(ts, width)
    return df.withColumns({"window_start": w.start, "window_end": w.end})


def tumbling_sum(
    df: DataFrame, ts: str, width: str, value: str, keys: Sequence[str] = (), name: str = "total"
) -> DataFrame:
    """Sum of ``value`` per key and window; 0 where every value is NULL."""
    w = with_window(df, ts, width)
    return w.groupBy(*keys, "window_start", "window_end").agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    )


def tumbling_concat(
    df: DataFrame,
    ts: str,
    width: str,
    value: str,
    order: str,
    keys: Sequence[str] = (),
    separator: str = "->",
    name: str = "text",
) -> DataFrame:
    """The values of each key and window joined by ``separator`` in ``order``."""
    w = with_window(df, ts, width)
    sep = separator.replace("\\", "\\\\").replace("'", "\\'")
    text = F.expr(f"listagg(`{value}`, '{sep}') WITHIN GROUP (ORDER BY `{order}`)")
    return w.groupBy(*keys, "window_start", "window_end").agg(text.alias(name))


def latest_counts(
    df: DataFrame, groups: Sequence[str], order: str, item: str = "item", count: str = "count"
) -> DataFrame:
    """Each item's count from its latest row (by ``order``) within each group,
    with that row's order value; applied again to its own output it gives
    the same result, so partial results can be combined."""
    return df.groupBy(*groups, item).agg(F.max(order).alias(order), F.max_by(count, order).alias(count))


def counts_to_maps(
    latest: DataFrame, groups: Sequence[str], item: str = "item", count: str = "count", name: str = "counts"
) -> DataFrame:
    """Per group, every count minus the group's smallest, keeping results
    above zero, as one map (possibly empty).

    The minimum is found first (one row per group), so only the counts that
    survive the subtraction are gathered into a map; a group's long tail of
    items at the minimum never has to sit in one task's memory.
    """
    lowest = latest.groupBy(*groups).agg(F.min(count).alias("_lowest"))
    left = F.col(count) - F.col("_lowest")
    entry = F.when(left > 0, F.struct(F.col(item).alias("k"), left.alias("v")))  # NULLs are not gathered
    counts = F.map_from_entries(F.collect_list(entry)).alias(name)
    return join_group_facts(latest, lowest, groups).groupBy(*groups).agg(counts)


def last_count_maps(
    trace: DataFrame,
    ts: str,
    width: str,
    order: str,
    item: str = "item",
    count: str = "count",
    keys: Sequence[str] = (),
    name: str = "counts",
) -> DataFrame:
    """Window a summary trace: per key and window, each item's count from its
    latest trace row there, minus the smallest of those counts, keeping
    results above zero, as one map per window (possibly empty)."""
    groups = [*keys, "window_start", "window_end"]
    latest = latest_counts(with_window(trace, ts, width), groups, order, item, count)
    return counts_to_maps(latest, groups, item, count, name)


def with_arrival_time(df: DataFrame, name: str = "arrival_ts") -> DataFrame:
    """Stamp rows with the clock at processing: one value per micro-batch in a
    stream, or per query in a batch."""
    return df.withColumn(name, F.current_timestamp())

