"""Ordered scans: per-key state machines over rows sorted by an order column.

Rows are hash-partitioned by key and sorted by key and order inside each
partition, so every key's rows arrive as one contiguous run, possibly spread
over several Arrow batches. The scan keeps one key's state at a time and
resets it when the key changes, so no group ever has to fit in memory and
state crosses batch boundaries intact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _none_if_na(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


def key_runs(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[tuple, pd.DataFrame, int, int]]:
    """Split sorted batches into runs of equal key, in order: ``(key, batch,
    start, end)`` with the run's rows at ``batch.iloc[start:end]``.

    A run may continue in the next batch with the same key; consumers keep
    state across consecutive runs of one key. Consumers that emit rows
    gather positions per batch and slice the batch once.
    """
    keys = list(keys)
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        if not keys:
            yield (), pdf, 0, n
            continue
        change = np.zeros(n, dtype=bool)
        change[0] = True
        for c in keys:
            col = pdf[c]
            na = col.isna().to_numpy()
            vals = col.to_numpy()
            same = (vals[1:] == vals[:-1]) | (na[1:] & na[:-1])
            change[1:] |= ~same
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], n)
        columns = [pdf[c].tolist() for c in keys]
        for s, e in zip(starts.tolist(), ends.tolist()):
            yield tuple(_none_if_na(col[s]) for col in columns), pdf, s, e


def deal_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring each key's rows into one of ``spark.sql.shuffle.partitions``
    partitions, or all rows into one without keys.

    A fixed partition count: adaptive execution would coalesce the exchange by
    bytes, but a scan's cost is per-row Python work, so fewer, larger tasks
    would only lengthen it. Nor does it split or merge such partitions later,
    so keys stay together under broadcast joins.
    """
    if not keys:
        return df.repartition(1)
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    process: Callable[[Iterator[tuple[tuple, pd.DataFrame, int, int]]], Iterator[pd.DataFrame]],
    schema: str,
    dealt: bool = False,
) -> DataFrame:
    """Run ``process`` over each partition's key runs in ``order``.

    Without keys every row goes to a single task, which is inherent to a
    global ordered state machine; keyed scans spread keys over
    ``spark.sql.shuffle.partitions`` tasks. Rows that :func:`deal_by_key` has
    brought together (``dealt``) are not shuffled again.
    """
    keys = list(keys)
    orders = [order] if isinstance(order, str) else list(order)
    parted = (df if dealt else deal_by_key(df, keys)).sortWithinPartitions(*keys, *orders)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from process(key_runs(batches, keys))

    return parted.mapInPandas(run, schema)
