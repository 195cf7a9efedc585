"""Misra-Gries frequent-item summaries.

A summary with parameter ``k`` holds at most ``k - 1`` counters. The update
rule for an item ``x``: an existing counter gains 1; otherwise, if fewer than
``k - 1`` counters exist, a new one starts at 1; otherwise every counter loses
1, zeros are removed, and ``x`` is not added. After ``n`` items every count
is a lower bound with ``true(x) - n/k <= count(x) <= true(x)``, so every item
more frequent than ``n/k`` survives (Misra and Gries, 1982).

Two families of operators are provided:

* **Parallel summaries** (:func:`frequent_items`): each partition builds an
  exact histogram of its rows with vectorised pandas and cuts it to ``k - 1``
  counters by subtracting the ``k``-th largest count; the partial summaries,
  never more than ``k - 1`` rows per partition and key, are then merged in a
  tree with the same bounded rule (Agarwal et al., "Mergeable Summaries",
  2012). Only counters cross the network, and no task sees all rows.
* **Ordered summaries** (:func:`frequent_items_trace`,
  :func:`frequent_items_final`): the exact sequential rule applied per key in
  the order of an order column, for jobs whose output is defined by that
  order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.joins import join_group_facts
from rivulet.operators.scan import ordered_scan


def misra_gries_update(counters: dict, x, capacity: int) -> None:
    """Apply the update rule for one item to ``counters`` in place.

    ``capacity`` is the number of counters, ``k - 1``.
    """
    if x in counters:
        counters[x] += 1
    elif len(counters) < capacity:
        counters[x] = 1
    else:
        for key in list(counters):
            v = counters[key] - 1
            if v:
                counters[key] = v
            else:
                del counters[key]


def summary_advance(items: list, counters: dict, capacity: int, trace: bool, offset: int = 0):
    """Apply the update rule to ``items`` in order.

    Returns ``(counters, positions, out_items, out_counts)``: the new
    counters and, with ``trace``, every live counter after each item with
    its position (``offset`` + index). Two counters (``k = 3``) run as two
    local slots, about three times faster than the dictionary form.
    """
    positions: list[int] = []
    out_items: list = []
    out_counts: list[int] = []
    if capacity == 2:
        slots = list(counters.items())
        a, ca = slots[0] if slots else (None, 0)
        b, cb = slots[1] if len(slots) > 1 else (None, 0)
        at, it_, ct = positions.append, out_items.append, out_counts.append
        for i, x in enumerate(items, offset):
            if ca and x == a:
                ca += 1
            elif cb and x == b:
                cb += 1
            elif not ca:
                a, ca = x, 1
            elif not cb:
                b, cb = x, 1
            else:
                ca -= 1
                cb -= 1
            if trace:
                if ca:
                    at(i)
                    it_(a)
                    ct(ca)
                if cb:
                    at(i)
                    it_(b)
                    ct(cb)
        new = {}
        if ca:
            new[a] = ca
        if cb:
            new[b] = cb
        return new, positions, out_items, out_counts
    for i, x in enumerate(items, offset):
        misra_gries_update(counters, x, capacity)
        if trace:
            for it, c in counters.items():
                positions.append(i)
                out_items.append(it)
                out_counts.append(c)
    return counters, positions, out_items, out_counts


def _type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


# ---------------------------------------------------------------------------
# Ordered summaries
# ---------------------------------------------------------------------------


def _trace_rows(keys: list[str], item: str, order: str, carry: list[str], capacity: int, final_only: bool):
    """Scan process for ordered summaries; state starts empty for every key."""
    return _summary_scan(keys, item, order, carry, capacity, final_only, seeded=False)


def _summary_scan(
    keys: list[str], item: str, order: str, carry: list[str], capacity: int, final_only: bool, seeded: bool
):
    """Scan process for ordered summaries. With ``seeded`` a run may start
    with rows flagged ``_is_data = 0`` that each hold one starting counter
    (``item`` and ``_seed``); see :mod:`rivulet.operators.replay`."""
    sentinel = object()
    emit_cols = [*keys, order, *carry]

    def process(runs) -> Iterator[pd.DataFrame]:
        current = sentinel
        counters: dict = {}
        finals: list[tuple] = []
        batch, items, idx, out_items, out_counts = None, None, [], [], []

        def flush():
            if idx:
                piece = batch[emit_cols].iloc[idx].reset_index(drop=True)
                piece[item] = out_items
                piece["count"] = np.asarray(out_counts, dtype=np.int64)
                return piece
            return None

        for key, pdf, start, end in runs:
            if pdf is not batch:
                if not final_only and batch is not None:
                    piece = flush()
                    if piece is not None:
                        yield piece
                batch, items = pdf, pdf[item].tolist()
                if seeded:
                    flags, seeds = pdf["_is_data"].tolist(), pdf["_seed"].tolist()
                idx, out_items, out_counts = [], [], []
            if key != current:
                if final_only and current is not sentinel:
                    finals.extend((*current[: len(keys)], it, c) for it, c in counters.items())
                current = key
                counters = {}
            if seeded:
                while start < end and flags[start] == 0:
                    counters[items[start]] = int(seeds[start])
                    start += 1
            counters, pos, its, cts = summary_advance(items[start:end], counters, capacity, not final_only, start)
            if not final_only:
                idx.extend(pos)
                out_items.extend(its)
                out_counts.extend(cts)
        if final_only:
            if current is not sentinel:
                finals.extend((*current[: len(keys)], it, c) for it, c in counters.items())
            if finals:
                yield pd.DataFrame(finals, columns=[*keys, item, "count"])
        elif batch is not None:
            piece = flush()
            if piece is not None:
                yield piece

    return process


def frequent_items_trace(
    df: DataFrame,
    item: str,
    order: str,
    k: int,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    block_rows: int | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Update a summary per key on each row, in ``order``, and emit every live
    counter after each update: ``(keys..., order, carry..., item, count)``.

    A row after which no counter is live emits nothing. Rows with a NULL item
    are skipped. ``order`` must be unique within a key. With ``block_rows``
    the keys' rows are replayed in parallel blocks of about that many rows
    (:mod:`rivulet.operators.replay`), with the same result; ``places`` may
    name a table with the same ``order`` values that is cheaper to read. A
    streaming input keeps each key's summary in state across micro-batches.
    """
    keys, carry = list(keys), list(carry)
    if df.isStreaming:
        from rivulet.streaming.dual import summary_stream

        return summary_stream(df, item, order, k, keys, carry, "trace")
    if block_rows:
        from rivulet.operators.replay import replay_summaries

        return replay_summaries(df, item, order, k, keys, block_rows, carry=carry, places=places)
    src = df.where(F.col(item).isNotNull()).select(*keys, order, *carry, item)
    fields = [f"`{c}` {_type_of(src, c)}" for c in [*keys, order, *carry, item]]
    schema = ", ".join([*fields, "count BIGINT"])
    return ordered_scan(src, keys, order, _trace_rows(keys, item, order, carry, k - 1, False), schema)


def frequent_items_final(
    df: DataFrame,
    item: str,
    order: str,
    k: int,
    keys: Sequence[str] = (),
    block_rows: int | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """The summary of each key after all its rows, in ``order``: one row per
    counter left, ``(keys..., item, count)``. Keys whose summary ends empty
    give no row. ``block_rows`` and ``places`` replay in parallel blocks as in
    :func:`frequent_items_trace`. On a stream, where there is no end, each
    key's whole summary is emitted as a map after every row instead:
    ``(keys..., order, counts)``."""
    keys = list(keys)
    if df.isStreaming:
        from rivulet.streaming.dual import summary_stream

        return summary_stream(df, item, order, k, keys, [], "summary")
    if block_rows:
        from rivulet.operators.replay import replay_summaries

        return replay_summaries(df, item, order, k, keys, block_rows, final_only=True, places=places)
    src = df.where(F.col(item).isNotNull()).select(*keys, order, item)
    fields = [f"`{c}` {_type_of(src, c)}" for c in [*keys, item]]
    schema = ", ".join([*fields, "count BIGINT"])
    return ordered_scan(src, keys, order, _trace_rows(keys, item, order, [], k - 1, True), schema)


# ---------------------------------------------------------------------------
# Parallel summaries
# ---------------------------------------------------------------------------


def bounded_reduce(pdf: pd.DataFrame, keys: list[str], item: str, count: str, k: int) -> pd.DataFrame:
    """Cut each key's counters to at most ``k - 1`` by subtracting the key's
    ``k``-th largest count (0 when it has fewer than ``k`` items) and keeping
    what stays positive. Applied to an exact histogram this yields a summary
    within the Misra-Gries bound."""
    if pdf.empty:
        return pdf
    asc = [True] * len(keys) + [False]
    pdf = pdf.sort_values([*keys, count], ascending=asc, kind="mergesort", na_position="first")
    values = pdf[count].to_numpy()
    if keys:
        grouper = [pdf[c] for c in keys]
        rank = pdf.groupby(grouper, dropna=False, sort=False).cumcount().to_numpy()
        kth = pd.Series(np.where(rank == k - 1, values, 0), index=pdf.index)
        cut = kth.groupby(grouper, dropna=False, sort=False).transform("max").to_numpy()
    else:
        cut = values[k - 1] if len(values) >= k else 0
    left = values - cut
    keep = left > 0
    out = pdf.loc[keep].copy()
    out[count] = left[keep]
    return out


def partial_summaries(
    df: DataFrame, item: str, k: int, keys: Sequence[str] = (), max_groups: int = 1_000_000
) -> DataFrame:
    """One bounded summary per partition and key: ``(keys..., item, count,
    part)``, where ``part`` is the partition that built it.

    Each Arrow batch is counted with a vectorised group-by; batch counts are
    combined exactly while they fit ``max_groups`` distinct entries and cut
    to ``k - 1`` per key when they do not, which keeps memory bounded and
    the error within the bound.
    """
    keys = list(keys)
    src = df.where(F.col(item).isNotNull()).select(*keys, item)
    group_cols = [*keys, item]
    fields = [f"`{c}` {_type_of(src, c)}" for c in group_cols]
    schema = ", ".join([*fields, "count BIGINT", "part INT"])

    def combine(frames: list[pd.DataFrame]) -> pd.DataFrame:
        if len(frames) == 1:
            return frames[0]
        both = pd.concat(frames, ignore_index=True)
        return both.groupby(group_cols, dropna=False, sort=False)["count"].sum().reset_index()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        pending_rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            counted = pdf.groupby(group_cols, dropna=False, sort=False).size().rename("count").reset_index()
            pending.append(counted)
            pending_rows += len(counted)
            if pending_rows > max_groups:
                acc = combine(pending)
                if len(acc) > max_groups // 2:
                    acc = bounded_reduce(acc, keys, item, "count", k)
                pending, pending_rows = [acc], len(acc)
        if not pending:
            return
        acc = bounded_reduce(combine(pending), keys, item, "count", k)
        if acc.empty:
            return
        acc["count"] = acc["count"].astype(np.int64)
        acc["part"] = np.int32(TaskContext.get().partitionId())
        yield acc[[*group_cols, "count", "part"]]

    return src.mapInPandas(run, schema)


def merge_summaries(
    summaries: DataFrame,
    k: int | str | Column | None = None,
    keys: Sequence[str] = (),
    item: str = "item",
    count: str = "count",
    mode: str = "bounded",
) -> DataFrame:
    """Merge summaries that share ``keys``: add counters per item, subtract a
    cut from every total and keep totals above zero.

    ``mode="bounded"`` cuts by the ``k``-th largest total (0 with fewer than
    ``k`` items), which keeps at most ``k - 1`` items and the ``n/k`` error
    bound; it is associative enough to merge in a tree. ``mode="subtract_min"``
    cuts by the smallest total, a single-step merge that ignores ``k``: it can
    keep more than ``k - 1`` items and drops items that tie for the minimum.
    ``k`` may be one of ``keys`` when groups carry their own ``k``. No task
    gathers a group's totals, however many summaries the group has.
    """
    keys = list(keys)
    totals = summaries.groupBy(*keys, item).agg(F.sum(count).alias(count))
    if not keys:
        return _merge_global(totals, k, item, count, mode)
    if mode == "subtract_min":
        cuts = totals.groupBy(*keys).agg(F.min(count).alias("_cut"))
    elif mode == "bounded":
        if k is None:
            raise ValueError("bounded merge needs k")
        k = F.lit(k) if isinstance(k, int) else F.col(k) if isinstance(k, str) else k
        cuts = _kth_largest(totals, k, keys, item, count)
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    left = F.col(count) - F.coalesce("_cut", F.lit(0))
    return join_group_facts(totals, cuts, keys).withColumn(count, left).where(F.col(count) > 0).drop("_cut")


def _kth_largest(totals: DataFrame, k: Column, keys: list[str], item: str, count: str) -> DataFrame:
    """``(keys..., _cut)``: the ``k``-th largest total of each group that has
    so many, found among the ``k`` largest of each of its hash buckets."""
    buckets = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    largest = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(count)))
    dealt = totals.withColumn("_bucket", F.pmod(F.xxhash64(item), F.lit(buckets)))
    few = dealt.withColumn("_rank", largest(*keys, "_bucket")).where(F.col("_rank") <= k)
    return few.withColumn("_rank", largest(*keys)).where(F.col("_rank") == k).select(*keys, F.col(count).alias("_cut"))


def _merge_level(summaries: DataFrame, k: int | Column, keys: list[str], item: str) -> DataFrame:
    """Bounded merge of a few summaries per group in one window, for the
    levels of a merge tree, whose fan-in bounds each group."""
    if not keys:
        return merge_summaries(summaries, k, keys, item)
    group = Window.partitionBy(*keys)
    totals = summaries.groupBy(*keys, item).agg(F.sum("count").alias("count"))
    ranked = totals.withColumn("_rank", F.row_number().over(group.orderBy(F.desc("count"), F.asc(item))))
    cut = F.coalesce(F.max(F.when(F.col("_rank") == k, F.col("count"))).over(group), F.lit(0))
    return ranked.withColumn("count", F.col("count") - cut).where(F.col("count") > 0).drop("_rank")


def merge_in_stages(
    summaries: DataFrame, k: int | str, keys: Sequence[str], summary: str, item: str = "item", fanin: int = 64
) -> DataFrame:
    """Merge the summaries named by ``summary`` into one per group of ``keys``,
    about ``fanin`` at a time: ``(keys..., item, count)``.

    Every stage keeps at most ``k - 1`` counters of what it merges and the
    ``n/k`` error bound, whatever is merged with what. ``k`` may be a column
    of ``keys``.
    """
    k = F.lit(k) if isinstance(k, int) else F.col(k)
    parts = summaries.select(summary).distinct().count()
    level = summaries.select(*keys, item, "count", F.xxhash64(summary).alias("part"))
    while parts > 1:
        parts = math.ceil(parts / fanin)
        level = _merge_level(level.withColumn("part", F.pmod("part", F.lit(parts))), k, [*keys, "part"], item)
    return _merge_level(level.drop("part"), k, list(keys), item)


def _merge_global(totals: DataFrame, k, item: str, count: str, mode: str) -> DataFrame:
    """Merge without keys: the cut is a scalar subquery over the totals (a
    distributed top-``k`` for the bounded mode), so no single task has to
    hold every total however many summaries are merged."""
    if mode == "subtract_min":
        cut = totals.agg(F.min(count)).scalar()
    elif mode == "bounded":
        if not isinstance(k, int):
            raise ValueError("a merge without keys needs an integer k")
        top = totals.orderBy(F.desc(count), F.asc(item)).limit(k)
        cut = top.agg(F.when(F.count(F.lit(1)) == k, F.min(count)).otherwise(F.lit(0))).scalar()
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    return totals.withColumn(count, F.col(count) - cut).where(F.col(count) > 0)


def frequent_items(
    df: DataFrame, item: str, k: int, keys: Sequence[str] = (), fanin: int = 256, partitions: int | None = None
) -> DataFrame:
    """Frequent items per key with at most ``k - 1`` counters each:
    ``(keys..., item, count)`` with ``true - n/k <= count <= true``, and every
    item above ``n/k`` present. Summaries are built per partition and merged
    in a tree of fan-in ``fanin``, so the final merge sees a bounded number of
    counters however many partitions the input has.

    ``partitions`` bounds the number of input partitions (by default the
    session's shuffle partitions or default parallelism, whichever is larger,
    which holds for any input coming out of a shuffle). It only shapes the
    tree; any tree gives a summary within the bound. Counting partitions
    exactly would run the upstream stages of an adaptive plan twice.
    """
    keys = list(keys)
    partials = partial_summaries(df, item, k, keys)
    spark = df.sparkSession
    if partitions is None:
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        partitions = max(shuffle, spark.sparkContext.defaultParallelism)
    level, parts = partials, max(1, partitions)
    while parts > fanin:
        level = level.withColumn("part", F.floor(F.col("part") / fanin).cast("int"))
        level = _merge_level(level, k, [*keys, "part"], item)
        parts = math.ceil(parts / fanin)
    return _merge_level(level.drop("part"), k, keys, item)


def rank_summary(
    summary: DataFrame, keys: Sequence[str] = (), item: str = "item", count: str = "count", rank: str = "rank"
) -> DataFrame:
    """Number the items of each summary 1, 2, ... by count descending; ties go
    to the smaller item (code-point order for strings)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(count), F.asc(item))
    return summary.withColumn(rank, F.row_number().over(w))


def summary_to_map(
    summary: DataFrame, keys: Sequence[str], item: str = "item", count: str = "count", name: str = "counts", *also: Column
) -> DataFrame:
    """One row per summary with its counters as an item-to-count map, followed
    by the aggregates ``also``. Items must be unique within a summary."""
    counts = F.map_from_entries(F.collect_list(F.struct(F.col(item), F.col(count))))
    return summary.groupBy(*keys).agg(counts.alias(name), *also)
