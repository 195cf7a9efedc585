"""Running aggregates per key in the order of an order column.

A plain ``Window.partitionBy(keys).orderBy(order)`` puts every row of a key
into one task, so one hot key decides the run time. These operators split
each key's rows into blocks of the order column instead:

1. per ``(key, block)`` totals, a partial-then-final hash aggregate;
2. per block, the aggregate of all earlier blocks of the key, a window over
   the small totals table;
3. that offset enters each block as a leading row, and a running window over
   ``(key, block)`` produces the final value for every row.

No row of data is joined or collected; a hot key spreads over as many tasks
as it has blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, MapType, StructField, StructType

BLOCK = "_blk"
_IS_DATA = "_is_data"
_BORDERS = "_borders"
QUANTILES = 1000
BORDER_DIGITS = 5


def with_block(df: DataFrame, order: str, span: int | Column) -> DataFrame:
    """Add the block number of an integer order column: ``floor(order / span)``
    for a fixed width, else how many of the sorted borders in ``span`` lie at or
    below it, by its octal digits."""
    o = F.col(order)
    if isinstance(span, int):
        return df.withColumn(BLOCK, ((o - F.pmod(o, F.lit(span))) / F.lit(span)).cast("bigint"))
    df = df.withColumns({_BORDERS: span, BLOCK: F.lit(0)})
    for digit in reversed(range(BORDER_DIGITS)):  # one projection for each octal digit keeps the search in generated code
        digits = F
        for step in (value * 8**digit for value in range(7, 0, -1)):
            digits = digits.when(F.get(_BORDERS, F.col(BLOCK) + F.lit(step - 1)) <= o, F.lit(step))
        df = df.withColumn(BLOCK, F.col(BLOCK) + digits.otherwise(F.lit(0)))
    return df.withColumn(BLOCK, F.col(BLOCK).cast("bigint")).drop(_BORDERS)


def suggest_block_span(df: DataFrame, order: str, rows_per_block: int | None = None) -> Column:
    """Sorted block borders for :func:`running_aggregates` between which about
    equally many rows of ``df`` lie, however unevenly the order column is
    spread. They are a scalar subquery, evaluated once inside the query that
    uses it, so jobs stay lazy until an action.

    Without ``rows_per_block`` blocks hold about a quarter of the rows per
    core, kept between 16 thousand and 1 million rows: small inputs still
    spread over every core, and large ones get tasks of a million rows. The
    borders are approximate quantiles; where more blocks than ``QUANTILES`` are
    due, each stretch between two quantiles is cut into equal widths.
    """
    if rows_per_block is None:
        cores = max(1, df.sparkSession.sparkContext.defaultParallelism)
        rows = F.least(F.lit(1 << 20), F.greatest(F.lit(1 << 14), F.count(order) / F.lit(4 * cores)))
    else:
        rows = F.lit(rows_per_block)
    blocks = F.least(F.lit(8**BORDER_DIGITS - 1), F.greatest(F.lit(1), F.ceil(F.count(order) / rows))).cast("int")
    shares = ", ".join(f"{i / QUANTILES}D" for i in range(QUANTILES + 1))
    marks = F.expr(f"percentile_approx(`{order}`, array({shares}), {20 * QUANTILES})")
    stats = df.agg(marks.cast("array<bigint>").alias("marks"), blocks.alias("blocks"))
    every = F.greatest(F.lit(1), F.floor(F.lit(QUANTILES) / F.col("blocks"))).cast("int")
    parts = F.greatest(F.lit(1), F.floor(F.col("blocks") / F.lit(QUANTILES))).cast("int")

    def part(end: Column) -> Column:
        return F.call_function("div", end, parts)

    def cut(number: Column) -> Column:  # weighted means of both ends, which can't overflow
        low, high = F.get("marks", number), F.get("marks", F.least(number + every, F.lit(QUANTILES)))
        return F.transform(F.sequence(F.lit(0), parts - 1), lambda i: part(low) * (parts - i) + part(high) * i)

    borders = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(QUANTILES - 1), every), cut))
    return stats.select(F.coalesce(F.array_sort(F.array_distinct(borders)), F.array().cast("array<bigint>"))).scalar()


_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Mapping[str, tuple[str, Column]],
    block_span: int | Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add one running column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, value)`` where ``kind`` is
    ``"sum"``, ``"max"`` or ``"min"``; a count is the sum of an indicator.
    The value at a row covers the key's rows with order up to and including
    it; NULL values are ignored (a running sum over only NULLs is NULL).
    NULL keys form their own group; ``ties`` orders rows of equal ``order``. A streaming input keeps the running
    values per key in state (integer values only); ``block_span`` is then
    unused.
    """
    keys = list(keys)
    for kind, _ in aggs.values():
        if kind not in _AGGS:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    if df.isStreaming:
        from rivulet.streaming.dual import running_stream

        return running_stream(df, keys, order, aggs)
    vcols = {name: f"_v_{name}" for name in aggs}
    data = df.withColumns({vcols[n]: expr for n, (_, expr) in aggs.items()})
    data = with_block(data, order, block_span).withColumn(_IS_DATA, F.lit(1))

    totals = data.groupBy(*keys, BLOCK).agg(
        *[_AGGS[kind](vcols[n]).alias(vcols[n]) for n, (kind, _) in aggs.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        BLOCK,
        *[_AGGS[kind](vcols[n]).over(earlier).alias(vcols[n]) for n, (kind, _) in aggs.items()],
    )
    any_offset = None
    for n in aggs:
        cond = F.col(vcols[n]).isNotNull()
        any_offset = cond if any_offset is None else (any_offset | cond)
    offsets = offsets.where(any_offset).withColumn(_IS_DATA, F.lit(0))

    merged = data.unionByName(offsets, allowMissingColumns=True)
    upto = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(_IS_DATA, order, *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = merged.withColumns({n: _AGGS[kind](vcols[n]).over(upto) for n, (kind, _) in aggs.items()})
    return out.where(F.col(_IS_DATA) == 1).drop(BLOCK, _IS_DATA, *vcols.values())


def with_rows_before(df: DataFrame, keys: Sequence[str], place: str, before: int, rows_per_block: int = 1 << 17) -> tuple[DataFrame, WindowSpec, Column]:
    """Blocks in which every row has the ``before`` rows of its key ahead of it.

    ``place`` numbers each key's rows from 1. Returns the rows, in which the last
    ``before`` of each block also lead the next one, a window over each block in
    order, and a condition that holds for one copy of each row: apply it after
    using the window. A hot key spreads over as many tasks as it has blocks."""
    if before > rows_per_block:
        raise ValueError("a block must hold as many rows as are looked back on")
    at = F.col(place) - 1
    own = F.floor(at / rows_per_block)
    leads = at % rows_per_block >= rows_per_block - before
    blocks = F.when(leads, F.array(own, own + 1)).otherwise(F.array(own))
    window = Window.partitionBy(*keys, BLOCK).orderBy(place)
    return df.withColumn(BLOCK, F.explode(blocks)), window, F.col(BLOCK) == own


def running_value_counts(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    values: Sequence | None,
    block_span: int | Column,
    name: str = "counts",
) -> DataFrame:
    """For every row, a map from each value of ``value`` seen so far in the
    key (this row included) to its number of rows. ``values`` lists the
    distinct values that can occur, if they are few; each becomes one running
    count inside the same window, and entries still at zero are left out of the
    map. With None there may be any number of values: each block is scanned in
    order from the sum of all blocks before it.
    A streaming input keeps each key's map in state instead, and fails once
    a map holds more entries than ``values`` lists."""
    if values is None and not df.isStreaming:
        return _scanned_value_counts(df, list(keys), order, value, block_span, name)
    values = list(values)
    if df.isStreaming:
        from rivulet.streaming.dual import histogram_stream

        if len(keys) != 1:
            raise ValueError("a streaming histogram takes exactly one key column")
        out = histogram_stream(df, keys[0], order, value, len(values))
        return out.withColumnRenamed("counts", name)
    aggs = {
        f"_c{i}": ("sum", F.when(F.col(value) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        for i, v in enumerate(values)
    }
    out = running_aggregates(df, keys, order, aggs, block_span)
    value_type = df.schema[value].dataType.simpleString()
    counts = F.map_from_arrays(
        F.array(*[F.lit(v).cast(value_type) for v in values]),
        F.array(*[F.col(c) for c in aggs]),
    )
    return out.withColumn(name, F.map_filter(counts, lambda _, c: c > 0)).drop(*aggs)


def _scanned_value_counts(df: DataFrame, keys: list[str], order: str, value: str, block_span: int | Column, name: str) -> DataFrame:
    """The counts of :func:`running_value_counts` for any number of values. A
    leading row brings each block its starting map, so no row is joined and a
    task holds one map."""
    kind = MapType(df.schema[value].dataType, LongType(), False)
    data = with_block(df, order, block_span)
    group = F.struct(F.lit(0), *keys).alias("_key")  # never null, so null keys meet in joins
    totals = data.groupBy(*keys, BLOCK, value).agg(F.count("*").alias("_n")).select(group, *keys, BLOCK, value, "_n")
    blocks = totals.select("_key", *keys, BLOCK).distinct()
    seen = totals.where(F.col(value).isNotNull())
    grid = blocks.join(seen.select("_key", value).distinct(), "_key", "left")
    grid = grid.join(seen.select("_key", BLOCK, value, "_n"), ["_key", BLOCK, value], "left")
    earlier = Window.partitionBy("_key", value).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    entry = F.when(F.col("_before") > 0, F.struct(value, "_before"))
    starts = (
        grid.withColumn("_before", F.sum("_n").over(earlier))
        .groupBy(*keys, BLOCK)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("_start"))
    )
    rows = data.unionByName(starts, allowMissingColumns=True).withColumn("_at", F.col("_start").isNull())
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = rows.repartition(parts, *keys, BLOCK).sortWithinPartitions(*keys, BLOCK, "_at", order)
    kept, arrow_kind = df.columns, to_arrow_type(kind)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for batch in batches:
            taken, ends, found, numbers = [], [0], [], []

            def result() -> pa.RecordBatch:
                maps = pa.MapArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(found, arrow_kind.key_type), pa.array(numbers, pa.int64())
                )
                part = batch.select(kept).take(pa.array(taken, pa.int64()))
                return pa.RecordBatch.from_arrays([*part.columns, maps], [*kept, name])

            for at, (start, code) in enumerate(zip(batch.column("_start"), batch.column(value).to_pylist(), strict=True)):
                if start.is_valid:
                    counts = dict(start.as_py())
                    continue
                if code is not None:
                    counts[code] = counts.get(code, 0) + 1
                taken.append(at)
                found.extend(counts)
                numbers.extend(counts.values())
                ends.append(len(found))
                if len(found) > 1_000_000:  # large maps leave in small batches
                    yield result()
                    taken, ends, found, numbers = [], [0], [], []
            if taken:
                yield result()

    return rows.mapInArrow(scan, StructType([*df.schema.fields, StructField(name, kind)]))


def few_distinct_values(df: DataFrame, column: str, most: int = 64) -> list | None:
    """The distinct non-NULL values of a column, sorted, or None if there are
    more than ``most``."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().limit(most + 1).collect()
    return sorted(r[0] for r in rows) if len(rows) <= most else None


def distinct_values(df: DataFrame, column: str, limit: int | None = None) -> list:
    """The distinct non-NULL values of a low-cardinality column, sorted.

    Raises when there are more than ``limit``, if one is given, so a
    map-per-row operator does not grow without bound unnoticed.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    rows = (values if limit is None else values.limit(limit + 1)).collect()
    if limit is not None and len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(r[0] for r in rows)
