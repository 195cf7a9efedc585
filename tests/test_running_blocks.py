"""Blocks of equal row counts, and running maps with any number of values."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.running import BLOCK, running_value_counts, suggest_block_span, with_block


@pytest.mark.parametrize("ids", [[*range(2999), 2**62], [-(2**63), *range(2998), 2**63 - 1], [i**4 for i in range(3000)]])
def test_blocks_hold_equally_many_rows_however_ids_are_spread(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    sizes = with_block(rows, "id", suggest_block_span(rows, "id", rows_per_block=100)).groupBy(BLOCK).count().collect()
    assert len(sizes) >= 29 and max(r["count"] for r in sizes) <= 110


def test_more_blocks_than_quantiles(spark):
    rows = spark.range(50_000)
    blocks = with_block(rows, "id", suggest_block_span(rows, "id", rows_per_block=10))
    sizes = [r["count"] for r in blocks.groupBy(BLOCK).count().collect()]
    assert len(sizes) >= 4900 and max(sizes) <= 20
    moved = blocks.groupBy(BLOCK).agg(F.min("id").alias("a"), F.max("id").alias("b")).orderBy(BLOCK).collect()
    assert all(x.b < y.a for x, y in zip(moved[:-1], moved[1:]))


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_maps_with_many_values(spark, keys):
    numbers = random.Random(3)
    data = [(i, numbers.choice(["a", "b", None]), numbers.choice([None, *range(150)]), f"x{i}") for i in range(1500)]
    rows = spark.createDataFrame(data, "seq BIGINT, k STRING, code INT, other STRING").repartition(5)
    span = suggest_block_span(rows, "seq", rows_per_block=100)
    out = {r.seq: r for r in running_value_counts(rows, keys, "seq", "code", None, span).collect()}
    assert len(out) == len(data)
    seen: dict = {}
    for seq, key, code, other in data:
        counts = seen.setdefault(key if keys else 0, {})
        if code is not None:
            counts[code] = counts.get(code, 0) + 1
        assert (out[seq].k, out[seq].code, out[seq].other, out[seq].counts) == (key, code, other, counts)


def test_running_maps_with_ten_thousand_values(spark):
    rows = spark.range(10_050).select(F.col("id").alias("seq"), F.lit(1).alias("k"), (F.col("id") % 10_000).alias("code"))
    span = suggest_block_span(rows, "seq", rows_per_block=2000)
    out = running_value_counts(rows, ["k"], "seq", "code", None, span)
    wrong = F.expr("size(counts) <> least(seq + 1, 10000) or counts[code] <> if(seq < 10000, 1, 2)")
    assert out.agg(F.count("*"), F.count_if(wrong)).first() == (10_050, 0)
