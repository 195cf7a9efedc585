"""The day-by-day summary store: within the bound after all days, and a
rerun of merged days leaves it unchanged."""

import random
import tempfile
from collections import Counter

import pytest

from rivulet.operators.frequent import merge_in_stages
from rivulet.plans import items
from tests import brute
from tests.helpers import tables_dir


def _as_dict(df):
    return {(r.source, r.item): r["count"] for r in df.collect()}


def test_upsert_is_within_bound_and_idempotent(spark):
    d = tables_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="summary-store-")
    first = _as_dict(items.upsert_source_summaries(spark, d, store_dir=store))
    v = brute.valid_items(d)
    for source, g in v.groupby("source"):
        exact = Counter(g.item.tolist())
        n = sum(exact.values())
        got = {item: c for (s, item), c in first.items() if s == source}
        assert len(got) <= 99
        for item, c in got.items():
            assert exact[item] - n / 100 <= c <= exact[item]
        for item, t in exact.items():
            if t > n / 100:
                assert item in got
    again = _as_dict(items.upsert_source_summaries(spark, d, store_dir=store))
    assert again == first


def test_days_merge_in_order_and_skip_repeats(spark):
    from pyspark.sql import functions as F

    d = tables_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="summary-store-")
    days = [
        r.day
        for r in items.item_lines(spark, d).select(F.window("ts", "1 day").start.alias("day")).distinct().orderBy("day").collect()
    ]
    items.upsert_source_summaries(spark, d, store_dir=store, days=days[:2])
    partial = _as_dict(items.upsert_source_summaries(spark, d, store_dir=store, days=days[1:2]))
    assert partial == _as_dict(items.upsert_source_summaries(spark, d, store_dir=store, days=days[:2]))
    full = _as_dict(items.upsert_source_summaries(spark, d, store_dir=store))
    fresh = _as_dict(items.upsert_source_summaries(spark, d, store_dir=tempfile.mkdtemp(prefix="summary-store-")))
    assert full == fresh


def test_stream_can_fail_on_older_rows(spark, tmp_path):
    """With on_late='fail', a row older than its feed's progress stops the
    stream instead of being dropped."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from rivulet.plans import streams

    # Made-up item lines for the test: the second file goes back in seq.
    schema = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("source", pa.string()), ("line", pa.string())])
    t0 = 1_772_409_600_000_000
    first = pa.table({"seq": [10, 20], "ts": [t0, t0 + 1], "source": ["f", "f"], "line": ["1", "2"]}, schema=schema)
    late = pa.table({"seq": [5], "ts": [t0 + 2], "source": ["f"], "line": ["3"]}, schema=schema)
    pq.write_table(first, tmp_path / "a.parquet")
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.frequent_items_trace_stream(spark, str(tmp_path), work, glob="*.parquet", on_late="fail")
    pq.write_table(late, tmp_path / "b.parquet")
    with pytest.raises(Exception):
        streams.frequent_items_trace_stream(spark, str(tmp_path), work, glob="*.parquet", on_late="fail")
    dropped = streams.frequent_items_trace_stream(spark, str(tmp_path), tempfile.mkdtemp(prefix="stream-work-"), glob="*.parquet")
    assert dropped.count() >= 2


@pytest.mark.parametrize("fanin", [2, 64])
def test_merging_in_stages_keeps_the_bound(spark, fanin):
    numbers = random.Random(3)
    rows = [(k, s, f"i{i}", numbers.randrange(1, 900 // (i + 1))) for k in (3, 5) for s in range(20) for i in range(k - 1 + s % 3)]
    summaries = spark.createDataFrame(rows, "k int, summary long, item string, count long")
    merged = merge_in_stages(summaries, "k", ["k"], "summary", fanin=fanin).collect()
    for k in (3, 5):
        totals = Counter()
        for own, _, item, count in rows:
            totals[item] += count * (own == k)
        n = sum(totals.values())
        kept = {r["item"]: r["count"] for r in merged if r["k"] == k}
        assert len(kept) < k and all(totals[i] - n / k <= c <= totals[i] for i, c in kept.items())
        assert all(i in kept for i, total in totals.items() if total > n / k)
