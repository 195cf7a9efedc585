"""Frequent-item jobs over the item, edit and text tables, checked against a
row-by-row replay of the update rule (ordered jobs) or against exact counts
and the n/k error bound (parallel jobs)."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from rivulet.plans import edits, items, words
from tests import brute
from tests.helpers import spark_rows, tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    ("job", "table"),
    [(items.frequent_items_trace_by_source, "item_lines"), (items.frequent_items_trace_dominant_item, "hot_item_lines")],
)
def test_trace_by_source_replays_rule(spark, scale, job, table):
    d = tables_dir(scale)
    v = brute.valid_items(d, table)
    want = []
    for source, g in v.groupby("source"):
        for seq, ts, item, n in brute.trace(zip(g.seq, g.ts, g.item), 3):
            want.append((source, seq, ts.to_pydatetime(), item, n))
    got = [tuple(r) for r in job(spark, d).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_final_summary_by_source(spark, scale):
    d = tables_dir(scale)
    v = brute.valid_items(d)
    want = []
    for source, g in v.groupby("source"):
        want += [(source, it, n) for it, n in brute.final(g.item, 3).items()]
    got = [tuple(r) for r in items.frequent_items_by_key(spark, d).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_windowed_last_counts_by_source(spark, scale):
    d = tables_dir(scale)
    v = brute.valid_items(d)
    last = defaultdict(dict)
    for source, g in v.groupby("source"):
        for seq, ts, item, n in brute.trace(zip(g.seq, g.ts, g.item), 3):
            w = brute.window_start(ts, 3600)
            prev = last[(source, w)].get(item)
            if prev is None or prev[0] < seq:
                last[(source, w)][item] = (seq, n)
    want = []
    for (source, w), m in last.items():
        low = min(n for _, n in m.values())
        counts = {it: n - low for it, (_, n) in m.items() if n - low > 0}
        want.append((source, w.to_pydatetime(), tuple(sorted(counts.items()))))
    got = [
        (r.source, r.window_start, tuple(sorted(r.counts.items())))
        for r in items.windowed_frequent_items_by_source(spark, d).collect()
    ]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_summary_per_window(spark, scale):
    d = tables_dir(scale)
    v = brute.valid_items(d)
    v["w"] = [brute.window_start(t, 3600) for t in v.ts]
    want = []
    for w, g in v.groupby("w"):
        want += [(w.to_pydatetime(), it, n) for it, n in brute.final(g.item, 3).items()]
    got = [(r.window_start, r.item, r["count"]) for r in items.frequent_items_per_window(spark, d).collect()]
    assert sorted(got) == sorted(want)


def _bounded_merge(totals: dict, k: int) -> dict:
    ranked = sorted(totals.values(), reverse=True)
    cut = ranked[k - 1] if len(ranked) >= k else 0
    return {it: n - cut for it, n in totals.items() if n - cut > 0}


@pytest.mark.parametrize("scale", SCALES)
def test_sharded_summary(spark, scale):
    d = tables_dir(scale)
    v = brute.valid_items(d)
    size = 5000
    totals = Counter()
    for i in range(0, len(v), size):
        totals.update(brute.final(v.item.iloc[i : i + size], 100))
    want = _bounded_merge(totals, 100)
    got = {r.item: r["count"] for r in items.sharded_frequent_items(spark, d, shard_size=size).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_two_feed_merge(spark, scale):
    d = tables_dir(scale)
    v = brute.valid_items(d)
    totals = Counter()
    for feed in ("feed-00", "feed-01"):
        totals.update(brute.final(v[v.source == feed].item, 5))
    low = min(totals.values()) if totals else 0
    kept = {it: n - low for it, n in totals.items() if n - low > 0}
    ranked = sorted(kept.items(), key=lambda p: (-p[1], p[0]))
    want = [(it, n, i + 1) for i, (it, n) in enumerate(ranked)]
    got = sorted(tuple(r) for r in items.two_source_summary_merge(spark, d).collect())
    assert got == sorted(want)


def _check_bound(got: dict, exact: Counter, k: int):
    n = sum(exact.values())
    assert len(got) <= k - 1
    for it, c in got.items():
        assert exact[it] - n / k <= c <= exact[it], (it, c, exact[it])
    for it, t in exact.items():
        if t > n / k:
            assert it in got, (it, t, n)


@pytest.mark.parametrize("scale", SCALES)
def test_parallel_frequent_items_bound(spark, scale):
    d = tables_dir(scale)
    v = brute.valid_items(d)
    exact = Counter(v.item.tolist())
    got = {r.item: r["count"] for r in items.frequent_items_all(spark, d).collect()}
    _check_bound(got, exact, 100)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_items_by_source_bound(spark, scale):
    d = tables_dir(scale)
    v = brute.valid_items(d)
    rows = items.frequent_items_by_source(spark, d).collect()
    for source, g in v.groupby("source"):
        got = {r.item: r["count"] for r in rows if r.source == source}
        _check_bound(got, Counter(g.item.tolist()), 100)


def test_bound_holds_with_many_partitions(spark):
    """Split the same rows over many partitions and a two-level merge tree."""
    from rivulet.operators.frequent import frequent_items

    d = tables_dir("sf0.01")
    v = brute.valid_items(d)
    exact = Counter(v.item.tolist())
    df = items.valid_items(items.item_lines(spark, d), ("seq",)).repartition(64)
    got = {r.item: r["count"] for r in frequent_items(df, "item", 100, fanin=8, partitions=64).collect()}
    _check_bound(got, exact, 100)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_editors_bound(spark, scale):
    d = tables_dir(scale)
    e = pd.read_parquet(f"{d}/edit_events.parquet").drop_duplicates("edit_id")
    exact = Counter(e.user.dropna().tolist())
    got = {r.user: r["count"] for r in edits.frequent_editors(spark, d).collect()}
    _check_bound(got, exact, 50)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_pages_per_window_bound(spark, scale):
    d = tables_dir(scale)
    e = pd.read_parquet(f"{d}/edit_events.parquet").drop_duplicates("edit_id")
    e["w"] = [brute.window_start(t.tz_convert("UTC").tz_localize(None), 3600) for t in e.ts]
    rows = edits.frequent_pages_per_window(spark, d).collect()
    by_window = defaultdict(dict)
    for r in rows:
        by_window[pd.Timestamp(r.window_start)][r.title] = r["count"]
    for w, g in e.groupby("w"):
        _check_bound(by_window.get(w, {}), Counter(g.title.tolist()), 20)


@pytest.mark.parametrize("scale", SCALES)
def test_word_frequent_items_bound(spark, scale):
    import re

    d = tables_dir(scale)
    t = pd.read_parquet(f"{d}/text_lines.parquet").drop_duplicates("line_id")
    exact = Counter(w for line in t.line for w in re.split(r"[^A-Za-z0-9_]+", line.lower()) if w)
    got = {r.word: r["count"] for r in words.word_frequent_items(spark, d).collect()}
    _check_bound(got, exact, 100)


@pytest.mark.parametrize("span", [200, 3_000])
def test_parallel_replay_equals_sequential_rule(spark, span):
    """Blocks replayed in parallel give the row-by-row result, per feed and
    for the whole stream, as traces and as final summaries."""
    from rivulet.operators.frequent import frequent_items_final, frequent_items_trace

    d = tables_dir("odd")
    v = brute.valid_items(d)
    df = items.valid_items(items.item_lines(spark, d))
    want_trace = []
    for source, g in v.groupby("source"):
        want_trace += [(source, seq, item, n) for seq, _, item, n in brute.trace(zip(g.seq, g.ts, g.item), 3)]
    got = frequent_items_trace(df, "item", "seq", 3, keys=["source"], block_rows=span)
    assert sorted((r.source, r.seq, r.item, r["count"]) for r in got.collect()) == sorted(want_trace)

    want_global = brute.final(v.item, 3)
    got_global = frequent_items_final(df, "item", "seq", 3, block_rows=span).collect()
    assert {r.item: r["count"] for r in got_global} == want_global

    global_trace = frequent_items_trace(df, "item", "seq", 3, block_rows=span).collect()
    want = [(seq, item, n) for seq, _, item, n in brute.trace(zip(v.seq, v.ts, v.item), 3)]
    assert sorted((r.seq, r.item, r["count"]) for r in global_trace) == sorted(want)


@pytest.mark.parametrize("table,least", [("item_lines", 1.0), ("hot_item_lines", 0.6)])
def test_blocks_find_the_true_summary(spark, table, least):
    """Nearly all blocks know the summary at their end from a guess, so that
    feeds spread over tasks; true starts are those of an ordered pass."""
    from rivulet.operators import replay

    rows = items.valid_items(items.read_table(spark, tables_dir("sf0.1"), table), ("seq", "source"))
    blocks = replay.numbered_blocks(rows, ["source"], "seq", 3, 9_000)
    starts = replay.block_starts(blocks, "item", "seq", 3, ["source"], 512).toPandas()
    assert starts.groupby("source").size().max() >= 3
    assert (starts[replay.SEGMENT] == starts[replay.BLOCK]).mean() >= least


@pytest.mark.parametrize("rows", [500, 2000])
def test_dominant_items_replay_in_blocks(spark, rows):
    d = tables_dir("sf0.01")
    whole = items.frequent_items_trace_dominant_item(spark, d)
    assert spark_rows(items.frequent_items_trace_dominant_item(spark, d, replay_rows_per_block=rows)) == spark_rows(whole)


def test_jobs_replay_in_blocks_on_request(spark):
    d = tables_dir("sf0.01")
    plain = sorted(tuple(r) for r in items.frequent_items_by_key(spark, d).collect())
    blocks = sorted(tuple(r) for r in items.frequent_items_by_key(spark, d, replay_rows_per_block=3000).collect())
    assert plain == blocks


@pytest.mark.parametrize("scale", SCALES)
def test_error_report_shows_every_item_within_bound(spark, scale):
    d = tables_dir(scale)
    rows = items.frequent_items_error(spark, d).collect()
    v = brute.valid_items(d)
    exact = Counter(v.item.tolist())
    n = sum(exact.values())
    assert rows and all(r.within_bound for r in rows)
    assert all(r.exact == exact[r.item] for r in rows)
    assert {r.item for r in rows} >= {it for it, t in exact.items() if t > n / 100}


def _shuffled_rows(df) -> int:
    """Rows written by the shuffles of a query that has run."""

    def written(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "ReusedExchangeExec":
            return 0
        if kind == "AdaptiveSparkPlanExec":
            return written(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(written(children.apply(i)) for i in range(children.size()))

    return written(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("job", [items.frequent_items_per_window, items.frequent_items_trace_by_source])
def test_ordered_summaries_shuffle_rows_twice(spark, job):
    """Rows cross the network to drop repeated deliveries, and once more to
    meet their window, feed or block, in which they are then read in place."""
    d = tables_dir("sf0.01")
    found = job(spark, d, replay_rows_per_block=3_000)
    found.collect()
    assert _shuffled_rows(found) < 2.5 * len(brute.valid_items(d))


def test_blocks_keep_null_keys_and_odd_rows(spark):
    """A long feed without a name is cut like any other, and short feeds, null
    items and orders that start below zero change nothing."""
    from rivulet.operators.frequent import frequent_items_final, frequent_items_trace

    rng = np.random.default_rng(5)
    feeds = rng.choice(np.array([None, None, "long", "short"], dtype=object), 2_000, p=[0.3, 0.3, 0.38, 0.02])
    rows = [(f, int(at) - 900, int(x) if x else None) for at, (f, x) in enumerate(zip(feeds, rng.integers(0, 9, 2_000)))]
    df = spark.createDataFrame(rows, "feed STRING, seq BIGINT, item BIGINT")
    for job in (frequent_items_trace, frequent_items_final):
        whole = spark_rows(job(df, "item", "seq", 3, keys=["feed"]))
        assert spark_rows(job(df, "item", "seq", 3, keys=["feed"], block_rows=200)) == whole


def test_block_borders_come_from_any_table_with_the_order(spark):
    """Borders may lie where the order of a larger table, with repeats and
    other rows, puts them: summaries stay the same."""
    from rivulet.operators.frequent import frequent_items_final, frequent_items_trace

    df = spark.range(2_000).selectExpr("id AS seq", "id % 3 = 0 AS feed", "pmod(hash(id), 7) AS item")
    places = spark.range(-500, 1_500).selectExpr("id AS seq").union(spark.range(900).selectExpr("7L AS seq"))
    for job in (frequent_items_trace, frequent_items_final):
        whole = spark_rows(job(df, "item", "seq", 3, keys=["feed"]))
        assert spark_rows(job(df, "item", "seq", 3, keys=["feed"], block_rows=200, places=places)) == whole


def test_windows_by_source_replay_in_blocks(spark, monkeypatch):
    """Feeds cut into blocks give the same window maps, and their rows are
    shuffled twice; only the latest counts of each window follow."""
    d = tables_dir("sf0.01")
    whole = spark_rows(items.windowed_frequent_items_by_source(spark, d))
    monkeypatch.setattr(items, "REPLAY_ROWS", 3_000)
    found = items.windowed_frequent_items_by_source(spark, d)
    assert spark_rows(found) == whole
    assert _shuffled_rows(found) < 4.5 * len(brute.valid_items(d))
