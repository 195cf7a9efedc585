"""Properties of the summary and running-aggregate operators over generated
inputs: the Misra-Gries bound under any partitioning, and block-split
running aggregates equal to a plain running window."""

from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.frequent import bounded_reduce, frequent_items
from rivulet.operators.running import running_aggregates


@settings(max_examples=200, deadline=None)
@given(
    parts=st.lists(st.lists(st.integers(0, 12), max_size=60), min_size=1, max_size=8),
    k=st.integers(2, 6),
)
def test_bound_holds_for_any_sharding(parts, k):
    """Exact partition histograms cut by the k-th largest and merged the same
    way keep every count within [true - n/k, true]."""
    summaries = []
    for part in parts:
        hist = pd.Series(part, dtype="int64").value_counts().rename("count").rename_axis("item").reset_index()
        summaries.append(bounded_reduce(hist, [], "item", "count", k))
    merged = pd.concat(summaries).groupby("item", as_index=False)["count"].sum()
    merged = bounded_reduce(merged, [], "item", "count", k)
    exact = Counter(x for p in parts for x in p)
    n = sum(exact.values())
    assert len(merged) <= k - 1
    got = dict(zip(merged["item"], merged["count"]))
    for item, c in got.items():
        assert exact[item] - n / k <= c <= exact[item]
    for item, t in exact.items():
        if t > n / k:
            assert item in got


def test_parallel_summary_bound_with_a_hot_item(spark):
    rng = np.random.default_rng(7)
    items = np.where(rng.random(20000) < 0.3, 5, rng.integers(0, 5000, 20000))
    df = spark.createDataFrame(pd.DataFrame({"item": items.astype("int64")})).repartition(37)
    got = {r.item: r["count"] for r in frequent_items(df, "item", 20, fanin=4, partitions=37).collect()}
    exact = Counter(items.tolist())
    n = len(items)
    assert len(got) <= 19
    for item, c in got.items():
        assert exact[item] - n / 20 <= c <= exact[item]
    assert 5 in got


def test_block_split_running_aggregates_match_plain_window(spark):
    rng = np.random.default_rng(3)
    n = 3000
    keys = np.where(rng.random(n) < 0.4, "hot", rng.choice(["a", "b", None], n))
    pdf = pd.DataFrame({"seq": rng.permutation(n * 3)[:n].astype("int64"), "key": keys, "v": rng.integers(-50, 50, n)})
    pdf["v"] = pd.array(pdf["v"], dtype="Int64")
    pdf.loc[rng.random(n) < 0.1, "v"] = pd.NA
    rows = [(int(a), b, None if pd.isna(c) else int(c)) for a, b, c in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, v BIGINT")
    out = running_aggregates(df, ["key"], "seq", {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}, block_span=97)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("seq", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"))
    assert sorted(tuple(r) for r in out.select("seq", "s", "m").collect()) == sorted(tuple(r) for r in want.collect())


def test_replay_falls_back_when_blocks_never_meet(spark):
    """Two alternating items after a long run of one of them: a block started
    from empty never reaches the true counters, so the replay must carry the
    key's remaining blocks as one sequential tail."""
    from rivulet.operators.frequent import frequent_items_final, frequent_items_trace
    from rivulet.sources import from_values

    values = ["A"] * 300 + ["A", "B"] * 600 + ["C"] * 5 + ["A", "B"] * 50
    rows = [("hot", v) for v in values] + [("cold", v) for v in ["x", "y", "z", "x"] * 40]
    df = from_values(spark, rows, "key STRING, item STRING")
    plain = sorted(tuple(r) for r in frequent_items_trace(df, "item", "seq", 3, keys=["key"]).collect())
    from rivulet.operators.replay import replay_summaries

    replayed = replay_summaries(df, "item", "seq", 3, ["key"], 97, prefix=10)
    assert sorted(tuple(r) for r in replayed.collect()) == plain
    finals = sorted(tuple(r) for r in frequent_items_final(df, "item", "seq", 3, keys=["key"], block_rows=97).collect())
    assert finals == sorted(tuple(r) for r in frequent_items_final(df, "item", "seq", 3, keys=["key"]).collect())


@settings(max_examples=25, deadline=None)
@given(
    values=st.lists(st.integers(0, 5), min_size=1, max_size=300),
    span=st.integers(1, 80),
    prefix=st.integers(1, 20),
)
def test_replay_matches_sequential_pass(spark, values, span, prefix):
    from rivulet.operators.replay import replay_summaries

    from tests import brute

    pdf = pd.DataFrame({"seq": np.arange(len(values), dtype="int64"), "item": np.asarray(values, dtype="int64")})
    df = spark.createDataFrame(pdf)
    got = replay_summaries(df, "item", "seq", 3, [], span, prefix=prefix).collect()
    want = brute.trace(((s, None, x) for s, x in zip(pdf.seq, pdf.item)), 3)
    assert sorted((r.seq, r.item, r["count"]) for r in got) == sorted((s, x, n) for s, _, x, n in want)


@settings(max_examples=300, deadline=None)
@given(
    items=st.lists(st.sampled_from([0, 1, 2, 3, -1, 7]), max_size=80),
    start=st.dictionaries(st.sampled_from([0, 1, 2, 9]), st.integers(1, 4), max_size=2),
    capacity=st.integers(1, 4),
)
def test_fast_two_counter_path_matches_the_rule(items, start, capacity):
    """The slot form for two counters (and the general form) equal the rule
    applied one item at a time, including items that look empty (0)."""
    from rivulet.operators.frequent import misra_gries_update, summary_advance

    start = dict(list(start.items())[:capacity])
    want, trace = dict(start), []
    for i, x in enumerate(items):
        misra_gries_update(want, x, capacity)
        trace += [(i, it, c) for it, c in want.items()]
    got, pos, its, cts = summary_advance(items, dict(start), capacity, True)
    assert got == want
    assert sorted(zip(pos, its, cts)) == sorted(trace)


def _segments(values, delimiter=1):
    out, buffer = [], []
    for seq, v in enumerate(values):
        if v is None:
            continue
        if v == delimiter:
            if buffer:
                out.append((seq, "".join(f"{b} " for b in buffer)))
                buffer = []
        else:
            buffer.append(v)
    return out


@settings(max_examples=30, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.sampled_from([1, 1, 2, -3, 40, 123456789012])), max_size=60),
    span=st.integers(1, 25),
)
def test_segments_match_a_plain_buffer(spark, values, span):
    from rivulet.operators.segments import split_on_delimiter

    rows = [("c", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "channel STRING, seq BIGINT, value BIGINT")
    got = split_on_delimiter(df, ["channel"], "seq", "value", block_span=span, carry=[]).collect()
    assert sorted((r.seq, r.segment) for r in got) == _segments(values)


@settings(max_examples=30, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([0, 1]), st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, 7])), st.one_of(st.none(), st.integers(-5, 50))),
        max_size=60,
    ),
    span=st.integers(1, 25),
)
def test_probe_answers_match_a_plain_scan(spark, rows, span):
    from rivulet.operators.probes import answer_probes

    df = spark.createDataFrame([(i, s, k, r) for i, (s, k, r) in enumerate(rows)], "seq BIGINT, sensor INT, kind INT, reading INT")
    want, state = [], {}
    for i, (s, k, r) in enumerate(rows):
        count, top = state.get(s, (0, None))
        if k == 0 and r is not None:
            state[s] = (count + 1, r if top is None else max(top, r))
        elif k == 1:
            want.append((i, top))
        elif k == 2:
            want.append((i, count))
    got = answer_probes(df, ["sensor"], "seq", "kind", "reading", block_span=span).collect()
    assert sorted((r.seq, r.answer) for r in got) == want


@settings(max_examples=25, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from([0, 1, None]), st.sampled_from([0, 1, 2, 9])), max_size=50),
    span=st.integers(1, 20),
)
def test_running_histograms_match_a_plain_scan(spark, rows, span):
    from rivulet.operators.running import running_value_counts

    df = spark.createDataFrame([(i, s, k) for i, (s, k) in enumerate(rows)], "seq BIGINT, sensor INT, kind INT")
    got = running_value_counts(df, ["sensor"], "seq", "kind", [0, 1, 2, 9], block_span=span).collect()
    want, seen = {}, {}
    for i, (s, k) in enumerate(rows):
        counts = seen.setdefault(s, {})
        counts[k] = counts.get(k, 0) + 1
        want[i] = dict(counts)
    assert {r.seq: dict(r.counts) for r in got} == want
