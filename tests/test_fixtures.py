"""Small hand-checked inputs for every operator family, including the odd
cases: evictions, empty merges, probes before readings, open segments,
malformed CSV and padded integers."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rivulet.functions import csv_fields, field_at, is_plain_integer, parse_long, split_set, tokens
from rivulet.operators import (
    answer_probes,
    frequent_items_final,
    frequent_items_trace,
    last_count_maps,
    merge_summaries,
    rank_summary,
    running_aggregates,
    running_value_counts,
    split_on_delimiter,
    summary_to_map,
    tumbling_concat,
    tumbling_sum,
)
from rivulet.plans.movies import parse_catalogue
from rivulet.plans.words import count_words
from rivulet.sources import from_values

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def secs(s: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


def test_word_count_of_four_verse_lines(spark):
    lines = from_values(
        spark,
        [
            ("To be, or not to be,--that is the question:--",),
            ("Whether 'tis nobler in the mind to suffer",),
            ("The slings and arrows of outrageous fortune",),
            ("Or to take arms against a sea of troubles,",),
        ],
        "line STRING",
    )
    counts = {r.word: r["count"] for r in count_words(lines).collect()}
    assert sum(counts.values()) == 34 and len(counts) == 26
    assert (counts["to"], counts["the"], counts["be"], counts["of"], counts["or"]) == (4, 3, 2, 2, 2)
    assert counts["tis"] == 1


def test_tokens_split_on_non_ascii_letters(spark):
    row = spark.range(1).select(tokens(F.lit("Über café_1")).alias("t")).first()
    assert row.t == ["ber", "caf", "_1"]


def test_catalogue_validation_and_tag_filter(spark):
    # Made-up catalogue rows for the test: a quoted comma, an extra field, a
    # bad id, an empty id and a short row, plus tags that must not match.
    lines = from_values(
        spark,
        [
            ('1,"Night, The (1990)",Action|Drama',),
            ("2,Blue (1991),Action|Comedy,extra",),
            ("3x,Bad id (1992),Action",),
            (",No id (1993),Action",),
            ("5,Short (1994)",),
            ("6,Lower (1995),action",),
            ("7,Space (1996),Action Comedy",),
            ("8,Trail (1997),Western|Action||",),
            ("",),
        ],
        "line STRING",
        order_column="line_id",
    )
    parsed = parse_catalogue(lines).orderBy("line_id").collect()
    assert [r.valid for r in parsed] == [True, True, False, False, False, True, True, True, False]
    assert parsed[0].title == "Night, The (1990)"
    sets = parse_catalogue(lines).where("valid").withColumn("genres", split_set("genres"))
    kept = sets.where(F.array_contains("genres", "Action")).orderBy("line_id").collect()
    assert [r.movie_id for r in kept] == [1, 2, 8]
    assert kept[2].genres == ["Action", "Western"]


def test_csv_fields_count_empty_and_quoted_fields(spark):
    row = spark.range(1).select(
        csv_fields(F.lit(',"a, b",')).alias("a"), csv_fields(F.lit("")).alias("b"), csv_fields(F.lit('x,"q""q"')).alias("c")
    ).first()
    assert row.a == ["", "a, b", ""] and row.b == [""] and row.c == ["x", 'q"q']


def test_plain_integer_parsing(spark):
    df = spark.createDataFrame([(" 7 ",), ("7.0",), ("",), ("+007",), ("-12",), ("9223372036854775808",), (None,)], "s STRING")
    got = [r.v for r in df.select(parse_long("s").alias("v")).collect()]
    assert got == [None, None, None, 7, -12, None, None]
    assert [r.ok for r in df.select(is_plain_integer("s").alias("ok")).collect()] == [False] * 3 + [True, True, False, False]
    with pytest.raises(PySparkException):
        df.select(parse_long("s", strict=True)).collect()


def test_fourth_field_drops_trailing_empty_pieces(spark):
    df = spark.createDataFrame([("a,b,c,",), ("a,b,c",), ("a,b,,d",), ('1,"S, T",X,Female',)], "line STRING")
    assert [r.f for r in df.select(field_at("line", ",", 3).alias("f")).collect()] == [None, None, "d", "X"]


def test_category_running_counts_of_twenty_people(spark):
    sexes = "F F M M F M M F M M M F F F M F M M M M".split()
    rows = [(i + 1, {"F": "Female", "M": "Male"}[s]) for i, s in enumerate(sexes)]
    df = spark.createDataFrame(rows, "id BIGINT, sex STRING")
    out = running_aggregates(df, ["sex"], "id", {"n": ("sum", F.lit(1).cast("bigint"))}, block_span=3)
    got = [r.n for r in out.orderBy("id").collect()]
    assert got == [1, 2, 1, 2, 3, 3, 4, 4, 5, 6, 7, 5, 6, 7, 8, 8, 9, 10, 11, 12]


def test_trace_and_window_of_six_items(spark):
    df = from_values(spark, [(secs(0.1 * i), x) for i, x in enumerate([2, 9, 9, 7, 9, 9])], "ts TIMESTAMP, item BIGINT")
    trace = frequent_items_trace(df, "item", "seq", 3, carry=["ts"])
    by_seq = {}
    for r in trace.collect():
        by_seq.setdefault(r.seq, set()).add((r.item, r["count"]))
    assert by_seq == {0: {(2, 1)}, 1: {(2, 1), (9, 1)}, 2: {(2, 1), (9, 2)}, 3: {(9, 1)}, 4: {(9, 2)}, 5: {(9, 3)}}
    window = last_count_maps(trace, "ts", "3 seconds", "seq").collect()
    assert len(window) == 1 and window[0].counts == {9: 2}


def test_third_distinct_item_empties_two_counters(spark):
    df = from_values(spark, [(x,) for x in [1, 2, 3]], "item BIGINT")
    seqs = {r.seq for r in frequent_items_trace(df, "item", "seq", 3).collect()}
    assert seqs == {0, 1}


def test_window_of_evicted_items_is_an_empty_map(spark):
    df = from_values(spark, [(secs(0), 7), (secs(1), 7)], "ts TIMESTAMP, item BIGINT")
    out = last_count_maps(frequent_items_trace(df, "item", "seq", 3, carry=["ts"]), "ts", "3 seconds", "seq").collect()
    assert len(out) == 1 and out[0].counts == {}


def test_single_row_summary(spark):
    df = from_values(spark, [("x",)], "item STRING")
    assert [(r.item, r["count"]) for r in frequent_items_final(df, "item", "seq", 3).collect()] == [("x", 1)]


def test_two_letter_summaries_and_their_merge(spark):
    rows = [(1, c) for c in "AAABCBCCCAADDFG"] + [(2, c) for c in "DDDBCBFCCFADEFG"]
    df = from_values(spark, rows, "source INT, item STRING")
    summaries = frequent_items_final(df, "item", "seq", 5, keys=["source"])
    got = {s: {} for s in (1, 2)}
    for r in summaries.collect():
        got[r.source][r.item] = r["count"]
    assert got == {1: {"A": 3, "C": 2}, 2: {"D": 2, "C": 1, "F": 1, "G": 1}}
    for mode in ("subtract_min", "bounded"):
        merged = merge_summaries(summaries.drop("source"), 5, mode=mode)
        assert {r.item: r["count"] for r in merged.collect()} == {"A": 2, "C": 2, "D": 1}
    ranked = rank_summary(summaries, ["source"]).where("source = 2").orderBy("rank").collect()
    assert [r.item for r in ranked] == ["D", "C", "F", "G"]
    maps = {r.source: r.counts for r in summary_to_map(summaries, ["source"]).collect()}
    assert maps[1] == {"A": 3, "C": 2}


@pytest.mark.parametrize(
    "left, right, subtract_min, bounded",
    [
        ({"A": 5}, {"A": 5}, {}, {"A": 10}),
        ({"A": 5, "B": 4}, {"C": 3, "D": 1}, {"A": 4, "B": 3, "C": 2}, {"A": 2, "B": 1}),
        ({}, {}, {}, {}),
    ],
)
def test_merge_modes_differ(spark, left, right, subtract_min, bounded):
    rows = [(1, i, c) for i, c in left.items()] + [(2, i, c) for i, c in right.items()]
    df = spark.createDataFrame(rows, "s INT, item STRING, count BIGINT")
    for mode, want in (("subtract_min", subtract_min), ("bounded", bounded)):
        got = {r.item: r["count"] for r in merge_summaries(df.drop("s"), 3, mode=mode).collect()}
        assert got == want
        keyed = merge_summaries(df.withColumn("g", F.lit(1)).drop("s"), 3, ["g"], mode=mode)
        assert {r.item: r["count"] for r in keyed.collect()} == want


def test_running_item_counts_and_histogram(spark):
    df = from_values(spark, [(0, x) for x in [1, 2, 3, 4, 1]], "key INT, item INT")
    counts = running_aggregates(df, ["key", "item"], "seq", {"n": ("sum", F.lit(1).cast("bigint"))}, block_span=2)
    assert [r.n for r in counts.orderBy("seq").collect()] == [1, 1, 1, 1, 2]
    hist = running_value_counts(df, ["key"], "seq", "item", [1, 2, 3, 4], block_span=2)
    assert hist.orderBy("seq").collect()[-1].counts == {1: 2, 2: 1, 3: 1, 4: 1}


def test_sensor_probes(spark):
    kinds = [0, 0, 0, 1, 0, 0, 2, 0, 1, 0, 2, 0]
    readings = [10, 11, 12, 113, 114, 16, 19, 18, 15, 17, 20, 21]
    df = from_values(spark, [(k, 0, r) for k, r in zip(kinds, readings)], "kind INT, sensor_id INT, reading INT")
    out = answer_probes(df, ["sensor_id"], "seq", "kind", "reading", block_span=4).orderBy("seq").collect()
    assert [(r.kind, r.sensor_id, r.answer) for r in out] == [(1, 0, 12), (2, 0, 5), (1, 0, 114), (2, 0, 7)]


def test_probes_before_readings_and_noise(spark):
    df = from_values(spark, [(1, 0, 5), (2, 0, 9), (7, 0, 3), (0, 0, 4), (0, 0, None), (1, 0, 0)], "kind INT, sensor_id INT, reading INT")
    out = answer_probes(df, ["sensor_id"], "seq", "kind", "reading", block_span=2).orderBy("seq").collect()
    assert [(r.kind, r.answer) for r in out] == [(1, None), (2, 0), (1, 4)]


@pytest.mark.parametrize(
    "values, segments",
    [([1, 2, 3, 4, 5, 1, 9, 8, 7, 1], ["2 3 4 5 ", "9 8 7 "]), ([1, 5, 6, 1, 1, 8, 1, 4], ["5 6 ", "8 "])],
)
def test_delimiter_segments(spark, values, segments):
    df = from_values(spark, [("c", secs(0.05 * i), v) for i, v in enumerate(values)], "channel STRING, ts TIMESTAMP, value BIGINT")
    out = split_on_delimiter(df, ["channel"], "seq", "value", block_span=3).orderBy("seq").collect()
    assert [r.segment for r in out] == segments
    text = tumbling_concat(split_on_delimiter(df, ["channel"], "seq", "value", block_span=3), "ts", "1 second", "segment", "seq", ["channel"])
    assert [r.text for r in text.collect()] == ["->".join(segments)]


def test_five_second_edit_windows(spark):
    df = spark.createDataFrame(
        [(secs(0), "a", 10), (secs(4), "a", -3), (secs(4), "b", 7), (secs(5), "a", 1)], "ts TIMESTAMP, user STRING, bytes INT"
    )
    out = tumbling_sum(df, "ts", "5 seconds", "bytes", ["user"], "total").collect()
    got = {(r.user, r.window_start): r.total for r in out}
    assert got == {("a", secs(0)): 7, ("b", secs(0)): 7, ("a", secs(5)): 1}


def test_keyed_pairs_pass_through(spark):
    df = from_values(spark, [("hello", 1), ("hello", 2)], "word STRING, n INT")
    assert [r.n for r in df.select("n").orderBy("n").collect()] == [1, 2]
    assert sorted(tuple(r) for r in df.repartition("word").drop("seq").collect()) == [("hello", 1), ("hello", 2)]


def test_message_prefix(spark):
    from rivulet.sources import decode_records

    df = spark.createDataFrame([("t", 0, 0, secs(0), None, bytearray(b"x"))], "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY")
    out = decode_records(df).select(F.concat(F.lit("hi: "), "value").alias("m")).first()
    assert out.m == "hi: x"


def test_typed_csv_files_skip_header_and_invalid_lines(spark, tmp_path):
    from rivulet.sources import read_csv_typed

    # Made-up catalogue file for the test.
    (tmp_path / "a.csv").write_text('movieId,title,genres\n1,"Heat, The",Action\nx,Bad,Drama\n2,Short\n3,Ok,Comedy,extra\n')
    rows = read_csv_typed(
        spark, str(tmp_path), [("movie_id", "bigint"), ("title", "string"), ("genres", "string")], "movieId,title,genres"
    ).orderBy("movie_id").collect()
    assert [(r.movie_id, r.title, r.genres) for r in rows] == [(1, "Heat, The", "Action"), (3, "Ok", "Comedy")]


def test_json_values_become_typed_edits(spark):
    from rivulet.sources import SCHEMAS, parse_json_values

    # Made-up edit event for the test.
    payload = bytearray(b'{"edit_id": 5, "ts": "2026-03-02T00:00:01Z", "user": "a", "byte_diff": -3}')
    df = spark.createDataFrame([(payload,)], "value BINARY")
    row = parse_json_values(df, SCHEMAS["edit_events"]).first()
    assert (row.edit_id, row.user, row.byte_diff) == (5, "a", -3)


def test_operators_take_streams(spark, tmp_path):
    """The ordered operators accept a streaming frame and keep their state
    across micro-batches; the result equals the batch operator."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    kinds = [0, 0, 0, 1, 0, 0, 2, 0, 1, 0, 2, 0]
    readings = [10, 11, 12, 113, 114, 16, 19, 18, 15, 17, 20, 21]
    for part in range(3):
        idx = range(part * 4, part * 4 + 4)
        table = pa.table(
            {
                "seq": pa.array(list(idx), pa.int64()),
                "sensor_id": pa.array([0] * 4, pa.int32()),
                "kind": pa.array([kinds[i] for i in idx], pa.int32()),
                "reading": pa.array([readings[i] for i in idx], pa.int32()),
            }
        )
        pq.write_table(table, tmp_path / f"p{part}.parquet")
    stream = spark.readStream.schema("seq BIGINT, sensor_id INT, kind INT, reading INT").option("maxFilesPerTrigger", 1).parquet(str(tmp_path))
    answers = answer_probes(stream, ["sensor_id"], "seq", "kind", "reading", block_span=1)
    running = running_aggregates(stream, ["sensor_id"], "seq", {"top": ("max", F.col("reading"))}, block_span=1)
    q1 = answers.writeStream.format("memory").queryName("probe_answers").start()
    q2 = running.writeStream.format("memory").queryName("running_top").start()
    q1.processAllAvailable()
    q2.processAllAvailable()
    q1.stop()
    q2.stop()
    got = sorted((r.kind, r.answer) for r in spark.sql("SELECT * FROM probe_answers").collect())
    assert got == sorted([(1, 12), (2, 5), (1, 114), (2, 7)])
    tops = [r.top for r in spark.sql("SELECT * FROM running_top ORDER BY seq").collect()]
    assert tops == [10, 11, 12, 113, 114, 114, 114, 114, 114, 114, 114, 114]


def test_line_breaks_are_not_plain_integers_or_trailing_separators(spark):
    df = spark.createDataFrame([("7\n",), ("7\r\n",), ("a,b,\n",)], "s STRING")
    assert [r.v for r in df.select(parse_long("s").alias("v")).collect()] == [None, None, None]
    assert df.select(field_at("s", ",", 2).alias("f")).collect()[2].f == "\n"
