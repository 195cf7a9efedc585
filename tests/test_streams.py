"""Every streaming job against its batch form.

Each table is landed as several files in order, read one file per
micro-batch, with a last file of repeated deliveries, and the stream is
stopped after half of the files and resumed from its checkpoint. The final
result must equal the batch job over the whole table.
"""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from rivulet.plans import edits, feeds, items, messages, people, sensors, streams, words
from tests.helpers import spark_rows, tables_dir

ORDER = {
    "item_lines": "seq",
    "sensor_log": "seq",
    "value_feed": "seq",
    "people_lines": "line_id",
    "edit_events": "edit_id",
    "kafka_records": "offset",
    "text_lines": "line_id",
}


def land(table: str, scale: str, parts: int = 4) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files by its order column, plus a file of
    re-delivered copies; return the folder and the file names in order."""
    src = pq.read_table(os.path.join(tables_dir(scale), f"{table}.parquet"))
    src = src.sort_by([(ORDER[table], "ascending")])
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    n = src.num_rows
    chunks = [src.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    chunks.append(src.slice(0, max(1, n // 50)))
    names = []
    for i, chunk in enumerate(chunks):
        names.append(f"part-{i:03d}.parquet")
        pq.write_table(chunk, os.path.join(folder, f".{names[-1]}"))
    return folder, names


def publish(folder: str, names: list[str]) -> None:
    for i, name in enumerate(names):
        hidden = os.path.join(folder, f".{name}")
        if os.path.exists(hidden):
            os.rename(hidden, os.path.join(folder, name))
            os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))


def run_in_two_halves(spark, job, table, scale, **kw):
    folder, names = land(table, scale)
    work = tempfile.mkdtemp(prefix="stream-work-")
    publish(folder, names[:2])
    job(spark, folder, work, glob="*.parquet", max_files=1, **kw)
    publish(folder, names[2:])
    return job(spark, folder, work, glob="*.parquet", max_files=1, **kw)


CASES = {
    "frequent_items_trace_stream": ("item_lines", streams.frequent_items_trace_stream, items.frequent_items_trace_by_source,
                                    ["source", "seq", "ts", "item", "count"]),
    "windowed_frequent_items_stream": ("item_lines", streams.windowed_frequent_items_stream, items.windowed_frequent_items,
                                       ["window_start", "window_end", "counts"]),
    "running_item_count_stream": ("item_lines", streams.running_item_count_stream, items.running_item_count,
                                  ["seq", "source", "item", "count"]),
    "category_running_count_stream": ("people_lines", streams.category_running_count_stream, people.category_running_count,
                                      ["line_id", "category", "running_count"]),
    "sensor_probe_stream": ("sensor_log", streams.sensor_probe_stream, sensors.sensor_probe_answers,
                            ["seq", "sensor_id", "kind", "answer"]),
    "running_histogram_stream": ("sensor_log", streams.running_histogram_stream, sensors.running_histogram,
                                 ["seq", "sensor_id", "counts"]),
    "delimited_segments_stream": ("value_feed", streams.delimited_segments_stream, feeds.segment_window_concat,
                                  ["channel", "window_start", "window_end", "text"]),
    "edit_volume_stream": ("edit_events", streams.edit_volume_stream, edits.edit_volume_windows,
                           ["user", "window_start", "window_end", "bytes"]),
    "running_byte_total_stream": ("edit_events", streams.running_byte_total_stream, edits.running_byte_total,
                                  ["edit_id", "user", "running_bytes"]),
    "kafka_echo_stream": ("kafka_records", streams.kafka_echo_stream, messages.kafka_echo, ["partition", "offset", "message"]),
    "kafka_word_count_stream": ("kafka_records", streams.kafka_word_count_stream, messages.kafka_word_count,
                                ["topic", "word", "count"]),
    "word_count_stream": ("text_lines", streams.word_count_stream, words.word_count, ["word", "count"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch(spark, name, scale):
    table, stream_job, batch_job, columns = CASES[name]
    got = run_in_two_halves(spark, stream_job, table, scale).select(*columns)
    want = batch_job(spark, tables_dir(scale)).select(*columns)
    assert spark_rows(got) == spark_rows(want)


def test_keyed_summary_stream_equals_final_summaries(spark):
    got = run_in_two_halves(spark, streams.keyed_frequent_items_stream, "item_lines", "sf0.01")
    final = items.frequent_items_by_key(spark, tables_dir("sf0.01")).collect()
    want = {}
    for r in final:
        want.setdefault(r.source, {})[r.item] = r["count"]
    got_maps = {r.source: dict(r.counts) for r in got.collect()}
    assert {s: m for s, m in got_maps.items() if m} == want


def test_lines_delivered_again_keep_their_first_arrival(spark, tmp_path):
    lines = pd.DataFrame({"seq": range(6), "ts": pd.Timestamp("2026-03-02"), "source": "a", "line": "7"})
    (tmp_path / "in").mkdir()
    for name in ("first", "again"):
        lines.to_parquet(tmp_path / "in" / f"{name}.parquet", coerce_timestamps="us")
        out = streams.arrival_time_windows(spark, str(tmp_path / "in"), str(tmp_path / "work"), width="1 day", glob="*.parquet")
        arrived = spark.read.parquet(str(tmp_path / "work" / "first" / "item_lines.parquet"))
        if name == "first":
            before = spark_rows(arrived)
    assert len(before) == 6 and spark_rows(arrived) == before and out.count() == 1


def test_edit_ingest_lands_each_edit_once(spark):
    got = run_in_two_halves(spark, streams.edit_feed_ingest, "edit_events", "sf0.01")
    src = pd.read_parquet(os.path.join(tables_dir("sf0.01"), "edit_events.parquet"))
    assert got.count() == src.edit_id.nunique()
    assert got.select("edit_id").distinct().count() == got.count()


def test_pass_through_keeps_every_row(spark):
    folder, names = land("edit_events", "sf0.01")
    publish(folder, names)
    got = streams.keyed_pass_through(spark, folder, glob="*.parquet")
    total = sum(pq.read_metadata(os.path.join(folder, n)).num_rows for n in names)
    assert got.count() == total


def test_incremental_summaries_stay_within_bound(spark):
    from collections import Counter

    from tests import brute

    got = run_in_two_halves(spark, streams.frequent_items_by_source_stream, "item_lines", "sf0.01")
    rows = got.collect()
    v = brute.valid_items(tables_dir("sf0.01"))
    for source, g in v.groupby("source"):
        exact = Counter(g.item.tolist())
        n = sum(exact.values())
        summary = {r.item: r["count"] for r in rows if r.source == source}
        assert len(summary) <= 99
        for item, c in summary.items():
            assert exact[item] - n / 100 <= c <= exact[item]
        for item, t in exact.items():
            if t > n / 100:
                assert item in summary
