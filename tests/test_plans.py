"""Physical plans: exact jobs stay inside the JVM, filters and column
pruning reach the Parquet scan, and keyed jobs never gather raw rows into a
single partition."""

import pytest

from rivulet.plans import edits, feeds, items, messages, movies, people, sensors, summaries, words
from tests.helpers import tables_dir

PYTHON_OPERATORS = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")

JVM_ONLY = {
    "word_count_counts": lambda s, d: words.count_words(words.distinct_lines(s, d)),
    "top_words": words.top_words,
    "tokenize_lines": words.tokenize_lines,
    "exact_item_counts": items.exact_item_counts,
    "exact_heavy_items": items.exact_heavy_items,
    "running_item_count": items.running_item_count,
    "running_byte_total": edits.running_byte_total,
    "edit_volume_windows": edits.edit_volume_windows,
    "edit_volume_hourly_by_channel": edits.edit_volume_hourly_by_channel,
    "sensor_probe_answers": sensors.sensor_probe_answers,
    "running_histogram": sensors.running_histogram,
    "delimited_segments": feeds.delimited_segments,
    "segment_window_concat": feeds.segment_window_concat,
    "category_totals": people.category_totals,
    "movie_genre_sets": movies.movie_genre_sets,
    "genre_counts": movies.genre_counts,
    "merge_summaries_bounded": summaries.merge_summaries_bounded,
    "rank_summary": summaries.rank_summary_job,
    "summary_to_map": summaries.summary_to_map_job,
    "kafka_decode": messages.kafka_decode,
}

KEYED = {
    "frequent_items_by_source": items.frequent_items_by_source,
    "frequent_items_trace": items.frequent_items_trace_by_source,
    "frequent_items_by_key": items.frequent_items_by_key,
    "running_item_count": items.running_item_count,
    "running_byte_total": edits.running_byte_total,
    "sensor_probe_answers": sensors.sensor_probe_answers,
    "delimited_segments": feeds.delimited_segments,
    "frequent_pages_per_window": edits.frequent_pages_per_window,
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_exact_jobs_run_without_python(spark, name):
    text = plan(JVM_ONLY[name](spark, tables_dir("sf0.01")))
    assert not [op for op in PYTHON_OPERATORS if op in text]


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keyed_jobs_never_gather_rows_in_one_partition(spark, name):
    """A single-partition exchange may only carry partial aggregates (one
    row per task, as in a scalar subquery), never data rows."""
    lines = plan(KEYED[name](spark, tables_dir("sf0.01"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate(keys=[], functions=[partial_" in child, child


def test_scans_read_only_needed_columns(spark):
    text = plan(words.count_words(words.distinct_lines(spark, tables_dir("sf0.01"))))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text
    text = plan(edits.edit_bytes_by_user(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<edit_id:bigint,user:string,byte_diff:int>" in text


def test_topic_filter_reaches_the_scan(spark):
    text = plan(messages.kafka_echo(spark, tables_dir("sf0.01")))
    pushed = text[text.index("PushedFilters:") :].split("]")[0]
    assert "EqualTo(topic,clickstream)" in pushed
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in text
