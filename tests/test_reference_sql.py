"""Each exact job against the reference SQL that states its result,
run over the sf0.01 tables and the small table copy with odd rows."""

import pytest

from rivulet.plans import edits, feeds, items, movies, people, sensors, summaries, words
from tests.helpers import duck, normalise, spark_rows, tables_dir

CASES = {
    "parse_item_lines": (items.parse_item_lines, items.PARSED_ITEM_LINES_SQL),
    "item_parse_rejects": (items.item_parse_rejects, items.REJECTED_ITEM_LINES_SQL),
    "feed_quality_report": (items.feed_quality_report, items.FEED_QUALITY_SQL),
    "exact_item_counts": (items.exact_item_counts, items.EXACT_ITEM_COUNTS_SQL),
    "exact_heavy_items": (items.exact_heavy_items, items.HEAVY_ITEMS_SQL),
    "running_item_count": (items.running_item_count, items.RUNNING_ITEM_COUNT_SQL),
    "summary_to_map": (summaries.summary_to_map_job, summaries.SUMMARY_MAPS_SQL),
    "rank_summary": (summaries.rank_summary_job, summaries.RANKED_SUMMARIES_SQL),
    "merge_summaries_subtract_min": (summaries.merge_summaries_subtract_min, summaries.HOURLY_MERGE_SUBTRACT_MIN_SQL),
    "merge_summaries_bounded": (summaries.merge_summaries_bounded, summaries.HOURLY_MERGE_BOUNDED_SQL),
    "edit_bytes_by_user": (edits.edit_bytes_by_user, edits.BYTES_BY_USER_SQL),
    "edit_volume_windows": (edits.edit_volume_windows, edits.FIVE_SECOND_USER_VOLUME_SQL),
    "edit_volume_hourly_by_channel": (edits.edit_volume_hourly_by_channel, edits.HOURLY_CHANNEL_VOLUME_SQL),
    "edit_lateness_by_channel": (edits.edit_lateness_by_channel, edits.CHANNEL_LATENESS_SQL),
    "edit_sessions": (edits.edit_sessions, edits.USER_SESSIONS_SQL),
    "edit_wars": (edits.edit_wars, edits.EDIT_WARS_SQL),
    "sensor_alarms": (sensors.sensor_alarms, sensors.SENSOR_ALARMS_SQL),
    "trending_pages": (edits.trending_pages, edits.GROWING_PAGES_SQL),
    "word_index": (words.word_index, words.WORD_PLACES_SQL),
    "running_byte_total": (edits.running_byte_total, edits.RUNNING_USER_BYTES_SQL),
    "running_reading_count": (sensors.running_reading_count, sensors.RUNNING_READING_COUNT_SQL),
    "running_max_reading": (sensors.running_max_reading, sensors.RUNNING_MAX_READING_SQL),
    "sensor_probe_answers": (sensors.sensor_probe_answers, sensors.PROBE_ANSWERS_SQL),
    "running_histogram": (sensors.running_histogram, sensors.RUNNING_KIND_HISTOGRAM_SQL),
    "delimited_segments": (feeds.delimited_segments, feeds.SEGMENTS_SQL),
    "segment_window_concat": (feeds.segment_window_concat, feeds.SEGMENT_WINDOWS_SQL),
    "tokenize_lines": (words.tokenize_lines, words.LINE_TOKENS_SQL),
    "word_count": (words.word_count, words.WORD_COUNTS_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "movie_csv_validation": (movies.movie_csv_validation, movies.CATALOGUE_VALIDATION_SQL),
    "movie_genre_sets": (movies.movie_genre_sets, movies.GENRE_SETS_SQL),
    "genre_counts": (movies.genre_counts, movies.GENRE_MOVIE_COUNTS_SQL),
    "movie_tag_filter": (movies.movie_tag_filter, movies.ACTION_MOVIES_SQL),
    "people_field_extract": (people.people_field_extract, people.FOURTH_FIELD_SQL),
    "category_totals": (people.category_totals, people.CATEGORY_TOTALS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    d = tables_dir(scale)
    got = spark_rows(job(spark, d))
    want = normalise(duck(d, sql))
    assert len(got) == len(want)
    assert got == want
