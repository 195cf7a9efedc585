"""Named jobs, for running from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import edits, feeds, items, messages, movies, people, sensors, streams, summaries, words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # item stream
    "parse_item_lines": items.parse_item_lines,
    "item_parse_rejects": items.item_parse_rejects,
    "exact_item_counts": items.exact_item_counts,
    "exact_heavy_items": items.exact_heavy_items,
    "feed_quality_report": items.feed_quality_report,
    "frequent_items": items.frequent_items_all,
    "frequent_items_error": items.frequent_items_error,
    "frequent_items_by_source": items.frequent_items_by_source,
    "sharded_frequent_items": items.sharded_frequent_items,
    "frequent_items_trace": items.frequent_items_trace_by_source,
    "frequent_items_trace_dominant_item": items.frequent_items_trace_dominant_item,
    "frequent_items_by_key": items.frequent_items_by_key,
    "windowed_frequent_items_by_source": items.windowed_frequent_items_by_source,
    "windowed_frequent_items": items.windowed_frequent_items,
    "frequent_items_per_window": items.frequent_items_per_window,
    "running_item_count": items.running_item_count,
    "two_feed_summaries": items.two_feed_summaries,
    "two_source_summary_merge": items.two_source_summary_merge,
    "upsert_source_summaries": items.upsert_source_summaries,
    # stored summaries
    "summary_to_map": summaries.summary_to_map_job,
    "rank_summary": summaries.rank_summary_job,
    "merge_summaries_subtract_min": summaries.merge_summaries_subtract_min,
    "merge_summaries_bounded": summaries.merge_summaries_bounded,
    "merge_summaries_tree": summaries.merge_summaries_tree,
    # edits
    "edit_bytes_by_user": edits.edit_bytes_by_user,
    "edit_volume_windows": edits.edit_volume_windows,
    "edit_volume_hourly_by_channel": edits.edit_volume_hourly_by_channel,
    "running_byte_total": edits.running_byte_total,
    "frequent_editors": edits.frequent_editors,
    "frequent_pages_per_window": edits.frequent_pages_per_window,
    "edit_lateness_by_channel": edits.edit_lateness_by_channel,
    "edit_sessions": edits.edit_sessions,
    "edit_wars": edits.edit_wars,
    "unique_editors": edits.unique_editors,
    "trending_pages": edits.trending_pages,
    # sensors and value feeds
    "running_reading_count": sensors.running_reading_count,
    "running_max_reading": sensors.running_max_reading,
    "sensor_probe_answers": sensors.sensor_probe_answers,
    "running_histogram": sensors.running_histogram,
    "sensor_alarms": sensors.sensor_alarms,
    "delimited_segments": feeds.delimited_segments,
    "segment_window_concat": feeds.segment_window_concat,
    # text, catalogue, people, messages
    "tokenize_lines": words.tokenize_lines,
    "word_count": words.word_count,
    "top_words": words.top_words,
    "word_index": words.word_index,
    "word_frequent_items": words.word_frequent_items,
    "movie_csv_validation": movies.movie_csv_validation,
    "movie_genre_sets": movies.movie_genre_sets,
    "genre_counts": movies.genre_counts,
    "movie_tag_filter": movies.movie_tag_filter,
    "people_field_extract": people.people_field_extract,
    "category_totals": people.category_totals,
    "category_running_count": people.category_running_count,
    "kafka_decode": messages.kafka_decode,
    "kafka_word_count": messages.kafka_word_count,
    "kafka_echo": messages.kafka_echo,
    # streams over files landing in the tables folder
    "frequent_items_trace_stream": streams.frequent_items_trace_stream,
    "frequent_items_by_source_stream": streams.frequent_items_by_source_stream,
    "windowed_frequent_items_stream": streams.windowed_frequent_items_stream,
    "arrival_time_windows": streams.arrival_time_windows,
    "keyed_frequent_items_stream": streams.keyed_frequent_items_stream,
    "running_item_count_stream": streams.running_item_count_stream,
    "category_running_count_stream": streams.category_running_count_stream,
    "sensor_probe_stream": streams.sensor_probe_stream,
    "running_histogram_stream": streams.running_histogram_stream,
    "delimited_segments_stream": streams.delimited_segments_stream,
    "edit_feed_ingest": streams.edit_feed_ingest,
    "edit_volume_stream": streams.edit_volume_stream,
    "edit_volume_final_windows": streams.edit_volume_final_windows,
    "sensor_alarm_stream": streams.sensor_alarm_stream,
    "keyed_pass_through": streams.keyed_pass_through,
    "running_byte_total_stream": streams.running_byte_total_stream,
    "kafka_echo_stream": streams.kafka_echo_stream,
    "topic_replay_stream": streams.topic_replay_stream,
    "topic_latest_by_key": streams.topic_latest_by_key,
    "kafka_word_count_stream": streams.kafka_word_count_stream,
    "word_count_stream": streams.word_count_stream,
}
