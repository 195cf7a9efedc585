"""Operators: ``DataFrame -> DataFrame`` functions that chain with
``DataFrame.transform``."""

from rivulet.operators.frequent import (
    frequent_items,
    frequent_items_final,
    frequent_items_trace,
    merge_summaries,
    misra_gries_update,
    partial_summaries,
    rank_summary,
    summary_advance,
    summary_to_map,
)
from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.replay import replay_summaries
from rivulet.operators.probes import answer_probes, running_reading_stats
from rivulet.operators.running import (
    distinct_values,
    running_aggregates,
    running_value_counts,
    suggest_block_span,
)
from rivulet.operators.scan import key_runs, ordered_scan
from rivulet.operators.segments import split_on_delimiter
from rivulet.operators.windows import (
    counts_to_maps,
    last_count_maps,
    latest_counts,
    tumbling_concat,
    tumbling_sum,
    with_arrival_time,
    with_window,
)

__all__ = [
    "answer_probes",
    "counts_to_maps",
    "distinct_values",
    "drop_redelivered",
    "frequent_items",
    "frequent_items_final",
    "frequent_items_trace",
    "key_runs",
    "last_count_maps",
    "latest_counts",
    "merge_summaries",
    "misra_gries_update",
    "ordered_scan",
    "partial_summaries",
    "rank_summary",
    "replay_summaries",
    "running_aggregates",
    "running_reading_stats",
    "running_value_counts",
    "split_on_delimiter",
    "suggest_block_span",
    "summary_advance",
    "summary_to_map",
    "tumbling_concat",
    "tumbling_sum",
    "with_arrival_time",
    "with_window",
]
