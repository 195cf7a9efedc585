"""Jobs over stored frequent-item summaries (``shard_summaries``).

A summary spans several rows sharing ``summary_id``. Identical repeated rows
are one row. Items are compared exactly as stored, so a leading space makes a
different item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.frequent import merge_in_stages, merge_summaries, rank_summary, summary_to_map
from rivulet.operators.windows import with_window
from rivulet.sources.tables import read_table

TABLE = "shard_summaries"


def _counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per summary and item, keeping the largest counter and k.
    Taking maxima makes repeated identical rows harmless without a separate
    de-duplication pass."""
    rows = read_table(spark, tables_dir, TABLE).where(F.col("item").isNotNull())
    return rows.groupBy("summary_id", "item").agg(F.max("counter").alias("counter"), F.max("k").alias("k"))


def summary_to_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored summary as one item-to-counter map (counters of 0 kept)."""
    counters = _counters(spark, tables_dir)
    maps = summary_to_map(counters, ["summary_id"], "item", "counter", "counts", F.max("k").alias("k"))
    return maps.select("summary_id", "k", "counts")


def rank_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items of each stored summary numbered by counter, descending."""
    counters = _counters(spark, tables_dir)
    ranked = rank_summary(counters, ["summary_id"], "item", "counter", "rank")
    return ranked.select("summary_id", "item", "counter", "rank")


def _hourly_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, TABLE).distinct()
    rows = rows.where(F.col("item").isNotNull() & (F.col("counter") > 0))
    rows = with_window(rows, "built_at", "1 hour").withColumnRenamed("window_start", "hour_start")
    return rows.select("k", "hour_start", "item", F.col("counter").alias("count"))


def merge_summaries_hourly(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """Merge all summaries of the same ``k`` built in the same UTC hour."""
    rows = _hourly_groups(spark, tables_dir)
    merged = merge_summaries(rows, "k", ["k", "hour_start"], "item", "count", mode)
    return merged.select("k", "hour_start", "item", "count")


def merge_summaries_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored summaries of the same ``k`` merged into one by stages."""
    rows = read_table(spark, tables_dir, TABLE).distinct()
    rows = rows.where((F.col("k") >= 2) & F.col("item").isNotNull() & (F.col("counter") > 0))
    return merge_in_stages(rows.withColumnRenamed("counter", "count"), "k", ["k"], "summary_id").select("k", "item", "count")


def merge_summaries_subtract_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly merge by subtracting each group's smallest total."""
    return merge_summaries_hourly(spark, tables_dir, "subtract_min")


def merge_summaries_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly merge by subtracting each group's k-th largest total, which
    keeps at most k - 1 items and the error bound."""
    return merge_summaries_hourly(spark, tables_dir, "bounded")


# Reference SQL (DuckDB dialect) for the jobs above.

_COUNTERS_SQL = """
SELECT summary_id, item, max(counter) AS counter, max(k) AS k
FROM shard_summaries WHERE item IS NOT NULL GROUP BY summary_id, item
"""

SUMMARY_MAPS_SQL = f"""
WITH c AS ({_COUNTERS_SQL})
SELECT summary_id, max(k) AS k, map(list(item ORDER BY item), list(counter ORDER BY item)) AS counts
FROM c GROUP BY summary_id
"""

RANKED_SUMMARIES_SQL = f"""
WITH c AS ({_COUNTERS_SQL})
SELECT summary_id, item, counter,
       CAST(row_number() OVER (PARTITION BY summary_id ORDER BY counter DESC, item) AS INTEGER) AS rank
FROM c
"""

_HOURLY_TOTALS_SQL = """
SELECT k, make_timestamp(epoch_us(built_at) // 3600000000 * 3600000000) AS hour_start, item, sum(counter) AS total
FROM (SELECT DISTINCT * FROM shard_summaries)
WHERE item IS NOT NULL AND counter > 0
GROUP BY ALL
"""

HOURLY_MERGE_SUBTRACT_MIN_SQL = f"""
WITH g AS ({_HOURLY_TOTALS_SQL}),
     m AS (SELECT *, total - min(total) OVER (PARTITION BY k, hour_start) AS count FROM g)
SELECT k, hour_start, item, count FROM m WHERE count > 0
"""

HOURLY_MERGE_BOUNDED_SQL = f"""
WITH g AS ({_HOURLY_TOTALS_SQL}),
     r AS (SELECT *, row_number() OVER (PARTITION BY k, hour_start ORDER BY total DESC, item) AS rn FROM g),
     m AS (SELECT *, total - coalesce(max(CASE WHEN rn = k THEN total END) OVER (PARTITION BY k, hour_start), 0) AS count
           FROM r)
SELECT k, hour_start, item, count FROM m WHERE count > 0
"""
