"""Jobs over the sensor log (``sensor_log``): readings and probes in one
stream. A row of kind 0 with a reading is a reading; kind 1 asks for the
sensor's largest reading so far and kind 2 for its number of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.probes import answer_probes, running_reading_stats
from rivulet.operators.running import (
    distinct_values,
    few_distinct_values,
    running_aggregates,
    running_value_counts,
    suggest_block_span,
    with_rows_before,
)
from rivulet.sources.tables import read_table

TABLE = "sensor_log"


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_redelivered(read_table(spark, tables_dir, TABLE).select("seq", "sensor_id", "kind", "reading"))


def _span(spark: SparkSession, tables_dir: str) -> Column:
    return suggest_block_span(read_table(spark, tables_dir, TABLE).select("seq"), "seq")


def running_reading_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row, the number of readings of its sensor so far."""
    stats = running_reading_stats(distinct_rows(spark, tables_dir), ["sensor_id"], "seq", "kind", "reading", _span(spark, tables_dir))
    return stats.select("seq", "sensor_id", F.col("reading_count").alias("count"))


def running_max_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row, the largest reading of its sensor so far."""
    stats = running_reading_stats(distinct_rows(spark, tables_dir), ["sensor_id"], "seq", "kind", "reading", _span(spark, tables_dir))
    return stats.select("seq", "sensor_id", "max_reading")


def sensor_probe_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every max and count probe from the readings before it."""
    answers = answer_probes(distinct_rows(spark, tables_dir), ["sensor_id"], "seq", "kind", "reading", _span(spark, tables_dir))
    return answers.select("seq", "sensor_id", "kind", "answer")


def running_histogram(spark: SparkSession, tables_dir: str, max_kinds: int | None = None) -> DataFrame:
    """For every row with a kind, its sensor's exact kind-to-count map so far.

    With ``max_kinds``, more distinct codes than that are an error rather than
    an ever-growing map per row; without it there may be any number.
    """
    rows = distinct_rows(spark, tables_dir).where(F.col("kind").isNotNull())
    table = read_table(spark, tables_dir, TABLE)
    kinds = distinct_values(table, "kind", max_kinds) if max_kinds else few_distinct_values(table, "kind")
    out = running_value_counts(rows, ["sensor_id"], "seq", "kind", kinds, _span(spark, tables_dir))
    return out.select("seq", "sensor_id", "counts")


def sensor_alarms(spark: SparkSession, tables_dir: str, before: int = 100, limit: float = 6.0) -> DataFrame:
    """Readings far outside what their sensor sent just before.

    ``centre`` is the median of the sensor's ``before`` previous readings and
    ``spread`` the median of their distances from it. A reading more than
    ``limit`` spreads off the centre raises an alarm; the first ``before``
    readings of a sensor raise none."""
    rows = drop_redelivered(read_table(spark, tables_dir, TABLE).select("seq", "sensor_id", "ts", "kind", "reading"))
    readings = rows.where((F.col("kind") == 0) & F.col("reading").isNotNull()).drop("kind")
    one = {"place": ("sum", F.lit(1).cast("bigint"))}
    placed = running_aggregates(readings, ["sensor_id"], "seq", one, _span(spark, tables_dir))
    near, window, own = with_rows_before(placed, ["sensor_id"], "place", before)

    # Lambdas and the explode name each value once, so that no optimiser rule computes it again and again.
    def median(values: Column) -> Column:
        low, high = F.lit((before - 1) // 2), F.lit(before // 2)
        return F.get(F.transform(F.array(F.array_sort(values)), lambda v: (F.get(v, low) + F.get(v, high)) / 2), F.lit(0))

    def facts(centre: Column) -> Column:
        return F.struct(centre.alias("centre"), median(F.transform("recent", lambda x: F.abs(x - centre))).alias("spread"))

    recent = F.collect_list(F.col("reading").cast("double")).over(window.rowsBetween(-before, -1))
    judged = near.withColumn("recent", recent).where(own & (F.size("recent") == before))
    alarms = F.filter(
        F.transform(F.array(median(F.col("recent"))), facts),
        lambda m: F.abs(F.col("reading") - m["centre"]) > limit * m["spread"],
    )
    return judged.select("seq", "sensor_id", "ts", "reading", F.explode(alarms).alias("alarm")).select(
        "seq", "sensor_id", "ts", "reading", "alarm.centre", "alarm.spread"
    )


# Reference SQL (DuckDB dialect) for the jobs above.

SENSOR_ALARMS_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, ts, reading FROM sensor_log WHERE kind = 0 AND reading IS NOT NULL),
     b AS (SELECT *, list(reading) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS recent
           FROM r),
     c AS (SELECT *, list_aggregate(recent, 'median') AS centre FROM b WHERE len(recent) = 100),
     s AS (SELECT *, list_aggregate(list_transform(recent, lambda x: abs(x - centre)), 'median') AS spread FROM c)
SELECT seq, sensor_id, ts, reading, centre, spread FROM s WHERE abs(reading - centre) > 6 * spread
"""

_READING_STATE_SQL = """
SELECT seq, sensor_id, kind,
       sum(CASE WHEN kind = 0 AND reading IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count,
       max(CASE WHEN kind = 0 THEN reading END)
           OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_reading
FROM (SELECT DISTINCT seq, sensor_id, kind, reading FROM sensor_log)
"""

RUNNING_READING_COUNT_SQL = f"SELECT seq, sensor_id, count FROM ({_READING_STATE_SQL})"

RUNNING_MAX_READING_SQL = f"SELECT seq, sensor_id, max_reading FROM ({_READING_STATE_SQL})"

PROBE_ANSWERS_SQL = f"""
SELECT seq, sensor_id, kind, CASE WHEN kind = 1 THEN max_reading ELSE count END AS answer
FROM ({_READING_STATE_SQL}) WHERE kind IN (1, 2)
"""

RUNNING_KIND_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT seq, sensor_id, kind FROM sensor_log WHERE kind IS NOT NULL),
     c AS (SELECT seq, sensor_id, kind, row_number() OVER (PARTITION BY sensor_id, kind ORDER BY seq) AS n FROM s),
     j AS (SELECT r.seq, r.sensor_id, c.kind, max(c.n) AS n
           FROM s r JOIN c ON c.sensor_id = r.sensor_id AND c.seq <= r.seq GROUP BY ALL)
SELECT seq, sensor_id, map(list(kind ORDER BY kind), list(n ORDER BY kind)) AS counts FROM j GROUP BY ALL
"""
