"""Jobs over people CSV lines without header (``people_lines``),
``id,surname,country,sex``. Lines are split on every comma, quotes ignored,
so a quoted surname with a comma shifts the fields, as in the feed's
original consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import field_at
from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.running import running_aggregates, suggest_block_span
from rivulet.sources.tables import read_table

TABLE = "people_lines"


def distinct_people_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_redelivered(read_table(spark, tables_dir, TABLE).select("line_id", "line"))


def people_field_extract(spark: SparkSession, tables_dir: str, index: int = 3) -> DataFrame:
    """The field at ``index`` of every line, NULL where the line is too short."""
    lines = distinct_people_lines(spark, tables_dir)
    return lines.select("line_id", field_at("line", ",", index).alias("field"))


def category_totals(spark: SparkSession, tables_dir: str, index: int = 3) -> DataFrame:
    """Number of lines per category (the field at ``index``); short lines
    are skipped."""
    fields = people_field_extract(spark, tables_dir, index).where(F.col("field").isNotNull())
    return fields.groupBy(F.col("field").alias("category")).agg(F.count(F.lit(1)).alias("count"))


def category_running_count(spark: SparkSession, tables_dir: str, index: int = 3) -> DataFrame:
    """Batch form of the category stream: for every kept line, the number of
    kept lines with its category up to it in ``line_id`` order."""
    fields = people_field_extract(spark, tables_dir, index).where(F.col("field").isNotNull())
    span = suggest_block_span(read_table(spark, tables_dir, TABLE).select("line_id"), "line_id")
    out = running_aggregates(
        fields.withColumnRenamed("field", "category"),
        ["category"],
        "line_id",
        {"running_count": ("sum", F.lit(1).cast("bigint"))},
        span,
    )
    return out.select("line_id", "category", "running_count")


# Reference SQL (DuckDB dialect) for the jobs above.

FOURTH_FIELD_SQL = """
SELECT line_id, CASE WHEN s = '' THEN NULL ELSE string_split(s, ',')[4] END AS field
FROM (SELECT line_id, regexp_replace(line, ',+$', '') AS s FROM (SELECT DISTINCT line_id, line FROM people_lines))
"""

CATEGORY_TOTALS_SQL = f"""
SELECT field AS category, count(*) AS count FROM ({FOURTH_FIELD_SQL}) WHERE field IS NOT NULL GROUP BY field
"""

CATEGORY_RUNNING_COUNT_SQL = f"""
SELECT line_id, field AS category, row_number() OVER (PARTITION BY field ORDER BY line_id) AS running_count
FROM ({FOURTH_FIELD_SQL}) WHERE field IS NOT NULL
"""
