"""Jobs over per-channel value feeds (``value_feed``), where the value 1
closes a segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.running import suggest_block_span
from rivulet.operators.segments import split_on_delimiter
from rivulet.operators.windows import tumbling_concat
from rivulet.sources.tables import read_table

TABLE = "value_feed"


def delimited_segments(spark: SparkSession, tables_dir: str, delimiter: int = 1) -> DataFrame:
    """Closed, non-empty segments of each channel as space-terminated text."""
    raw = read_table(spark, tables_dir, TABLE)
    rows = drop_redelivered(raw.select("seq", "ts", "channel", "value"))
    span = suggest_block_span(raw.select("seq"), "seq")
    segs = split_on_delimiter(rows, ["channel"], "seq", "value", span, delimiter, carry=["ts"])
    return segs.select("channel", "seq", "ts", "segment")


def segment_window_concat(spark: SparkSession, tables_dir: str, width: str = "1 second") -> DataFrame:
    """Each channel's segments per tumbling window, joined by '->' in order."""
    segs = delimited_segments(spark, tables_dir)
    out = tumbling_concat(segs, "ts", width, "segment", "seq", keys=["channel"], separator="->")
    return out.select("channel", "window_start", "window_end", "text")


# Reference SQL (DuckDB dialect) for the jobs above.

SEGMENTS_SQL = """
WITH v AS (SELECT DISTINCT seq, ts, channel, value FROM value_feed WHERE value IS NOT NULL),
     g AS (SELECT *, CAST(value = 1 AS INTEGER) AS d,
                  sum(CAST(value = 1 AS INTEGER)) OVER (PARTITION BY channel ORDER BY seq ROWS UNBOUNDED PRECEDING)
                      - CAST(value = 1 AS INTEGER) AS seg
           FROM v)
SELECT channel, max(CASE WHEN d = 1 THEN seq END) AS seq, max(CASE WHEN d = 1 THEN ts END) AS ts,
       string_agg(CASE WHEN d = 0 THEN CAST(value AS VARCHAR) || ' ' END, '' ORDER BY seq) AS segment
FROM g GROUP BY channel, seg HAVING max(d) = 1 AND sum(1 - d) > 0
"""

SEGMENT_WINDOWS_SQL = f"""
WITH s AS ({SEGMENTS_SQL}),
     w AS (SELECT *, make_timestamp(epoch_us(ts) // 1000000 * 1000000) AS window_start FROM s)
SELECT channel, window_start, window_start + INTERVAL 1 SECOND AS window_end,
       string_agg(segment, '->' ORDER BY seq) AS text
FROM w GROUP BY channel, window_start
"""
