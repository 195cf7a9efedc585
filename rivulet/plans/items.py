"""Jobs over the integer item stream (``item_lines``).

Rows sharing a ``seq`` are copies of one delivery and count once. A line is a
valid item when it is a plain signed decimal within the 64-bit range; lines
are parsed before de-duplication, so the shuffle carries a number instead of
the raw text and invalid lines never cross it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import is_plain_integer, parse_long
from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.frequent import (
    frequent_items,
    frequent_items_final,
    frequent_items_trace,
    merge_summaries,
    rank_summary,
)
from rivulet.operators.running import running_aggregates, suggest_block_span
from rivulet.operators.windows import last_count_maps, with_window
from rivulet.session import work_path
from rivulet.sources.summary_store import SummaryStore
from rivulet.sources.tables import materialize, read_table

TABLE = "item_lines"
REPLAY_ROWS = 300_000
MOST_BLOCKS = 1 << 17


def item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def valid_items(lines: DataFrame, columns: tuple[str, ...] = ("seq", "ts", "source")) -> DataFrame:
    """One row per distinct ``seq`` with a valid line: ``columns`` plus ``item``."""
    parsed = lines.select(*columns, parse_long("line").alias("item")).where(F.col("item").isNotNull())
    return drop_redelivered(parsed)


def seq_block_span(spark: SparkSession, tables_dir: str, rows_per_block: int | None = None) -> Column:
    return suggest_block_span(item_lines(spark, tables_dir).select("seq"), "seq", rows_per_block)


def replay_rows(spark: SparkSession, tables_dir: str, table: str = TABLE, rows_per_block: int | None = None) -> int | None:
    """Block size for replaying ordered summaries in parallel
    (:mod:`rivulet.operators.replay`), so that no feed has to be one task; None
    if the table has no more rows than a block, by the counts in its files.
    Blocks of very long tables are larger, which bounds their number."""
    rows_per_block = rows_per_block or REPLAY_ROWS
    rows = read_table(spark, tables_dir, table).count()
    return max(rows_per_block, rows // MOST_BLOCKS) if rows > rows_per_block else None


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each feed did on each day, to catch failing ones: lines, repeated
    deliveries, lines that hold no item, lines older than one before them, and
    the longest silence in seconds. Days without a line are listed too.

    Silences are found within minutes first, then between the minutes of a day,
    so a feed with most of the lines is never one task."""
    day, minute = 86_400_000_000, 60_000_000
    lines = item_lines(spark, tables_dir).groupBy("source", "seq", "ts", "line").agg(F.count("*").alias("n"))
    newest = {"newest": ("max", F.col("ts"))}
    lines = running_aggregates(lines, ["source"], "seq", newest, seq_block_span(spark, tables_dir))
    lines = lines.withColumn("at", F.unix_micros("ts")).withColumn("day", F.floor(F.col("at") / day))
    counts = lines.groupBy("source", "day").agg(
        F.count("*").alias("lines"),
        (F.sum("n") - F.count("*")).alias("repeats"),
        F.count_if(parse_long("line").isNull()).alias("invalid"),
        F.count_if(F.col("ts") < F.col("newest")).alias("late"),
    )

    within = Window.partitionBy("source", "day", "minute").orderBy("at")
    times = lines.select("source", "day", "at", F.floor(F.col("at") / minute).alias("minute"))
    minutes = times.withColumn("gap", F.col("at") - F.lag("at").over(within)).groupBy("source", "day", "minute")
    minutes = minutes.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
    ended = F.lag("last").over(Window.partitionBy("source", "day").orderBy("minute"))
    gap = F.greatest("gap", F.col("first") - F.coalesce(ended, F.col("day") * day))
    silences = minutes.withColumn("gap", gap).groupBy("source", "day")
    silences = silences.agg(F.greatest(F.max("gap"), (F.col("day") + 1) * day - F.max("last")).alias("silence"))

    found = counts.join(silences, ["source", "day"])
    days = found.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    every = found.select("source").distinct().withColumn("days", days.scalar())
    every = every.select("source", F.explode("days").alias("day"))
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("lines", "repeats", "invalid", "late")]
    silence = (F.coalesce("silence", F.lit(day)) / 1e6).alias("longest_silence")
    return every.join(found, ["source", "day"], "left").select(
        "source", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), *numbers, silence
    )


def parse_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct delivery with its item parsed leniently (NULL when the
    line is not a plain 64-bit integer)."""
    lines = item_lines(spark, tables_dir)
    return drop_redelivered(lines.select("seq", "ts", "source", parse_long("line").alias("item")))


def item_parse_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine every distinct line that is not a plain 64-bit integer,
    exactly as given, and return the quarantine table."""
    path = quarantine_path or work_path(spark, "quarantine", "item_lines")
    lines = item_lines(spark, tables_dir)
    rejects = drop_redelivered(lines.where(~is_plain_integer("line")).select("seq", "source", "line"))
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def exact_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact occurrences of every valid item, the yardstick for summaries."""
    items = valid_items(item_lines(spark, tables_dir), ("seq",))
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("count"))


def exact_heavy_items(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Items above ``n/k`` of the valid stream, with exact counts and shares."""
    counts = exact_item_counts(spark, tables_dir)
    n = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") * k > n).select("item", "count", (F.col("count") / n).alias("share"))


def frequent_items_all(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Approximate frequent items of the whole stream, built per partition
    and merged: at most ``k - 1`` rows within the ``n/k`` bound."""
    items = valid_items(item_lines(spark, tables_dir), ("seq",))
    return frequent_items(items, "item", k)



def frequent_items_error(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Accuracy of the parallel summary against exact counts: for every
    reported item its summary count, exact count, error (exact - count) and
    whether it lies within the Misra-Gries bound ``n/k``; plus every item
    above ``n/k`` that the summary missed (count NULL), which would be a
    defect. The summary side holds at most ``k - 1`` rows, so the join with
    the exact counts keeps only the items that matter."""
    exact = exact_item_counts(spark, tables_dir).withColumnRenamed("count", "exact")
    n = exact.agg(F.sum("exact")).scalar()
    summary = frequent_items_all(spark, tables_dir, k)
    joined = summary.join(exact.where(F.col("exact") * k > n), "item", "full_outer").join(
        exact.withColumnRenamed("exact", "_exact"), "item", "left"
    )
    error = F.col("_exact") - F.col("count")
    return joined.select(
        "item",
        "count",
        F.col("_exact").alias("exact"),
        error.alias("error"),
        (F.lit(1.0) * n / k).alias("bound"),
        (F.col("count").isNotNull() & (error >= 0) & (error <= n / k)).alias("within_bound"),
    )

def frequent_items_by_source(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Approximate frequent items of each feed, at most ``k - 1`` per feed."""
    items = valid_items(item_lines(spark, tables_dir), ("seq", "source"))
    return frequent_items(items, "item", k, keys=["source"])


def sharded_frequent_items(
    spark: SparkSession, tables_dir: str, k: int = 100, shard_size: int = 100_000
) -> DataFrame:
    """Reproducible frequent items: the valid items are numbered in ``seq``
    order, cut into shards of ``shard_size``, each shard summarised exactly in
    order, and the shard summaries merged once by subtracting the ``k``-th
    largest total. Shards have a fixed size, so they run in parallel however
    large the stream is, and the result does not depend on partitioning."""
    items = valid_items(item_lines(spark, tables_dir), ("seq",))
    span = seq_block_span(spark, tables_dir)
    numbered = running_aggregates(items, [], "seq", {"_pos": ("sum", F.lit(1).cast("bigint"))}, span)
    sharded = numbered.withColumn("shard", F.floor((F.col("_pos") - 1) / shard_size).cast("bigint"))
    summaries = frequent_items_final(sharded, "item", "seq", k, keys=["shard"])
    return merge_summaries(summaries.drop("shard"), k, [], "item", "count", "bounded")


def frequent_items_trace_by_source(
    spark: SparkSession, tables_dir: str, k: int = 3, replay_rows_per_block: int | None = None
) -> DataFrame:
    """Per feed, in ``seq`` order, every live counter after each update."""
    lines = item_lines(spark, tables_dir)
    items = valid_items(lines)
    rows = replay_rows(spark, tables_dir, TABLE, replay_rows_per_block)
    trace = frequent_items_trace(items, "item", "seq", k, keys=["source"], carry=["ts"], block_rows=rows, places=lines)
    return trace.select("source", "seq", "ts", "item", "count")


def frequent_items_trace_dominant_item(
    spark: SparkSession, tables_dir: str, k: int = 3, replay_rows_per_block: int | None = None
) -> DataFrame:
    """The same trace over feeds in which one item can hold most rows."""
    lines = read_table(spark, tables_dir, "hot_item_lines")
    items = valid_items(lines)
    rows = replay_rows(spark, tables_dir, "hot_item_lines", replay_rows_per_block)
    trace = frequent_items_trace(items, "item", "seq", k, keys=["source"], carry=["ts"], block_rows=rows, places=lines)
    return trace.select("source", "seq", "ts", "item", "count")


def frequent_items_by_key(
    spark: SparkSession, tables_dir: str, k: int = 3, replay_rows_per_block: int | None = None
) -> DataFrame:
    """Each feed's summary after its whole ordered history."""
    lines = item_lines(spark, tables_dir)
    items = valid_items(lines, ("seq", "source"))
    rows = replay_rows(spark, tables_dir, TABLE, replay_rows_per_block)
    final = frequent_items_final(items, "item", "seq", k, keys=["source"], block_rows=rows, places=lines)
    return final.select("source", "item", "count")


def windowed_frequent_items_by_source(
    spark: SparkSession, tables_dir: str, k: int = 3, width: str = "1 hour"
) -> DataFrame:
    """A never-reset summary per feed, traced per row; per window each item's
    last count minus the window's smallest, as one map per feed and window."""
    trace = frequent_items_trace_by_source(spark, tables_dir, k)
    return last_count_maps(trace, "ts", width, "seq", keys=["source"]).select(
        "source", "window_start", "window_end", "counts"
    )


def frequent_items_per_window(
    spark: SparkSession, tables_dir: str, k: int = 3, width: str = "1 hour", replay_rows_per_block: int | None = None
) -> DataFrame:
    """An independent summary for every window, built from empty in ``seq``
    order."""
    lines = item_lines(spark, tables_dir)
    items = with_window(valid_items(lines, ("seq", "ts")), "ts", width)
    rows = replay_rows(spark, tables_dir, TABLE, replay_rows_per_block)
    final = frequent_items_final(items, "item", "seq", k, keys=["window_start", "window_end"], block_rows=rows, places=lines)
    return final.select("window_start", "window_end", "item", "count")


def running_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid delivery, the exact count of its item so far in its feed."""
    items = valid_items(item_lines(spark, tables_dir), ("seq", "source"))
    span = seq_block_span(spark, tables_dir)
    out = running_aggregates(items, ["source", "item"], "seq", {"count": ("sum", F.lit(1).cast("bigint"))}, span)
    return out.select("seq", "source", "item", "count")


def two_feed_summaries(
    spark: SparkSession,
    tables_dir: str,
    feeds: tuple[str, str] = ("feed-00", "feed-01"),
    k: int = 5,
    replay_rows_per_block: int | None = None,
) -> DataFrame:
    """The ordered summary of each of two feeds, ranked by count."""
    lines = item_lines(spark, tables_dir)
    items = valid_items(lines, ("seq", "source")).where(F.col("source").isin(*feeds))
    rows = replay_rows(spark, tables_dir, TABLE, replay_rows_per_block)
    final = frequent_items_final(items, "item", "seq", k, keys=["source"], block_rows=rows, places=lines)
    return rank_summary(final, ["source"])


def two_source_summary_merge(
    spark: SparkSession, tables_dir: str, feeds: tuple[str, str] = ("feed-00", "feed-01"), k: int = 5
) -> DataFrame:
    """Merge the summaries of two feeds by adding counts and subtracting the
    smallest total, then rank the result."""
    summaries = two_feed_summaries(spark, tables_dir, feeds, k)
    merged = merge_summaries(summaries.select("item", "count"), k, [], "item", "count", "subtract_min")
    return rank_summary(merged).select("item", "count", "rank")


def windowed_frequent_items(
    spark: SparkSession, tables_dir: str, k: int = 3, width: str = "3 seconds", replay_rows_per_block: int | None = None
) -> DataFrame:
    """Batch form of the windowed frequent-items stream: one never-reset
    summary over the whole stream in ``seq`` order, traced per row; per
    window each item's last count minus the window minimum, as one map.
    Long streams are replayed in parallel blocks."""
    lines = item_lines(spark, tables_dir)
    items = valid_items(lines, ("seq", "ts"))
    rows = replay_rows(spark, tables_dir, TABLE, replay_rows_per_block)
    trace = frequent_items_trace(items, "item", "seq", k, carry=["ts"], block_rows=rows, places=lines)
    return last_count_maps(trace, "ts", width, "seq").select("window_start", "window_end", "counts")



def upsert_source_summaries(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, k: int = 100, days: list | None = None
) -> DataFrame:
    """Keep a stored table of per-feed summaries current, one UTC day at a
    time in ascending order. The summaries of all pending days are built in
    one parallel pass (per feed and day) and staged; each day's summary is
    then folded into the stored table per feed with the bounded rule in one
    job, giving one stored version per day within the ``n/k`` bound of all
    days so far.
    Days already merged are skipped, so rerunning a day leaves the table as
    it is. Returns the stored table after the last day."""
    path = store_dir or work_path(spark, "source_summaries")
    store = SummaryStore(spark, path, ["source"], "BIGINT", k)
    items = valid_items(item_lines(spark, tables_dir)).withColumn("day", F.window("ts", "1 day").start)
    done = store.merged_days()
    if days is None:
        days = [r.day for r in items.select("day").distinct().collect()]
    pending = sorted(d for d in days if d not in done)
    if pending:
        todo = items.where(F.col("day").isin(*pending))
        staged = materialize(
            frequent_items(todo, "item", k, keys=["source", "day"]), f"{path}/staging/run-{store.version():06d}"
        )
        store.merge_days(staged, pending)
    return store.current()

# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the exact jobs above return.

FEED_QUALITY_SQL = """
WITH l AS (SELECT seq, source, ts, line, count(*) AS n FROM item_lines GROUP BY ALL),
     j AS (SELECT *, CAST(ts AS DATE) AS day, ts < max(ts) OVER (PARTITION BY source ORDER BY seq) AS is_late,
                  NOT coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL, false) AS bad FROM l),
     c AS (SELECT source, day, count(*) AS lines, sum(n) - count(*) AS repeats, count(*) FILTER (bad) AS invalid,
                  count(*) FILTER (is_late) AS late FROM j GROUP BY ALL),
     g AS (SELECT source, CAST(day AS DATE) AS day FROM (SELECT DISTINCT source FROM l),
                  (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM j)),
     t AS (SELECT source, day, epoch_us(ts) AS micros FROM j UNION ALL SELECT source, day, epoch_us(CAST(day AS TIMESTAMP)) FROM g
           UNION ALL SELECT source, day, epoch_us(CAST(day AS TIMESTAMP)) + 86400000000 FROM g),
     s AS (SELECT source, day, micros - lag(micros) OVER (PARTITION BY source, day ORDER BY micros) AS silence FROM t)
SELECT g.source, g.day, coalesce(lines, 0) AS lines, coalesce(repeats, 0) AS repeats, coalesce(invalid, 0) AS invalid,
       coalesce(late, 0) AS late, longest / 1e6 AS longest_silence
FROM g LEFT JOIN c USING (source, day) JOIN (SELECT source, day, max(silence) AS longest FROM s GROUP BY ALL) USING (source, day)
"""

VALID_ITEMS_SQL = """
SELECT DISTINCT seq, ts, source, TRY_CAST(line AS BIGINT) AS item
FROM item_lines
WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL
"""

PARSED_ITEM_LINES_SQL = """
SELECT DISTINCT seq, ts, source,
       CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS item
FROM item_lines
"""

REJECTED_ITEM_LINES_SQL = """
SELECT DISTINCT seq, source, line
FROM item_lines
WHERE NOT (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL)
"""

EXACT_ITEM_COUNTS_SQL = f"""
WITH v AS ({VALID_ITEMS_SQL})
SELECT item, count(*) AS count FROM v GROUP BY item
"""

HEAVY_ITEMS_SQL = f"""
WITH v AS ({VALID_ITEMS_SQL}),
     c AS (SELECT item, count(*) AS count FROM v GROUP BY item),
     n AS (SELECT sum(count) AS n FROM c)
SELECT item, count, count / n AS share FROM c, n WHERE count * 100 > n
"""

RUNNING_ITEM_COUNT_SQL = f"""
WITH v AS ({VALID_ITEMS_SQL})
SELECT seq, source, item, row_number() OVER (PARTITION BY source, item ORDER BY seq) AS count FROM v
"""
