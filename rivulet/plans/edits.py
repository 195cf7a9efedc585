"""Jobs over the encyclopedia edit feed (``edit_events``).

Rows sharing an ``edit_id`` are copies of one edit. Users are compared
exactly as written, and a NULL user is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.frequent import frequent_items
from rivulet.operators.joins import join_group_facts
from rivulet.operators.percentiles import exact_percentile
from rivulet.operators.running import running_aggregates, suggest_block_span, with_rows_before
from rivulet.operators.windows import tumbling_sum, with_window
from rivulet.session import work_path
from rivulet.sources.tables import materialize, read_table

TABLE = "edit_events"


def distinct_edits(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    edits = read_table(spark, tables_dir, TABLE).select("edit_id", *[c for c in columns if c != "edit_id"])
    return drop_redelivered(edits)


def edit_bytes_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of edits and total byte change per user."""
    edits = distinct_edits(spark, tables_dir, ("user", "byte_diff"))
    return edits.groupBy("user").agg(
        F.count(F.lit(1)).alias("edits"), F.coalesce(F.sum("byte_diff"), F.lit(0)).cast("bigint").alias("bytes")
    )


def edit_lateness_by_channel(spark: SparkSession, tables_dir: str, percent: int = 99) -> DataFrame:
    """How late edits arrive per channel, to choose how long windows must wait.

    Edits arrive in the order of ``edit_id``. An edit's delay is how far its
    time lies behind the newest time seen in any channel: ``edits``,
    ``late_edits``, the delay that ``percent`` of the edits keep within
    (``p99_delay``) and ``max_delay``, in seconds."""
    edits = distinct_edits(spark, tables_dir, ("ts", "channel"))
    span = suggest_block_span(read_table(spark, tables_dir, TABLE).select("edit_id"), "edit_id")
    newest = running_aggregates(edits, [], "edit_id", {"newest": ("max", F.col("ts"))}, span)
    delay = F.unix_micros("newest") - F.unix_micros("ts")
    delays = materialize(newest.select("channel", delay.alias("delay")), work_path(spark, "edit_lateness"))
    totals = delays.groupBy("channel").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(F.col("delay") > 0).alias("late_edits"), F.max("delay").alias("longest")
    )
    return join_group_facts(totals, exact_percentile(delays, ["channel"], "delay", percent), ["channel"]).select(
        "channel", "edits", "late_edits", (F.col("delay") / 1e6).alias("p99_delay"), (F.col("longest") / 1e6).alias("max_delay")
    )


def edit_volume_windows(spark: SparkSession, tables_dir: str, width: str = "5 seconds") -> DataFrame:
    """Byte change per user in tumbling windows of event time."""
    edits = distinct_edits(spark, tables_dir, ("ts", "user", "byte_diff"))
    out = tumbling_sum(edits, "ts", width, "byte_diff", keys=["user"], name="bytes")
    return out.select("user", "window_start", "window_end", "bytes")


def edit_volume_hourly_by_channel(spark: SparkSession, tables_dir: str, width: str = "1 hour") -> DataFrame:
    """Edits and byte change per channel and hour of event time."""
    edits = with_window(distinct_edits(spark, tables_dir, ("ts", "channel", "byte_diff")), "ts", width)
    return edits.groupBy("channel", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("edits"), F.coalesce(F.sum("byte_diff"), F.lit(0)).cast("bigint").alias("bytes")
    )


def running_byte_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every edit, the byte total of its user so far in ``edit_id`` order."""
    edits = distinct_edits(spark, tables_dir, ("user", "byte_diff"))
    span = suggest_block_span(read_table(spark, tables_dir, TABLE).select("edit_id"), "edit_id")
    out = running_aggregates(
        edits, ["user"], "edit_id", {"running_bytes": ("sum", F.col("byte_diff").cast("bigint"))}, span
    )
    return out.select("edit_id", "user", F.coalesce("running_bytes", F.lit(0)).cast("bigint").alias("running_bytes"))


def frequent_editors(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Approximate most active users, at most ``k - 1``."""
    edits = distinct_edits(spark, tables_dir, ("user",)).where(F.col("user").isNotNull())
    return frequent_items(edits, "user", k).select("user", "count")


def frequent_pages_per_window(spark: SparkSession, tables_dir: str, k: int = 20, width: str = "1 hour") -> DataFrame:
    """Approximate most edited titles per window, at most ``k - 1`` each."""
    edits = with_window(distinct_edits(spark, tables_dir, ("ts", "title")), "ts", width)
    out = frequent_items(edits, "title", k, keys=["window_start", "window_end"])
    return out.select("window_start", "window_end", "title", "count")


def edit_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Working sessions of each user, parted by breaks longer than the pause.

    Edits are first totalled per stretch of the clock as long as the pause: no
    break can lie within one, so only these totals are put in order and a
    user with most of the edits costs no more than the stretches they span.
    """
    edits = distinct_edits(spark, tables_dir, ("ts", "user", "title", "byte_diff")).where(F.col("user").isNotNull())
    micros = pause_minutes * 60_000_000
    per_title = edits.groupBy("user", F.floor(F.unix_micros("ts") / micros).alias("stretch"), "title").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("edits"), F.sum("byte_diff").alias("bytes")
    )
    stretches = per_title.groupBy("user", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = stretches.withColumn("start", F.when(F.coalesce(pause > micros, F.lit(True)), F.col("first")))
    starts = starts.select("user", "stretch", F.last("start", ignorenulls=True).over(by_time).alias("session_start"))
    titles = per_title.join(starts, ["user", "stretch"]).groupBy("user", "session_start", "title").agg(
        F.max("last").alias("last"), F.sum("edits").alias("edits"), F.sum("bytes").alias("bytes")
    )
    return titles.groupBy("user", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("edits").alias("edits"),
        F.count("title").alias("pages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def trending_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each day but the first, the ``n`` titles whose number of edits grew
    most over the day before. Each day's count is also dealt to the next day,
    so one grouping brings both together."""
    edits = distinct_edits(spark, tables_dir, ("ts", "title")).withColumn("day", F.to_date("ts"))
    daily = edits.groupBy("day", "title").agg(F.count("*").alias("edits"))
    first_day = edits.agg(F.min("day")).scalar()
    both = daily.select("day", "title", "edits", F.lit(0).cast("bigint").alias("previous_edits")).unionByName(
        daily.select(F.date_add("day", 1).alias("day"), "title", F.lit(0).cast("bigint").alias("edits"), F.col("edits").alias("previous_edits"))
    )
    grown = both.groupBy("day", "title").agg(F.sum("edits").alias("edits"), F.sum("previous_edits").alias("previous_edits"))
    grown = grown.withColumn("growth", F.col("edits") - F.col("previous_edits"))
    grown = grown.where((F.col("growth") > 0) & (F.col("day") > first_day))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("growth"), F.asc("title")))
    ranked = grown.withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "title", "edits", "previous_edits", "growth")


def edit_wars(spark: SparkSession, tables_dir: str, least_turns: int = 4) -> DataFrame:
    """Stretches of a page's history in which two users keep taking turns.

    Neighbouring edits by one user are one turn; a war is a longest run of
    ``least_turns`` or more turns by two users. Every step works on blocks of a
    page's history, so a page with most of the edits spreads over many tasks."""
    edits = distinct_edits(spark, tables_dir, ("ts", "title", "user")).where(F.col("user").isNotNull())
    edits = edits.withColumn("micros", F.unix_micros("ts"))
    times = read_table(spark, tables_dir, TABLE).select(F.unix_micros("ts").alias("micros"))
    one, page, rows = F.lit(1).cast("bigint"), ["title"], 1 << 17
    placed = running_aggregates(edits, page, "micros", {"place": ("sum", one)}, suggest_block_span(times, "micros"), ["edit_id"])

    near, window, own = with_rows_before(placed, page, "place", 1)
    starts = F.coalesce(F.col("user") != F.lag("user").over(window), F.lit(True))
    starting = near.withColumn("starts", starts.cast("bigint")).where(own).drop("_blk")
    numbered = running_aggregates(starting, page, "place", {"turn": ("sum", F.col("starts"))}, rows)
    turns = numbered.groupBy("title", "turn").agg(
        F.min(F.struct("place", "edit_id", "ts", "user")).alias("first"),
        F.max("ts").alias("end"),
        F.count("*").alias("edits"),
    )

    near, window, own = with_rows_before(turns, page, "turn", 2)
    follows = F.coalesce(F.col("first.user") == F.lag("first.user", 2).over(window), F.lit(False))
    previous = F.lag(F.struct("first", "edits")).over(window)
    linked = near.withColumns({"follows": follows, "previous": previous}).where(own).drop("_blk")
    breaks = F.when(F.col("follows"), 0).otherwise(1).cast("bigint")
    runs = running_aggregates(linked, page, "turn", {"run": ("sum", breaks)}, rows)
    # A run's turns that follow their last but one are led by two that don't: its first row and the turn before that.
    wars = runs.groupBy("title", "run").agg(
        F.min(F.struct("turn", "first", "previous")).alias("lead"),
        F.max("end").alias("war_end"),
        (F.count("*") + 1).alias("turns"),
        F.sum("edits").alias("edits"),
    )
    return wars.where((F.col("turns") >= least_turns) & F.col("lead.previous").isNotNull()).select(
        F.col("lead.previous.first.edit_id").alias("first_edit_id"),
        "title",
        F.col("lead.previous.first.user").alias("first_user"),
        F.col("lead.first.user").alias("second_user"),
        F.col("lead.previous.first.ts").alias("war_start"),
        "war_end",
        "turns",
        (F.col("edits") + F.col("lead.previous.edits")).alias("edits"),
    )


def editor_sketches(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Store one sketch of the different editors per channel and hour."""
    edits = read_table(spark, tables_dir, TABLE).where(F.col("user").isNotNull())
    hour = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3_600_000_000)))
    return materialize(edits.groupBy("channel", hour.alias("hour")).agg(F.hll_sketch_agg("user", 14).alias("editors")), path)


def unique_editors(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Different editors per hour, day and week, by channel and, with a null
    channel, overall.

    Hourly sketches are stored at ``path`` and longer periods merged from them
    alone. The standard error is 0.8 %, and small numbers are exact."""
    hours = editor_sketches(spark, tables_dir, path or work_path(spark, "editor_sketches"))
    micros, day = F.unix_micros("hour"), 86_400_000_000
    monday = 4 * day  # the first one after the epoch
    starts = {
        "hour": micros,
        "day": micros - F.pmod(micros, F.lit(day)),
        "week": micros - F.pmod(micros - monday, F.lit(7 * day)),
    }
    periods = F.explode(
        F.array(*[F.struct(F.lit(n).alias("period"), F.timestamp_micros(start).alias("period_start")) for n, start in starts.items()])
    )
    rows = hours.select("channel", "editors", periods.alias("p")).select("channel", "editors", "p.*")
    both = rows.withColumn("channel", F.explode(F.array("channel", F.lit(None).cast("string"))))
    merged = both.groupBy("channel", "period", "period_start").agg(F.hll_union_agg("editors").alias("editors"))
    return merged.withColumn("editors", F.hll_sketch_estimate("editors"))


# Reference SQL (DuckDB dialect) for the exact jobs above.

_EDITS_SQL = "SELECT DISTINCT * FROM edit_events"

FINAL_USER_VOLUME_SQL = f"""
WITH e AS (SELECT *, make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start, max(ts) OVER (ORDER BY edit_id) AS newest
           FROM ({_EDITS_SQL}))
SELECT "user", window_start, window_start + INTERVAL 5 SECOND AS window_end, coalesce(sum(byte_diff), 0) AS bytes
FROM e WHERE newest < window_start + INTERVAL 605 SECOND
GROUP BY "user", window_start HAVING window_start + INTERVAL 605 SECOND <= (SELECT max(ts) FROM edit_events)
"""

EDIT_WARS_SQL = f"""
WITH e AS (SELECT *, coalesce("user" <> lag("user") OVER p, true) AS starts
           FROM ({_EDITS_SQL}) WHERE "user" IS NOT NULL WINDOW p AS (PARTITION BY title ORDER BY ts, edit_id)),
     n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY title ORDER BY ts, edit_id ROWS UNBOUNDED PRECEDING) AS turn FROM e),
     t AS (SELECT title, turn, any_value("user") AS u, arg_min(edit_id, (ts, edit_id)) AS first_id, min(ts) AS a, max(ts) AS b,
                  count(*) AS edits FROM n GROUP BY title, turn),
     f AS (SELECT *, coalesce(u = lag(u, 2) OVER (PARTITION BY title ORDER BY turn), false) AS follows FROM t),
     r AS (SELECT *, turn - count(*) FILTER (follows) OVER (PARTITION BY title ORDER BY turn ROWS UNBOUNDED PRECEDING) AS run FROM f),
     w AS (SELECT title, min(turn) - 2 AS first_turn, max(turn) AS last_turn FROM r WHERE follows GROUP BY title, run
           HAVING count(*) >= 2)
SELECT arg_min(first_id, turn) AS first_edit_id, w.title, arg_min(u, turn) AS first_user,
       min(u) FILTER (turn = first_turn + 1) AS second_user, min(a) AS war_start, max(b) AS war_end, count(*) AS turns,
       sum(edits) AS edits
FROM w JOIN t ON t.title = w.title AND turn BETWEEN first_turn AND last_turn GROUP BY w.title, first_turn
"""

EXACT_UNIQUE_EDITORS_SQL = """
WITH p AS (SELECT channel, "user", unnest(['hour', 'day', 'week']) AS period, ts FROM edit_events WHERE "user" IS NOT NULL),
     s AS (SELECT *, CAST(date_trunc(period, ts) AS TIMESTAMP) AS period_start FROM p)
SELECT channel, period, period_start, count(DISTINCT "user") AS editors
FROM s GROUP BY GROUPING SETS ((channel, period, period_start), (period, period_start))
"""

BYTES_BY_USER_SQL = f"""
SELECT "user", count(*) AS edits, coalesce(sum(byte_diff), 0) AS bytes FROM ({_EDITS_SQL}) GROUP BY "user"
"""

FIVE_SECOND_USER_VOLUME_SQL = f"""
WITH e AS (SELECT *, make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start FROM ({_EDITS_SQL}))
SELECT "user", window_start, window_start + INTERVAL 5 SECOND AS window_end, coalesce(sum(byte_diff), 0) AS bytes
FROM e GROUP BY "user", window_start
"""

HOURLY_CHANNEL_VOLUME_SQL = f"""
WITH e AS (SELECT *, make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS window_start FROM ({_EDITS_SQL}))
SELECT channel, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS edits,
       coalesce(sum(byte_diff), 0) AS bytes
FROM e GROUP BY channel, window_start
"""

RUNNING_USER_BYTES_SQL = f"""
SELECT edit_id, "user",
       coalesce(sum(byte_diff) OVER (PARTITION BY "user" ORDER BY edit_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_bytes
FROM ({_EDITS_SQL})
"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts, edit_id) AS pause
           FROM ({_EDITS_SQL}) WHERE "user" IS NOT NULL),
     s AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                     OVER (PARTITION BY "user" ORDER BY ts, edit_id ROWS UNBOUNDED PRECEDING) AS session FROM e)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS edits, count(DISTINCT title) AS pages,
       coalesce(sum(byte_diff), 0) AS bytes
FROM s GROUP BY "user", session
"""

GROWING_PAGES_SQL = f"""
WITH d AS (SELECT CAST(ts AS DATE) AS day, title, count(*) AS edits FROM ({_EDITS_SQL}) GROUP BY ALL),
     g AS (SELECT a.day, a.title, a.edits, coalesce(b.edits, 0) AS previous_edits, a.edits - coalesce(b.edits, 0) AS growth
           FROM d a LEFT JOIN d b ON a.title IS NOT DISTINCT FROM b.title AND b.day = a.day - 1
           WHERE a.day > (SELECT min(day) FROM d))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY growth DESC, title NULLS FIRST) AS INTEGER) AS rank,
       title, edits, previous_edits, growth
FROM g WHERE growth > 0 QUALIFY rank <= 10
"""

DISTINCT_EDITS_SQL = _EDITS_SQL

ALL_EDITS_SQL = "SELECT * FROM edit_events"

CHANNEL_LATENESS_SQL = """
WITH edits AS (SELECT DISTINCT edit_id, ts, channel FROM edit_events),
delays AS (
    SELECT channel, epoch_us(max(ts) OVER (ORDER BY edit_id)) - epoch_us(ts) AS delay FROM edits
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY delay) AS place, count(*) OVER (PARTITION BY channel) AS n
    FROM delays
)
SELECT channel, count(*) AS edits, count(*) FILTER (delay > 0) AS late_edits,
    min(delay) FILTER (100 * place >= 99 * n) / 1e6 AS p99_delay, max(delay) / 1e6 AS max_delay
FROM ranked GROUP BY channel
"""
