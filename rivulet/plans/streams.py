"""Streaming jobs.

Every job reads records as a stream with a fixed schema, from files landing in
a folder or from a message queue, and appends them to a landed table below
``work_dir``. The result is then the batch job over everything landed so far,
so it is the same whatever the micro-batch boundaries are, and rows that
arrive late or repeatedly count as they should. No per-row state is kept.

Called again with the same ``work_dir``, a job resumes from its checkpoint: no
row is lost or landed twice. ``glob`` picks the files of the folder (by default
the table's own file or folder) and ``max_files`` bounds each micro-batch. To
keep a table current without an end, run :func:`start_landing` and call the
batch jobs on the folder it fills whenever results are wanted.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from rivulet.functions import decode_utf8, parse_long
from rivulet.plans import edits, feeds, items, messages, people, sensors, words
from rivulet.session import work_path
from rivulet.sources.batches import BatchTable, LatestTable
from rivulet.sources.kafka import decode_records, parse_json_values, read_kafka
from rivulet.sources.tables import SCHEMAS, materialize, read_table, stream_table, table_path
from rivulet.streaming import processors
from rivulet.streaming.final_windows import FinalWindows
from rivulet.streaming.runner import run_available


def _dir(spark: SparkSession, work_dir: str | None, job: str) -> str:
    return (work_dir or work_path(spark, "streams", job)).rstrip("/")


def _writer(rows: DataFrame, tables_dir: str, table: str):
    return rows.writeStream.format("parquet").option("path", table_path(tables_dir, table)).outputMode("append")


def start_landing(rows: DataFrame, tables_dir: str, table: str, every: str = "1 minute") -> StreamingQuery:
    """Append a stream of rows to ``<tables_dir>/<table>.parquet`` until the
    returned query is stopped. The checkpoint lies beside the table."""
    writer = _writer(rows, tables_dir, table).option("checkpointLocation", f"{tables_dir.rstrip('/')}/checkpoint-{table}")
    return writer.trigger(processingTime=every).start()


def _land(rows: DataFrame, base: str, table: str) -> str:
    """Append what is available now to the landed table; return its folder."""
    tables_dir = f"{base}/landed"
    run_available(_writer(rows, tables_dir, table), f"{tables_dir}/checkpoint-{table}")
    return tables_dir


def _file_job(table: str, job: str, batch: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The streaming form of a batch job over one table of landing files."""

    def run(
        spark: SparkSession,
        source_dir: str,
        work_dir: str | None = None,
        glob: str | None = None,
        max_files: int | None = None,
        **options,
    ) -> DataFrame:
        base = _dir(spark, work_dir, job)
        rows = stream_table(spark, source_dir, table, SCHEMAS[table], max_files, glob)
        return materialize(batch(spark, _land(rows, base, table), **options), f"{base}/result")

    run.__name__ = run.__qualname__ = f"{job}_stream"
    run.__doc__ = f"Streaming form of ``{batch.__name__}`` over ``{table}``; its options are passed on."
    return run


running_item_count_stream = _file_job("item_lines", "running_item_count", items.running_item_count)
frequent_items_by_source_stream = _file_job("item_lines", "frequent_items_by_source", items.frequent_items_by_source)
category_running_count_stream = _file_job("people_lines", "category_running_count", people.category_running_count)
sensor_probe_stream = _file_job("sensor_log", "sensor_probes", sensors.sensor_probe_answers)
delimited_segments_stream = _file_job("value_feed", "delimited_segments", feeds.segment_window_concat)
edit_volume_stream = _file_job("edit_events", "edit_volume", edits.edit_volume_windows)
running_byte_total_stream = _file_job("edit_events", "running_byte_total", edits.running_byte_total)
sensor_alarm_stream = _file_job("sensor_log", "sensor_alarms", sensors.sensor_alarms)
word_count_stream = _file_job("text_lines", "word_count", words.word_count)


def running_histogram_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_entries: int = 64, **files) -> DataFrame:
    """For every row with a kind, its sensor's kind-to-count map so far; more
    than ``max_entries`` kinds fail the job."""
    run = _file_job("sensor_log", "running_histogram", sensors.running_histogram)
    return run(spark, source_dir, work_dir, max_kinds=max_entries, **files)


def frequent_items_trace_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    k: int = 3,
    glob: str | None = None,
    max_files: int | None = None,
    on_late: str = "count",
) -> DataFrame:
    """Per feed, every live counter after each item: ``source, seq, ts, item,
    count``. Late rows count in their place; with ``on_late="fail"`` the
    summaries are kept in state instead, and a row older than its feed's
    progress stops the job."""
    if on_late == "count":
        run = _file_job("item_lines", "frequent_items_trace", items.frequent_items_trace_by_source)
        return run(spark, source_dir, work_dir, glob, max_files, k=k)
    base = _dir(spark, work_dir, "frequent_items_trace")
    lines = stream_table(spark, source_dir, "item_lines", SCHEMAS["item_lines"], max_files, glob)
    valid = lines.select("seq", "ts", "source", parse_long("line").alias("item")).where(F.col("item").isNotNull())
    function, output, state = processors.frequent_items_processor(
        ["source"], "seq", "item", k, ["STRING"], "BIGINT", carry=[("ts", "TIMESTAMP")], on_late=on_late
    )
    trace = valid.groupBy("source").applyInPandasWithState(function, output, state, "append", GroupStateTimeout.NoTimeout)
    run_available(trace.writeStream.format("parquet").option("path", f"{base}/trace").outputMode("append"), f"{base}/checkpoint")
    return spark.read.schema(trace.schema).parquet(f"{base}/trace")


def windowed_frequent_items_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    k: int = 3,
    width: str = "3 seconds",
    clock: bool = False,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """One never-reset summary over the whole stream; per tumbling window each
    item's last count minus the window minimum, as one map. With ``clock`` the
    window time is when a row was landed instead of its ``ts``. Lines that are
    not integers are written to a quarantine below ``work_dir``."""
    base = _dir(spark, work_dir, "windowed_frequent_items")
    lines = stream_table(spark, source_dir, "item_lines", SCHEMAS["item_lines"], max_files, glob)
    if clock:
        lines = lines.withColumn("ts", F.current_timestamp())
    landed = _land(lines, base, "item_lines")
    if clock:  # a line that is delivered again counts when it first arrived
        first = read_table(spark, landed, "item_lines").groupBy("seq", "source", "line").agg(F.min("ts").alias("ts"))
        landed = f"{base}/first"
        materialize(first, table_path(landed, "item_lines"))
    items.item_parse_rejects(spark, landed, f"{base}/quarantine")
    return materialize(items.windowed_frequent_items(spark, landed, k, width), f"{base}/result")


def arrival_time_windows(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, width: str = "3 seconds", glob: str | None = None
) -> DataFrame:
    """The windowed frequent-items stream by the clock at ingestion."""
    return windowed_frequent_items_stream(spark, source_dir, work_dir, width=width, clock=True, glob=glob)


def keyed_frequent_items_stream(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, k: int = 3, **files
) -> DataFrame:
    """One summary per feed with a valid item, possibly empty: ``source,
    counts``."""

    def summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
        lines = read_table(spark, tables_dir, "item_lines")
        valid = lines.where(parse_long("line").isNotNull()).select("source").distinct()
        final = items.frequent_items_by_key(spark, tables_dir, k)
        entry = F.when(F.col("item").isNotNull(), F.struct("item", "count"))
        return valid.join(final, "source", "left").groupBy("source").agg(
            F.map_from_entries(F.collect_list(entry)).alias("counts")  # fewer than k entries
        )

    return _file_job("item_lines", "keyed_frequent_items", summaries)(spark, source_dir, work_dir, **files)


def edit_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    glob: str | None = None,
    max_files: int | None = None,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every edit once. With ``topic`` the edits are JSON messages of a queue
    instead of files."""
    base = _dir(spark, work_dir, "edit_feed_ingest")
    if topic:
        rows = parse_json_values(read_kafka(spark, topic, bootstrap_servers, options), SCHEMAS["edit_events"])
        rows = rows.where(F.col("edit_id").isNotNull())
    else:
        rows = stream_table(spark, source_dir, "edit_events", SCHEMAS["edit_events"], max_files, glob)
    landed = read_table(spark, _land(rows, base, "edit_events"), "edit_events")
    return materialize(landed.distinct(), f"{base}/edits")


def edit_volume_final_windows(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    width: str = "5 seconds",
    wait: int = 600,
    glob: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Byte change per user in windows that are final: ``user, window_start,
    window_end, bytes``.

    Edits arrive in the order of ``edit_id``. A window closes once an edit from
    ``wait`` seconds after its end arrives; its rows are then appended, and edits
    that come later go to ``<work_dir>/late``. With ``every``, such as ``"1
    minute"``, the stream runs on in the background until it is stopped, and the
    returned table holds the windows closed so far."""
    base = _dir(spark, work_dir, "edit_volume_final")

    def windows(spark: SparkSession) -> FinalWindows:
        return FinalWindows(spark, base, SCHEMAS["edit_events"], "edit_id", "ts", "byte_diff", ["user"], width, wait)

    def add(edits: DataFrame, number: int) -> None:
        windows(edits.sparkSession).add(edits, number)

    writer = stream_table(spark, source_dir, "edit_events", None, max_files, glob).writeStream.foreachBatch(add)
    if every:
        writer.option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=every).start()
    else:
        run_available(writer, f"{base}/checkpoint")
    return windows(spark).closed.read().withColumnRenamed("total", "bytes")


def keyed_pass_through(spark: SparkSession, source_dir: str, work_dir: str | None = None, **files) -> DataFrame:
    """Route every edit to its user's task and pass it through unchanged."""

    def routed(spark: SparkSession, tables_dir: str) -> DataFrame:
        return read_table(spark, tables_dir, "edit_events").repartition("user")

    return _file_job("edit_events", "keyed_pass_through", routed)(spark, source_dir, work_dir, **files)


def _records(spark, source_dir, glob, max_files, topics, bootstrap_servers, options) -> DataFrame:
    """Message-queue records as a stream, live or from landing files."""
    if bootstrap_servers:
        columns = [part.strip().split(" ")[0] for part in SCHEMAS["kafka_records"].split(",")]
        return read_kafka(spark, topics, bootstrap_servers, options).select(*columns)
    records = stream_table(spark, source_dir, "kafka_records", SCHEMAS["kafka_records"], max_files, glob)
    return records.where(F.col("topic").isin(*topics.split(","))) if topics else records


def _message_job(spark, source_dir, work_dir, job, batch, glob, max_files, topics, bootstrap_servers, options) -> DataFrame:
    base = _dir(spark, work_dir, job)
    records = _records(spark, source_dir, glob, max_files, topics, bootstrap_servers, options)
    return materialize(batch(_land(records, base, "kafka_records")), f"{base}/result")


def kafka_echo_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    topic: str = "clickstream",
    prefix: str = "hi: ",
    glob: str | None = None,
    max_files: int | None = None,
    bootstrap_servers: str | None = None,
    consumer_options: dict[str, str] | None = None,
) -> DataFrame:
    """Every message of one topic with a prefix, spread evenly over tasks:
    ``partition, offset, message``. With ``bootstrap_servers`` the topic is
    read live, else from landed files."""

    def echo(tables_dir: str) -> DataFrame:
        return messages.kafka_echo(spark, tables_dir, topic, prefix).hint("rebalance")

    return _message_job(
        spark, source_dir, work_dir, "kafka_echo", echo, glob, max_files, topic, bootstrap_servers, consumer_options
    )


def kafka_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    topics: str | None = None,
    glob: str | None = None,
    max_files: int | None = None,
    bootstrap_servers: str | None = None,
    consumer_options: dict[str, str] | None = None,
) -> DataFrame:
    """Words of every decoded message, counted per topic; ``topics``
    (comma-separated) limits the topics."""

    def count(tables_dir: str) -> DataFrame:
        return messages.kafka_word_count(spark, tables_dir)

    return _message_job(
        spark, source_dir, work_dir, "kafka_word_count", count, glob, max_files, topics, bootstrap_servers, consumer_options
    )


def topic_replay_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    topic: str = "clickstream",
    start: str | dict[int, int] | None = "2026-03-05T00:00:00Z",
    glob: str | None = None,
    max_files: int | None = None,
    bootstrap_servers: str | None = None,
    consumer_options: dict[str, str] | None = None,
) -> DataFrame:
    """The records of one topic from ``start`` on: a moment, the first offset
    for each partition, or None for the earliest record. See
    :func:`rivulet.plans.messages.records_from`.

    ``start`` counts on the first run only and is kept in ``work_dir``; later
    runs go on after the last record they read, whatever is passed then."""
    base = _dir(spark, work_dir, "topic_replay")
    kept = BatchTable(spark, f"{base}/start", "start STRING")
    kept.add(spark.createDataFrame([(json.dumps(start),)], "start STRING"), 0)
    start = json.loads(kept.read().first()["start"])
    if isinstance(start, dict):
        start = {int(partition): first for partition, first in start.items()}
    options = dict(consumer_options or {})
    if isinstance(start, str):  # the queue skips what lies before the moment
        moment = spark.range(1).select(F.unix_millis(F.lit(start).cast("timestamp"))).first()[0]
        options |= {"startingTimestamp": str(moment), "startingOffsetsByTimestampStrategy": "latest"}
    records = _records(spark, source_dir, glob, max_files, topic, bootstrap_servers, options)
    landed = read_table(spark, _land(records, base, "kafka_records"), "kafka_records")
    return materialize(messages.records_from(landed, start), f"{base}/result")


def topic_latest_by_key(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    glob: str | None = None,
    max_files: int | None = None,
    topics: str | None = None,
    bootstrap_servers: str | None = None,
    consumer_options: dict[str, str] | None = None,
    merge_every: int = 50,
) -> DataFrame:
    """The current value of every key, from change records: ``topic, key,
    value, ts, partition, offset``.

    The latest record of a key counts, by time, partition and offset, and a null
    value deletes the key. Each micro-batch is added to a stored table
    (:class:`rivulet.sources.batches.LatestTable`), so a run costs what is new,
    and records may arrive in any order. Records without a key are skipped."""
    base = _dir(spark, work_dir, "topic_latest_by_key")
    schema = "topic STRING, key STRING, value STRING, ts TIMESTAMP, partition INT, offset BIGINT"
    columns = [part.strip().split(" ")[0] for part in schema.split(",")]

    def table(spark: SparkSession) -> LatestTable:
        return LatestTable(spark, f"{base}/table", schema, ["topic", "key"], ["ts", "partition", "offset"], merge_every)

    def add(records: DataFrame, number: int) -> None:
        table(records.sparkSession).add(decode_records(records).where(F.col("key").isNotNull()).select(*columns), number)

    records = _records(spark, source_dir, glob, max_files, topics, bootstrap_servers, consumer_options)
    run_available(records.writeStream.foreachBatch(add), f"{base}/checkpoint")
    return table(spark).read().where(F.col("value").isNotNull())


def land_edit_messages(records: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land the edits of a stream of message-queue records whose ``value`` is
    JSON; return all edits landed so far and the values that hold none.

    A value holds an edit if it is a JSON object with a readable ``edit_id`` and
    ``ts``. Each edit is landed once, as a typed row, however often and in
    however many micro-batches it is sent. Every other value goes unchanged to
    the quarantine, and null values are skipped. Both tables are written from the
    same micro-batch under its number, so one that is repeated after a stop adds
    nothing. :func:`start_edit_landing` does the same without an end."""
    run_available(records.writeStream.foreachBatch(_edit_lander(work_dir)), f"{work_dir}/checkpoint")
    edits, quarantine = _edit_tables(records.sparkSession, work_dir)
    return edits.read(), quarantine.read()


def start_edit_landing(records: DataFrame, work_dir: str, every: str = "1 minute") -> StreamingQuery:
    """Land edits as :func:`land_edit_messages` does until the returned query is
    stopped; either may go on where the other ended."""
    writer = records.writeStream.foreachBatch(_edit_lander(work_dir)).option("checkpointLocation", f"{work_dir}/checkpoint")
    return writer.trigger(processingTime=every).start()


def _edit_tables(spark: SparkSession, work_dir: str) -> tuple[BatchTable, BatchTable]:
    edits = BatchTable(spark, f"{work_dir}/edits", SCHEMAS["edit_events"])
    return edits, BatchTable(spark, f"{work_dir}/quarantine", "value BINARY")


def _edit_lander(work_dir: str) -> Callable[[DataFrame, int], None]:
    def land(records: DataFrame, number: int) -> None:
        edits, quarantine = _edit_tables(records.sparkSession, work_dir)
        values = records.where(F.col("value").isNotNull()).select("value")
        parsed = values.select("value", F.from_json(decode_utf8("value"), SCHEMAS["edit_events"]).alias("edit"))
        holds = F.coalesce(F.col("edit.edit_id").isNotNull() & F.col("edit.ts").isNotNull(), F.lit(False))
        new = parsed.where(holds).select("edit.*").dropDuplicates(["edit_id"])
        edits.add(new.join(edits.read(before=number).select("edit_id"), "edit_id", "left_anti"), number)
        quarantine.add(parsed.where(~holds).select("value"), number)

    return land
