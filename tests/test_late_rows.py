"""Streams over files in any order, tables kept as folders, and extreme input."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.functions import csv_fields
from rivulet.operators.running import running_aggregates, suggest_block_span
from rivulet.plans import items, sensors, streams
from rivulet.sources.kafka import read_kafka
from tests.helpers import spark_rows, tables_dir


def shuffled_folder(table: str, parts: int = 40) -> str:
    """A tables folder with ``table`` as a folder of files whose order by time
    has nothing to do with their rows."""
    source = pq.read_table(os.path.join(tables_dir("sf0.001"), f"{table}.parquet"))
    folder = tempfile.mkdtemp(prefix="late-")
    os.makedirs(os.path.join(folder, f"{table}.parquet"))
    order = list(range(parts))
    random.Random(1).shuffle(order)
    for age, part in enumerate(order):
        path = os.path.join(folder, f"{table}.parquet", f"part-{part:03d}.parquet")
        start, end = part * source.num_rows // parts, (part + 1) * source.num_rows // parts
        pq.write_table(source.slice(start, end - start), path)
        os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))
    return folder


@pytest.mark.parametrize(
    "stream, batch, table",
    [
        (streams.running_item_count_stream, items.running_item_count, "item_lines"),
        (streams.frequent_items_trace_stream, items.frequent_items_trace_by_source, "item_lines"),
        (streams.running_histogram_stream, sensors.running_histogram, "sensor_log"),
    ],
)
def test_file_order_does_not_matter(spark, stream, batch, table):
    got = stream(spark, shuffled_folder(table), max_files=7)
    assert spark_rows(got) == spark_rows(batch(spark, tables_dir("sf0.001")))


def test_missing_input_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.word_count_stream(spark, str(tmp_path))


def test_histogram_limit_fails_loudly(spark):
    with pytest.raises(ValueError, match="distinct values"):
        streams.running_histogram_stream(spark, tables_dir("sf0.001"), max_entries=2)


def test_landing_runs_until_stopped(spark, tmp_path):
    rows = spark.readStream.format("rate").option("rowsPerSecond", 50).load()
    query = streams.start_landing(rows, str(tmp_path), "ticks", every="1 second")
    try:
        for _ in range(60):
            query.awaitTermination(1)
            if (query.lastProgress or {}).get("numInputRows"):
                break
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(str(tmp_path / "ticks.parquet")).count() > 0


def test_long_quoted_field(spark):
    line = '1,"' + "a, " * 40_000 + '",x'
    fields = spark.createDataFrame([(line,)], "s STRING").select(csv_fields("s").alias("f")).first().f
    assert [len(x) for x in fields] == [1, 120_000, 1]


@pytest.mark.parametrize("ids", [[i * 10**15 for i in range(1000)], [*range(999), 2**62], [-(2**62), 0, 2**62]])
def test_widely_spaced_order_values(spark, ids):
    rows = spark.createDataFrame([(i, 1) for i in ids], "id BIGINT, k INT")
    span = suggest_block_span(rows, "id", rows_per_block=100)
    out = running_aggregates(rows, ["k"], "id", {"n": ("sum", F.lit(1).cast("bigint"))}, span)
    assert [r.n for r in out.orderBy("id").collect()] == list(range(1, len(ids) + 1))


def test_kafka_options_reach_the_source():
    class Reader:
        """Stands in for Spark's reader and remembers its options."""

        def __init__(self):
            self.options = {}

        def format(self, name):
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            return self

        def withColumnRenamed(self, old, new):
            return self

    class Session:
        readStream = Reader()

    read_kafka(Session(), "a", "host:1", {"maxOffsetsPerTrigger": "5", "group.id": "g"})
    options = Session.readStream.options
    assert options["startingOffsets"] == "earliest" and options["maxOffsetsPerTrigger"] == "5"
    assert options["kafka.group.id"] == "g"
