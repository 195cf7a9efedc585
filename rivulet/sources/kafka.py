"""Message-queue records.

:func:`read_kafka` subscribes to a topic through Spark's Kafka source; the
connector package must be on the cluster's classpath. :func:`decode_records`
turns any Kafka-shaped frame (live, or records landed as files) into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import decode_utf8

# Options that Spark's Kafka source takes itself, in lower case.
SOURCE_OPTIONS = frozenset(
    "startingoffsets endingoffsets startingtimestamp endingtimestamp startingoffsetsbytimestamp "
    "endingoffsetsbytimestamp startingoffsetsbytimestampstrategy failondataloss kafkaconsumer.polltimeoutms "
    "fetchoffset.numretries fetchoffset.retryintervalms maxoffsetspertrigger minoffsetspertrigger maxtriggerdelay "
    "minpartitions maxrecordsperpartition groupidprefix includeheaders".split()
)


def read_kafka(
    spark: SparkSession,
    topics: str,
    bootstrap_servers: str,
    consumer_options: dict[str, str] | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Subscribe to ``topics`` (comma-separated). Options of Spark's source,
    such as ``startingOffsets``, are passed on as they are, all others to the
    consumer with the ``kafka.`` prefix. A first run starts at the earliest
    record unless told otherwise; offsets of a streaming query are kept in its
    checkpoint, so a restart resumes after the last processed record. The
    frame has the Kafka columns, with the record time renamed to ``ts``."""
    if not topics:
        raise ValueError("a topic is required")
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("subscribe", topics)
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers).option("startingOffsets", "earliest")
    for key, value in (consumer_options or {}).items():
        own = key.startswith("kafka.") or key.lower() in SOURCE_OPTIONS
        reader = reader.option(key if own else f"kafka.{key}", value)
    return reader.load().withColumnRenamed("timestamp", "ts")


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text, each invalid sequence becoming
    U+FFFD; NULL keys and values (tombstones) stay NULL. The record's position
    (topic, partition, offset) is kept for ordering and de-duplication."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "ts",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def parse_json_values(records: DataFrame, schema: str, value: str = "value") -> DataFrame:
    """Records whose decoded value is a JSON object of ``schema`` (for example
    edit events published to a topic), as typed columns; values that do not
    parse give NULL columns."""
    decoded = decode_utf8(value) if dict(records.dtypes).get(value) == "binary" else F.col(value)
    return records.select(F.from_json(decoded, schema).alias("_j")).select("_j.*")
