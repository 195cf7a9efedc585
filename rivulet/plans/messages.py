"""Jobs over message-queue records (``kafka_records``) landed as files.
Records sharing topic, partition and offset are one record."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import decode_utf8, tokens
from rivulet.operators.dedup import drop_redelivered
from rivulet.sources.kafka import decode_records
from rivulet.sources.tables import read_table

TABLE = "kafka_records"


def kafka_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record once, with key and value decoded as UTF-8 text."""
    records = drop_redelivered(read_table(spark, tables_dir, TABLE))
    return decode_records(records)


def kafka_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the message word count: words of every decoded value,
    counted per topic."""
    records = drop_redelivered(read_table(spark, tables_dir, TABLE).select("topic", "partition", "offset", "value"))
    values = records.where(F.col("value").isNotNull()).select("topic", decode_utf8("value").alias("value"))
    words = values.select("topic", F.explode(tokens("value")).alias("word"))
    return words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("count"))


def kafka_echo(spark: SparkSession, tables_dir: str, topic: str = "clickstream", prefix: str = "hi: ") -> DataFrame:
    """Batch form of the echo job: every message of one topic, prefixed."""
    records = read_table(spark, tables_dir, TABLE).where(F.col("topic") == topic)
    records = drop_redelivered(records.select("topic", "partition", "offset", "value")).where(F.col("value").isNotNull())
    message = F.concat(F.lit(prefix), decode_utf8("value"))
    return records.select("partition", "offset", message.alias("message"))


def records_from(records: DataFrame, start: str | dict[int, int] | None) -> DataFrame:
    """The records of one topic from a starting point on, once each, as
    ``partition, offset, ts, value``.

    ``start`` is a moment, the first offset for each partition, or None for all
    records. A moment means each partition's first record from then on: later
    records count even if their own time is earlier, and a partition without
    such a record gives none, as does one that the offsets don't name."""
    records = drop_redelivered(records.select("partition", "offset", "ts", "value"))
    if isinstance(start, dict):
        firsts = [(F.col("partition") == partition) & (F.col("offset") >= first) for partition, first in start.items()]
        records = records.where(reduce(or_, firsts, F.lit(False)))
    elif start is not None:
        later = records.where(F.col("ts") >= F.lit(start).cast("timestamp"))
        firsts = later.groupBy(F.col("partition").alias("of")).agg(F.min("offset").alias("first"))
        records = records.join(firsts, (F.col("partition") == F.col("of")) & (F.col("offset") >= F.col("first")))
    return records.select("partition", "offset", "ts", decode_utf8("value").alias("value"))
