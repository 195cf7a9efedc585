"""Named Parquet tables, read as batches or as file streams.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``. Streams read the
same folder with a fixed schema, so new files landed there are picked up as
micro-batches without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fixed schemas of the raw inputs; streams never infer them.
SCHEMAS = {
    "item_lines": "seq BIGINT, ts TIMESTAMP, source STRING, line STRING",
    "edit_events": (
        "edit_id BIGINT, ts TIMESTAMP, channel STRING, title STRING, user STRING, "
        "byte_diff INT, summary STRING, is_minor BOOLEAN, is_new BOOLEAN, "
        "is_bot BOOLEAN, is_anonymous BOOLEAN"
    ),
    "sensor_log": "seq BIGINT, ts TIMESTAMP, sensor_id INT, kind INT, reading INT",
    "value_feed": "seq BIGINT, ts TIMESTAMP, channel STRING, value BIGINT",
    "kafka_records": (
        "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY"
    ),
    "text_lines": "line_id BIGINT, doc STRING, line_no INT, line STRING",
    "movie_lines": "line_id BIGINT, file STRING, line_no INT, line STRING",
    "people_lines": "line_id BIGINT, ts TIMESTAMP, line STRING",
    "shard_summaries": "summary_id BIGINT, k INT, item STRING, counter BIGINT, built_at TIMESTAMP",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str | None = None,
    schema: str | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read Parquet files landing in ``source_dir`` as a stream.

    A table is the file ``<name>.parquet`` or a folder of that name; ``glob``
    selects files of ``source_dir`` instead. It is an error if nothing is
    there yet. ``schema`` defaults to the table's fixed schema.
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    if schema is None:
        if name is None or name not in SCHEMAS:
            raise ValueError("a schema is required for streams of unknown tables")
        schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pattern = glob or (f"{name}.parquet" if name else "*")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{pattern}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no file matches {path}")
    if not glob and name and found[0].isDirectory():
        return reader.parquet(table_path(source_dir, name))
    return reader.option("pathGlobFilter", pattern).parquet(source_dir)


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read
    back, which also cuts the lineage of everything upstream."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
