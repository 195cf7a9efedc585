"""Text files in and out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import csv_fields, is_plain_integer


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``line``.

    A text scan carries no line number; jobs that depend on order take it from
    the data (for example a sequence column) rather than from file position.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def write_text(df: DataFrame, path: str, line: str | Column, mode: str = "overwrite") -> None:
    """Write one text line per row into a folder of part files."""
    text = F.col(line) if isinstance(line, str) else line
    df.select(text.cast("string").alias("value")).write.mode(mode).text(path)


def parse_csv_lines(
    lines: DataFrame, columns: list[tuple[str, str]], line: str = "line", required: int | None = None
) -> DataFrame:
    """Typed fields of CSV lines (comma separated, double-quote quoting).

    Adds ``valid`` and one column per ``(name, type)`` of ``columns``, NULL
    when the line is invalid. A line is valid when it has at least
    ``required`` fields (default: all of ``columns``; extra fields are
    ignored) and each integral field is a plain integer in range, each other
    non-string field casts. Validity is decided per line, never by which
    columns a job later selects.
    """
    required = len(columns) if required is None else required
    f = csv_fields(line)
    parsed = lines.withColumn("_f", f)
    valid = F.size("_f") >= required
    typed = []
    for i, (name, dtype) in enumerate(columns):
        raw = F.get("_f", i)
        if dtype.lower() in ("bigint", "int", "integer", "long", "smallint", "tinyint"):
            valid = valid & is_plain_integer(raw)
            typed.append((name, raw.try_cast(dtype)))
        elif dtype.lower() in ("string", "varchar"):
            typed.append((name, raw))
        else:
            valid = valid & raw.try_cast(dtype).isNotNull()
            typed.append((name, raw.try_cast(dtype)))
    out = parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return out.select(
        *lines.columns, "valid", *[F.when(F.col("valid"), expr).alias(name) for name, expr in typed]
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    columns: list[tuple[str, str]],
    header_line: str | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read CSV files with a fixed schema as typed rows, dropping the header
    line(s) equal to ``header_line`` and every invalid line."""
    lines = read_lines(spark, path, streaming)
    if header_line is not None:
        lines = lines.where(F.col("line") != header_line)
    return parse_csv_lines(lines, columns).where("valid").drop("valid", "line")


def write_console(df: DataFrame, rows: int = 20):
    """Print result rows: ``show`` for a batch; for a stream, a console
    writer to be started (``.start()``) by the caller."""
    if df.isStreaming:
        return df.writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
    df.show(rows, truncate=False)
    return None
