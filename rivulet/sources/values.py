"""Literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def from_values(
    spark: SparkSession, rows: Sequence[Sequence], schema: str, order_column: str | None = "seq"
) -> DataFrame:
    """A frame of literal rows. With ``order_column`` each row also gets its
    zero-based position, so order-sensitive operators can follow the order
    in which the values were given."""
    data = [tuple(r) for r in rows]
    if order_column:
        data = [(i, *r) for i, r in enumerate(data)]
        schema = f"{order_column} BIGINT, {schema}"
    return spark.createDataFrame(data, schema)
