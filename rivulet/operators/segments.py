"""Delimiter-closed segments and their windowed concatenation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import running_aggregates


def split_on_delimiter(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    block_span: int | Column,
    delimiter: int = 1,
    carry: Sequence[str] = ("ts",),
    name: str = "segment",
) -> DataFrame:
    """Cut each key's value sequence at every ``delimiter``.

    Values other than the delimiter are buffered; a delimiter closes a
    non-empty buffer into one row: ``(keys..., order, carry..., segment)``
    stamped with the closing row's order and carried columns, where the
    segment is each value in decimal followed by one space. Empty segments
    and values after the key's last delimiter give no row; NULL values are
    skipped.

    Every row belongs to the segment numbered by the delimiters strictly
    before it, which is a running count; the delimiter that closes a segment
    shares its number, so one group-by builds each segment with its closing
    row and no join. A streaming input buffers open segments in state per
    key instead.
    """
    keys, carry = list(keys), list(carry)
    if df.isStreaming:
        from rivulet.streaming.dual import segment_stream

        if len(keys) != 1:
            raise ValueError("streaming segments take exactly one key column")
        return segment_stream(df, keys[0], order, value, delimiter, carry).withColumnRenamed("segment", name)
    v = df.where(F.col(value).isNotNull()).select(*keys, order, *carry, value)
    v = v.withColumn("_is_d", (F.col(value) == F.lit(delimiter)).cast("int"))
    v = running_aggregates(v, keys, order, {"_n_d": ("sum", F.col("_is_d").cast("bigint"))}, block_span)
    v = v.withColumn("_seg", F.col("_n_d") - F.col("_is_d"))
    text = F.expr(
        f"listagg(CASE WHEN _is_d = 0 THEN concat(CAST(`{value}` AS STRING), ' ') END, '') "
        f"WITHIN GROUP (ORDER BY `{order}`)"
    )
    grouped = v.groupBy(*keys, "_seg").agg(
        F.max("_is_d").alias("_closed"),
        F.sum(1 - F.col("_is_d")).alias("_n_values"),
        F.max_by(order, "_is_d").alias(order),
        *[F.max_by(c, "_is_d").alias(c) for c in carry],
        text.alias(name),
    )
    return grouped.where((F.col("_closed") == 1) & (F.col("_n_values") > 0)).select(*keys, order, *carry, name)
