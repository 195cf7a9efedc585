"""Streaming plans for the ordered operators.

The batch operators in :mod:`rivulet.operators` call these when their input
is a streaming frame, so one function serves both modes: per-key state lives
in an ``applyInPandasWithState`` processor, which drops rows that are not
beyond the key's last processed order value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rivulet.streaming import processors

_ONE = "_one"


def _types(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [df.schema[c].dataType.simpleString() for c in cols]


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(_ONE, F.lit(0)), [_ONE]


def _apply(df: DataFrame, keys: list[str], processor) -> DataFrame:
    func, output_schema, state_schema = processor
    return df.groupBy(*keys).applyInPandasWithState(
        func, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _unkeyed(out: DataFrame, keys: Sequence[str]) -> DataFrame:
    return out if list(keys) else out.drop(_ONE)


def summary_stream(
    df: DataFrame, item: str, order: str, k: int, keys: Sequence[str], carry: Sequence[str], emit: str
) -> DataFrame:
    src, gk = _keyed(df.where(F.col(item).isNotNull()), keys)
    carry = list(carry)
    proc = processors.frequent_items_processor(
        gk, order, item, k, _types(src, gk), _types(src, [item])[0],
        carry=list(zip(carry, _types(src, carry))), emit=emit,
    )
    return _unkeyed(_apply(src, gk, proc), keys)


def running_stream(
    df: DataFrame, keys: Sequence[str], order: str, aggs: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    src = df.withColumns({f"_v_{n}": expr for n, (_, expr) in aggs.items()})
    src, gk = _keyed(src, keys)
    others = [c for c in df.columns if c not in gk and c != order]
    proc = processors.running_aggregates_processor(
        gk, order, _types(src, gk), [(n, kind, f"_v_{n}") for n, (kind, _) in aggs.items()],
        passthrough=list(zip(others, _types(src, others))),
    )
    return _unkeyed(_apply(src, gk, proc), keys)


def probe_stream(df: DataFrame, key: str, order: str, kind: str, reading: str, **codes) -> DataFrame:
    proc = processors.probe_processor(key, _types(df, [key])[0], order, kind, reading, **codes)
    return _apply(df.select(key, order, kind, reading), [key], proc)


def segment_stream(
    df: DataFrame, key: str, order: str, value: str, delimiter: int, carry: Sequence[str]
) -> DataFrame:
    carry = list(carry)
    src = df.where(F.col(value).isNotNull()).select(key, order, *carry, value)
    proc = processors.segment_processor(
        key, _types(src, [key])[0], order, value, delimiter, carry=list(zip(carry, _types(src, carry)))
    )
    return _apply(src, [key], proc)


def histogram_stream(df: DataFrame, key: str, order: str, value: str, max_entries: int) -> DataFrame:
    src = df.where(F.col(value).isNotNull()).select(key, order, value)
    proc = processors.histogram_processor(key, _types(src, [key])[0], order, value, _types(src, [value])[0], max_entries)
    return _apply(src, [key], proc)
