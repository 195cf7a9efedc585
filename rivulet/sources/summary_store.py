"""A stored table of frequent-item summaries kept current by merges.

Layout below the store folder:

* ``versions/v=<n>/``: the whole summary table after the ``n``-th merged day;
* ``ledger/v=<n>/``: the day merged into version ``n``.

A run merges all pending days in one job: per key, the stored summary is
folded with each day's summary in ascending day order (bounded merge), and
every intermediate table is written as a version. Versions are written
before the ledger, so a run interrupted in between is simply redone (it
overwrites the same versions). Days already in the ledger are skipped,
which makes reruns idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _missing(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error)


class SummaryStore:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], item_type: str, k: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.k = k
        self.item_type = item_type
        key_fields = ", ".join(f"`{c}` STRING" for c in self.keys)
        self.schema = f"{key_fields}, item {item_type}, count BIGINT"

    def ledger(self) -> list[tuple[int, dt.datetime]]:
        """Merged versions and their days, in version order."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/ledger").select("v", "day").collect()
        except Exception as error:
            if _missing(error):
                return []
            raise
        return sorted((int(r.v), r.day) for r in rows)

    def merged_days(self) -> set:
        return {day for _, day in self.ledger()}

    def version(self) -> int:
        ledger = self.ledger()
        return ledger[-1][0] if ledger else 0

    def read_version(self, v: int) -> DataFrame:
        if v > 0:
            try:
                return self.spark.read.parquet(f"{self.path}/versions/v={v:06d}")
            except Exception as error:
                if not _missing(error):
                    raise
        return self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        return self.read_version(self.version())

    def merge_days(self, day_summaries: DataFrame, days: Sequence[dt.datetime]) -> int:
        """Fold the summaries of ``days`` (rows ``keys..., day, item, count``)
        into the store in ascending day order, skipping days already merged.
        Returns the number of days merged."""
        ledger = self.ledger()
        done = {d for _, d in ledger}
        pending = sorted(d for d in days if d not in done)
        if not pending:
            return 0
        base = ledger[-1][0] if ledger else 0
        keys, k, n = self.keys, self.k, len(pending)
        day_index = {day: i for i, day in enumerate(pending)}
        index = F.create_map(*[x for i, d in enumerate(pending) for x in (F.lit(d), F.lit(i))])

        staged = day_summaries.where(F.col("day").isin(*pending)).select(
            *keys, index[F.col("day")].alias("_step"), "item", "count"
        )
        stored = self.read_version(base).select(*keys, F.lit(-1).alias("_step"), "item", "count")

        def fold(pdf: pd.DataFrame) -> pd.DataFrame:
            key_values = [pdf[c].iloc[0] for c in keys]
            state: dict = {}
            steps = pdf["_step"].to_numpy()
            for it, c in zip(pdf.loc[steps < 0, "item"], pdf.loc[steps < 0, "count"]):
                state[it] = int(c)
            by_step = {s: g for s, g in pdf[steps >= 0].groupby("_step")}
            out = []
            for step in range(n):
                day = by_step.get(step)
                if day is not None:
                    for it, c in zip(day["item"], day["count"]):
                        state[it] = state.get(it, 0) + int(c)
                ranked = sorted(state.values(), reverse=True)
                cut = ranked[k - 1] if len(ranked) >= k else 0
                state = {it: c - cut for it, c in state.items() if c - cut > 0}
                out.extend((*key_values, f"{base + step + 1:06d}", it, c) for it, c in state.items())
            return pd.DataFrame(out, columns=[*keys, "v", "item", "count"]).astype({"count": np.int64})

        out_schema = f"{', '.join(f'`{c}` STRING' for c in keys)}, v STRING, item {self.item_type}, count BIGINT"
        versions = stored.unionByName(staged).groupBy(*keys).applyInPandas(fold, out_schema)
        (
            versions.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("v")
            .parquet(f"{self.path}/versions")
        )
        ledger_rows = [(f"{base + i + 1:06d}", d) for d, i in day_index.items()]
        (
            self.spark.createDataFrame(ledger_rows, "v STRING, day TIMESTAMP")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("v")
            .parquet(f"{self.path}/ledger")
        )
        return n
