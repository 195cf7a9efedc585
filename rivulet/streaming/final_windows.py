"""Windowed totals that are published once, when no more rows can join them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.running import running_aggregates, suggest_block_span
from rivulet.operators.windows import with_window
from rivulet.sources.batches import BatchTable


class FinalWindows:
    """Sums per key and tumbling window of a stream that arrives in the order of
    an integer column.

    A window closes, for all keys, once a row arrives whose time lies ``wait``
    seconds or more behind the window's end. Whether a row is late depends only
    on the rows before it, not on micro-batches. Each micro-batch is judged by
    what the one before it left: the newest time, the last ``order`` value and
    the totals of open windows. So a run costs what is new, and a batch that is
    repeated after a stop adds nothing.

    ``closed`` holds the sums of closed windows, ``late`` the rows that came
    after their window had closed. Rows at or below the last ``order`` value are
    repeated deliveries and are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: str, ts: str, value: str, keys: Sequence[str], width: str, wait: int
    ) -> None:
        self.order, self.ts, self.value, self.keys, self.width, self.wait = order, ts, value, list(keys), width, wait
        rows = spark.createDataFrame([], schema)
        group = [f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in self.keys]
        totals = ", ".join([*group, "window_start TIMESTAMP, window_end TIMESTAMP, total BIGINT"])
        self.late = BatchTable(spark, f"{path}/late", schema)
        self.closed = BatchTable(spark, f"{path}/closed", totals)
        self._totals = BatchTable(spark, f"{path}/totals", totals)
        self._progress = BatchTable(spark, f"{path}/progress", "last BIGINT, newest BIGINT")

    def add(self, rows: DataFrame, number: int) -> None:
        done = self._progress.batches()
        if number in done:
            return
        before = max((n for n in done if n < number), default=-1)
        last, newest = self._progress.read(before - 1, before + 1).first() or (None, None)
        new = drop_redelivered(rows if last is None else rows.where(F.col(self.order) > last))
        top = new.agg(F.max(self.order), F.max(F.unix_micros(self.ts))).first()
        span = suggest_block_span(new.select(self.order), self.order)
        seen = running_aggregates(new, [], self.order, {"_newest": ("max", F.unix_micros(self.ts))}, span)
        seen = with_window(seen, self.ts, self.width)
        late = F.greatest("_newest", F.lit(newest).cast("bigint")) >= self._closes_at()
        self.late.add(seen.where(late).select(rows.columns), number)

        group = [*self.keys, "window_start", "window_end"]
        fresh = seen.where(~late).select(*group, F.col(self.value).cast("bigint").alias("total"))
        carried = self._totals.read(before - 1, before + 1)
        if newest is not None:
            carried = carried.where(self._closes_at() > newest)
        totals = carried.unionByName(fresh).groupBy(*group).agg(F.sum("total").alias("total"))
        self._totals.add(totals, number)
        last, newest = (max((x for x in pair if x is not None), default=None) for pair in zip((last, newest), top, strict=True))
        if newest is not None:
            closed = self._totals.read(number - 1, number + 1).where(self._closes_at() <= newest)
            self.closed.add(closed.withColumn("total", F.coalesce("total", F.lit(0))), number)
        self._progress.add(rows.sparkSession.createDataFrame([(last, newest)], self._progress.schema), number)

    def _closes_at(self):
        return F.unix_micros("window_end") + self.wait * 1_000_000
