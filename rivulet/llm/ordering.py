"""Positions of rows in a total order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rivulet.llm.storage import Workspace

SHIFT = 33  # monotonically_increasing_id keeps the partition above this bit


def numbered(frame: DataFrame, order: list[Column], space: Workspace, name: str = "position") -> DataFrame:
    """Add ``name``, each row's position from 0 in ``order``.

    Rows are dealt to ranges of the order and sorted there. A row's position is
    its place in its range plus the rows of all ranges before, of which the
    driver reads one count each. Rows that ``order`` holds equal get positions
    in any order, but all of them go to one task: end ``order`` with a column
    that tells rows apart.
    """
    ranges = space.keep(
        frame.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    )
    part = F.shiftright(name, SHIFT)
    sizes = sorted(ranges.groupBy(part.alias("range")).count().collect())
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before - (number << SHIFT)))
        before += size
    offsets = frame.sparkSession.createDataFrame(starts, "`range of rows` long, `rows before` long")
    return (
        ranges.join(F.broadcast(offsets), part == F.col("range of rows"))  # one row for each range
        .withColumn(name, F.col(name) + F.col("rows before"))
        .drop("range of rows", "rows before")
    )
