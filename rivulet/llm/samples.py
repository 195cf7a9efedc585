"""Training rows: which are held out, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def is_held_out(id: str, parts: int = 5, part: int = 0) -> Column:
    """True for the ids that no model learns from: one of ``parts`` equal shares
    by a checksum. Null ids are not held out."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % parts == part, F.lit(False))


def bounded_sample(frame: DataFrame, id: str, most: int) -> DataFrame:
    """All rows if there are ``most`` or fewer, else about ``most`` of them,
    chosen by a hash of ``id`` so that each run takes the same ones."""
    share = most / max(1, frame.count())
    if share >= 1:
        return frame
    return frame.where(F.pmod(F.xxhash64(id), F.lit(1 << 40)) < int(share * (1 << 40)))
