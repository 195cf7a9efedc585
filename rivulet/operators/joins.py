"""Joins that several operators share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_group_facts(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each row what ``facts`` holds for its group: at most one row per
    value of ``keys``, where NULL is a value like any other. Rows of groups
    without facts get NULLs."""
    names = {key: f"_group_{i}" for i, key in enumerate(keys)}
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()])
    return rows.join(facts.withColumnsRenamed(names), same, "left").drop(*names.values())
