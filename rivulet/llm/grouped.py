"""Groups of rows that arrive sorted, handed over whole."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``key`` so that no key spans two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        last = int(np.flatnonzero(keys == keys[-1])[0])
        if last:
            yield pd.concat([*held, frame.iloc[:last]], ignore_index=True)
            held = []
        held.append(frame.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def map_groups(frame: DataFrame, key: str, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``function`` to frames that each hold one or more whole groups of
    ``key``, sorted by it. Cheaper than one call per group where most groups
    are small; a group must fit into a task's memory."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in whole_groups(frames, key):
            yield function(whole)

    return frame.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)
