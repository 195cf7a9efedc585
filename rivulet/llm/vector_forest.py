"""Nearest vectors by inner product from forests of hash prefixes.

Each tree names every vector by a long string of hash digits and keeps the
strings sorted. A query descends all trees to the longest prefixes it shares,
then ascends them together, one digit at a time, until the rows under the
shared prefixes are many enough; these are scored exactly. A digit is the axis
that a vector lies closest to after a random projection.

Vectors are dealt into shards of bounded size, each with its own forest, and
queries into blocks; every block visits every shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rivulet.llm.grouped import bounds, map_groups
from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table

SHARD = 8192
QUERIES = 4096


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, and all of its
    components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class HashForest:
    """``trees`` sorted arrays of the hash strings of ``vectors``.

    Inner products are turned into angles by one more component that gives all
    vectors the same length.
    """

    def __init__(self, vectors: np.ndarray, trees: int = 48, digits: int = 3, seed: int = 1) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        longest = norms.max()
        rest = np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
        numbers = np.random.default_rng(seed)
        size = vectors.shape[1] + 1
        self.axes = min(64, size)
        self.turns = numbers.normal(size=(trees, digits, size, self.axes)).astype(np.float32)
        self.places = (2 * self.axes) ** np.arange(digits - 1, -1, -1, dtype=np.int64)
        names = self.names(np.column_stack([vectors / longest, rest]))
        self.order = np.argsort(names, axis=1, kind="stable")
        self.sorted = np.take_along_axis(names, self.order, axis=1)

    def names(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of every vector in every tree, as a number."""
        vectors = vectors.astype(np.float32)
        out = np.zeros((len(self.turns), len(vectors)), np.int64)
        rows = np.arange(len(vectors))
        for tree, turns in enumerate(self.turns):
            for turn, place in zip(turns, self.places, strict=True):
                turned = vectors @ turn
                axis = np.abs(turned).argmax(axis=1)
                out[tree] += (2 * axis + (turned[rows, axis] > 0)) * place
        return out

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query, the rows that share the longest prefixes under
        which all trees together hold ``least`` entries or more; all rows if
        not even the first digits do."""
        names = self.names(np.column_stack([queries, np.zeros(len(queries))]))
        trees = range(len(names))
        starts = np.zeros((len(self.places) + 1, *names.shape), np.int64)
        ends = np.full_like(starts, self.sorted.shape[1])
        for level, place in enumerate(self.places, 1):
            prefix = names // place * place
            for tree in trees:
                starts[level, tree] = np.searchsorted(self.sorted[tree], prefix[tree])
                ends[level, tree] = np.searchsorted(self.sorted[tree], prefix[tree] + place)
        held = (ends - starts).sum(axis=1) >= least
        levels = len(held) - 1 - np.argmax(held[::-1], axis=0)
        levels[~held.any(axis=0)] = 0
        found = []
        for query, level in enumerate(levels):
            if not level:
                found.append(np.arange(self.sorted.shape[1]))
                continue
            spans = zip(self.order, starts[level, :, query], ends[level, :, query], strict=True)
            hit = np.zeros(self.sorted.shape[1], bool)
            hit[np.concatenate([order[a:b] for order, a, b in spans])] = True
            found.append(np.flatnonzero(hit))
        return found


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding", least: int = 1500
) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` rows of largest inner product
    found for each row of ``queries``, best first, ties to the smaller id.

    Both tables have the columns ``id`` and ``vector``; other columns are
    ignored. A query is not compared with rows of its own id. Vectors that
    are null, zero, or hold null or non-finite components take no part, and
    only vectors of one length are compared. A row that is repeated can be
    found repeatedly. ``least`` candidates a shard give a recall above 0.9 on
    vectors without any structure, more on others.
    """
    space = Workspace(vectors.sparkSession, "hash-forest")
    named = lambda frame: frame.where(usable(F.col(vector))).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("dims")
    )
    rows, asked = named(vectors), named(queries)
    shards, blocks = -(-rows.count() // SHARD), -(-asked.count() // QUERIES)
    share = lambda parts: F.pmod(F.xxhash64("id"), F.lit(max(1, parts)))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(max(1, parts) - 1)))
    rows = rows.withColumn("shard", share(shards)).withColumn("block", every(blocks)).withColumn("asks", F.lit(False))
    asked = asked.withColumn("block", share(blocks)).withColumn("shard", every(shards)).withColumn("asks", F.lit(True))
    tiles = rows.unionByName(asked, allowMissingColumns=True).withColumn("tile", F.xxhash64("dims", "shard", "block"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        cuts = bounds(frame["tile"].to_numpy())
        return pd.concat([one(frame.iloc[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])

    def one(tile: pd.DataFrame) -> pd.DataFrame:
        asks = tile["asks"].to_numpy()
        ids = tile["id"].to_numpy()
        own, asking = ids[~asks], ids[asks]
        found: list[pd.DataFrame] = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(own) and len(asking):
            held = np.stack(tile["vector"].to_numpy()[~asks])
            wanted = np.stack(tile["vector"].to_numpy()[asks])
            forest = HashForest(held)
            for name, query, near in zip(asking, wanted, forest.candidates(wanted, least), strict=True):
                near = near[own[near] != name]
                scores = held[near] @ query
                if len(near) > k:
                    best = scores >= np.partition(scores, -k)[-k] - 1e-9 * np.abs(scores).max()
                    near = near[best]
                scores = (held[near] * query).sum(axis=1)  # equal vectors score equally
                first = np.lexsort((own[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": name, "id": own[near[first]], "score": scores[first]}))
        return pd.concat(found).astype({"query_id": np.int64, "id": np.int64, "score": float})

    columns = tiles.select("tile", "id", "vector", "asks")
    near = space.keep(map_groups(columns, "tile", search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return near.select("query_id", "rank", F.col("id").alias(id), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
