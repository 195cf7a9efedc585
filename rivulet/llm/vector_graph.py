"""Near copies among vectors by searching robust-pruned neighbour graphs.

Vectors are dealt to the shards of their nearest cluster centres, several each,
so that shards overlap. Every shard builds a flat graph in which a vector keeps
only neighbours that no kept neighbour already leads to. The adjacency lists
of all shards are united, and each vector is looked up in its shards: a greedy
search starts at the medoid, and wherever it meets vectors within the wanted
range it goes on to all of their neighbours. Links are exact cosines. An audit
on sampled vectors measures the recall, and the search is repeated with more
overlap if it is too low. If no overlap is enough, all vectors of a label are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.grouped import bounds, map_groups
from rivulet.llm.samples import bounded_sample
from rivulet.llm.shingle_join import spanning_roots
from rivulet.llm.storage import Workspace
from rivulet.llm.vector_forest import usable
from rivulet.sources.tables import read_table

PART = 512
BLOCK = 4096  # vectors of a block where all are compared
DEGREE = 16
WIDTH = 32
COARSE = 11  # 2048 centres; where a label needs more cells, each centre is split by offsets


def search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray, reach: float = 2.0
) -> np.ndarray:
    """Greedy search for all queries at once, from the nodes ``starts`` of
    each. Returns the cosine with every node met and ``-inf`` for the rest.

    ``graph`` lists the neighbours of each node. A node is expanded while it
    is among the ``WIDTH`` nearest met, or if its cosine is ``reach`` or more.
    """
    met = np.full((len(queries), len(vectors)), -np.inf)
    open_ = np.zeros(met.shape, bool)

    def visit(rows: np.ndarray, nodes: np.ndarray) -> None:
        new = np.zeros(met.shape, bool)
        new[rows, nodes] = True
        rows, nodes = np.nonzero(new & np.isneginf(met))
        for at in range(0, len(rows), 1 << 16):
            part = slice(at, at + (1 << 16))
            met[rows[part], nodes[part]] = np.einsum("ij,ij->i", queries[rows[part]], vectors[nodes[part]])
        open_[rows, nodes] = True

    visit(np.repeat(np.arange(len(queries)), starts.shape[1]), starts.ravel())
    width = min(WIDTH, len(vectors))
    while True:
        worst = np.partition(met, -width, axis=1)[:, -width]
        waiting = np.where(open_, met, -np.inf)
        nearest = np.argpartition(waiting, -min(4, width), axis=1)[:, -min(4, width):]
        chosen = np.zeros(met.shape, bool)
        np.put_along_axis(chosen, nearest, True, axis=1)
        chosen &= open_ & (met >= worst[:, None])
        chosen |= open_ & (met >= reach)
        rows, nodes = np.nonzero(chosen)
        if not len(rows):
            return met
        open_[rows, nodes] = False
        visit(np.repeat(rows, graph.shape[1]), graph[nodes].ravel())


def prune(vectors: np.ndarray, cosines: np.ndarray, slack: float = 1.2) -> np.ndarray:
    """Robust pruning: each node takes its nearest candidate, drops those that
    lie ``slack`` times closer to it than to the node, and goes on. Rows are
    filled up with the node itself."""
    n = len(vectors)
    cosines = cosines.copy()
    np.fill_diagonal(cosines, -np.inf)
    most = min(4 * DEGREE, n)
    nodes = np.argsort(-cosines, axis=1, kind="stable")[:, :most]
    own = np.take_along_axis(cosines, nodes, axis=1)
    alive = ~np.isneginf(own)
    away = np.sqrt(np.maximum(0, 2 - 2 * np.where(alive, own, -1)))
    near = vectors[nodes]
    graph = np.repeat(np.arange(n)[:, None], DEGREE, axis=1)
    rows = np.arange(n)
    for slot in range(min(DEGREE, most)):
        first = alive.argmax(axis=1)
        left = alive[rows, first]
        graph[left, slot] = nodes[left, first[left]]
        between = np.einsum("nd,ncd->nc", near[rows, first], near)
        alive &= slack * np.sqrt(np.maximum(0, 2 - 2 * between)) > away
        alive[rows, first] = False
    return graph


def build(vectors: np.ndarray, seed: int = 1) -> np.ndarray:
    """A pruned graph over unit vectors, improved twice from a random one."""
    n = len(vectors)
    graph = np.random.default_rng(seed).integers(0, n, (n, DEGREE))
    starts = np.full((n, 1), medoid(vectors))
    for _ in range(2):
        met = search(vectors, graph, vectors, starts)
        graph = prune(vectors, np.maximum(met, met.T))
        linked = np.full((n, n), -np.inf)
        rows = np.repeat(np.arange(n), DEGREE)
        linked[rows, graph.ravel()] = np.einsum("ij,ij->i", vectors[rows], vectors[graph.ravel()])
        graph = prune(vectors, np.maximum(linked, linked.T))
    return graph


def medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def cluster_centres(sample: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """Spherical k-means, a few steps."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:k]]
    for _ in range(4):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def cell_grid(sample: np.ndarray, level: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Centres and offsets that span about ``2 ** level`` cells together. The
    offsets are what separates sampled vectors from their nearest centre."""
    centres = cluster_centres(sample, min(1 << min(level, COARSE), len(sample)), seed)
    if level <= COARSE:
        return centres, np.zeros((1, sample.shape[1]))
    apart = sample - centres[(sample @ centres.T).argmax(axis=1)]
    return centres, apart[np.random.default_rng(seed).permutation(len(apart))[: 1 << (level - COARSE)]]


def nearest_cells(vectors: np.ndarray, centres: np.ndarray, offsets: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` cells (all, if fewer) of smallest angle to each vector,
    looked for around its ``most`` nearest centres."""
    top = lambda scores, n: np.argpartition(-scores, min(n, scores.shape[1]) - 1, axis=1)[:, :n]
    found = []
    for at in range(0, len(vectors), 1024):
        part = vectors[at : at + 1024]
        near, moved = part @ centres.T, part @ offsets.T
        cells, cosines = [], []
        for column in top(near, most).T:
            own = centres[column]
            squares = (own**2).sum(axis=1)[:, None] + 2 * own @ offsets.T + (offsets**2).sum(axis=1)
            scores = (near[np.arange(len(part)), column][:, None] + moved) / np.sqrt(np.maximum(squares, 1e-12))
            best = top(scores, most)
            cells.append(column[:, None] * len(offsets) + best)
            cosines.append(np.take_along_axis(scores, best, axis=1))
        cells, cosines = np.hstack(cells), np.hstack(cosines)
        found.append(np.take_along_axis(cells, top(cosines, most), axis=1))
    return np.concatenate(found)


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    target_recall: float = 0.98,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    One row per row of ``vectors``: id, ``n_links`` (rows linked directly),
    ``component_id`` (the smallest id reachable by links, a row's own
    included) and ``kept``, true for the row that stands for its component.
    Rows with a null label and vectors that are null, zero or hold null or
    non-finite components link with nothing, and neither do vectors of
    different lengths. Repeated rows link with each other; other columns are
    ignored.
    """
    space = Workspace(vectors.sparkSession, "vector-graph")
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    fit = F.col("label").isNotNull() & usable(F.col("vector"))
    rows = rows.withColumn("node", F.when(fit, F.xxhash64("label", "vector")))
    sets = space.keep(
        rows.where("node is not null").groupBy("node", "label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    overlap = 2
    while True:
        found = space.keep(_links(sets, space, threshold, overlap) if overlap <= 32 else _all_links(sets, threshold))
        counted = found.groupBy("node").agg(F.sum("links").alias("links"))
        if overlap > 32 or audited_recall(sets, counted, threshold) >= target_recall:
            break
        overlap *= 2
    classes = connected_components(found.where("node <> root").selectExpr("node as src", "root as dst"), space)
    facts = sets.select("node", "first", "copies").join(classes, "node", "left").join(counted, "node", "left")
    facts = space.keep(facts.withColumn("component", F.coalesce("component", "node")))
    lowest = facts.groupBy("component").agg(F.min("first").alias("component_id"))
    links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    facts = facts.join(lowest, "component").select("node", "component_id", links)
    out = rows.select("id", "node").join(facts, "node", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _links(sets: DataFrame, space: Workspace, threshold: float, overlap: int) -> DataFrame:
    """``node, root, links`` for each node and pair of shard parts it was
    searched in: the links met there first, and the least node they reach."""
    sets = sets.select("node", F.col("label").cast("string").alias("label"), F.size("vector").alias("dims"), "vector", "copies")
    # A label gets cells by its number of vectors, so that shards are about half a part
    many = F.ceil(F.log2(F.count("*") * overlap * 2 / PART))
    sizes = space.keep(sets.groupBy("label", "dims").agg(F.greatest(F.lit(0), many).cast("int").alias("level")))
    by_size: dict[int, list] = {}
    for dims, values in bounded_sample(sets, "node", 10_000).select("dims", "vector").collect():
        by_size.setdefault(dims, []).append(values)
    units = {dims: unit(np.array(values)) for dims, values in by_size.items()}
    used = [row[0] for row in sizes.select("level").distinct().collect()]
    grids = {(d, level): cell_grid(v, level) for d, v in units.items() for level in used}
    shipped = space.spark.sparkContext.broadcast(grids)  # at most 12,048 vectors for each length and level

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grids = shipped.value
        for frame in frames:
            shards = np.empty(len(frame), object)
            for (dims, level), rows in frame.groupby(["dims", "level"]).indices.items():
                grid = grids.get((dims, level), (np.zeros((1, dims)), np.zeros((1, dims))))
                best = nearest_cells(np.stack(frame["vector"].to_numpy()[rows]), *grid, overlap)
                for row, chosen in zip(rows, np.sort(best, axis=1), strict=True):
                    shards[row] = chosen
            yield frame.assign(shards=shards)

    schema = "node long, label string, dims int, vector array<double>, copies long, level int, shards array<int>"
    dealt = sets.join(sizes, ["label", "dims"]).select("node", "label", "dims", "vector", "copies", "level")
    dealt = space.keep(dealt.mapInPandas(assign, schema).withColumn("shard", F.explode("shards")))
    keys = ["label", "dims", "shard"]
    parts = dealt.groupBy(keys).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = dealt.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
    dealt = space.keep(dealt.withColumn("place", F.xxhash64(*keys, "part")))

    lists = map_groups(dealt.select("place", "node", "vector"), "place", _builder, "node long, near array<long>")
    graph = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))  # one list a shard
    tiles = dealt.join(graph, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.withColumn("tile", F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other")))
    tiles = tiles.select("tile", "part", "other", "node", "copies", "shard", "shards", "vector", "near")
    return map_groups(tiles, "tile", _searcher(threshold), "node long, root long, links long")


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _builder(frame: pd.DataFrame) -> pd.DataFrame:
    cuts = bounds(frame["place"].to_numpy())
    nodes = frame["node"].to_numpy()
    near: list[np.ndarray] = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        near.extend(nodes[start:end][build(unit(np.stack(frame["vector"].iloc[start:end])))])
    return pd.DataFrame({"node": nodes, "near": near})


def _searcher(threshold: float):
    """Looks up the vectors of two parts in each other's graph, or those of
    one part in its own. A link counts if either end finds the other."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        cuts = bounds(frame["tile"].to_numpy())
        return pd.concat([one(frame.iloc[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])

    def lookup(asking: pd.DataFrame, held: pd.DataFrame) -> np.ndarray:
        nodes = held["node"].to_numpy()
        place = {node: k for k, node in enumerate(nodes)}
        lists = [[place[x] for x in near if x in place] for near in held["near"]]
        graph = np.repeat(np.arange(len(nodes))[:, None], max(map(len, lists)) or 1, axis=1)
        for row, near in enumerate(lists):
            graph[row, : len(near)] = near
        vectors, queries = unit(np.stack(held["vector"])), unit(np.stack(asking["vector"]))
        start = medoid(vectors)
        starts = np.array([[start, place.get(name, start)] for name in asking["node"]])
        return search(vectors, graph, queries, starts, threshold - 1e-9) >= threshold - 1e-15

    def one(tile: pd.DataFrame) -> pd.DataFrame:
        part, other = tile["part"].to_numpy(), tile["other"].to_numpy()
        alone = part[0] == other[0]
        left, right = (tile, tile) if alone else (tile[part < other], tile[part > other])
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "root": [], "links": []}).astype(np.int64)
        linked = lookup(left, right)
        linked |= linked.T if alone else lookup(right, left).T
        names, nodes = left["node"].to_numpy(), right["node"].to_numpy()
        linked &= names[:, None] != nodes
        rows, columns = np.nonzero(linked)
        own, others = np.stack(left["shards"]), np.stack(right["shards"])
        for at in range(0, len(rows), 1 << 16):  # a pair counts in the first shard it shares
            row, column = rows[at : at + (1 << 16)], columns[at : at + (1 << 16)]
            shared = (own[row][:, :, None] == others[column][:, None, :]).any(axis=2)
            first = own[row, shared.argmax(axis=1)]
            linked[row, column] = first == tile["shard"].iloc[0]
        links = pd.Series(linked @ right["copies"].to_numpy(), names)
        if not alone:
            links = pd.concat([links, pd.Series(left["copies"].to_numpy() @ linked, nodes)])
        links = links[links > 0].sort_index()
        both = links.index.to_numpy(np.int64)
        joined = np.zeros((len(both), len(both)), bool)
        at, to = np.nonzero(linked)
        at, to = np.searchsorted(both, names[at]), np.searchsorted(both, nodes[to])
        joined[at, to] = joined[to, at] = True
        roots = spanning_roots(joined, both) if len(both) else both
        return pd.DataFrame({"node": both, "root": roots, "links": links.to_numpy(np.int64)})

    return run


def _all_links(sets: DataFrame, threshold: float) -> DataFrame:
    """``node, root, links`` as from ``_links``, with every vector compared with
    all others of its label, a pair of blocks at a time."""
    sets = sets.select("node", F.col("label").cast("string").alias("label"), F.size("vector").alias("dims"), "vector", "copies")
    keys = ["label", "dims"]
    sizes = sets.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = sets.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.withColumn("tile", F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other")))

    def one(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("node")
        nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        vectors, part = unit(np.stack(tile["vector"])), tile["part"].to_numpy()
        left = np.flatnonzero(part <= tile["other"].to_numpy())
        right = np.flatnonzero(part >= tile["other"].to_numpy())
        links, group = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for at in range(0, len(left), PART):
            rows = left[at : at + PART]
            near = vectors[rows] @ vectors[right].T >= threshold - 1e-15
            near &= rows[:, None] != right
            links[rows] += near @ copies[right]
            if len(left) + len(right) == len(nodes):  # two blocks, so the other end is not asked itself
                links[right] += copies[rows] @ near
            for row in np.flatnonzero(near.any(axis=1)):
                joined = np.unique(np.append(group[right[near[row]]], group[rows[row]]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        some = links > 0
        return pd.DataFrame({"node": nodes[some], "root": nodes[group[some]], "links": links[some]})

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        cuts = bounds(frame["tile"].to_numpy())
        return pd.concat([one(frame.iloc[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])

    return map_groups(tiles.select("tile", "part", "other", "node", "copies", "vector"), "tile", run, "node long, root long, links long")


def audited_recall(sets: DataFrame, counted: DataFrame, threshold: float, most: int = 2000) -> float:
    """The mean share of its true links that a vector with links has in
    ``counted``, over about ``most`` vectors drawn from all: they are compared
    with all others. Every vector weighs the same, however large its group."""
    asked = bounded_sample(sets, "node", most).select("node", F.col("label").cast("string").alias("label"), "vector").collect()
    by_kind: dict[tuple, list] = {}
    for row in asked:
        by_kind.setdefault((row["label"], len(row["vector"])), []).append((row["node"], row["vector"]))
    sampled = {kind: (np.array([n for n, _ in rows]), unit(np.array([v for _, v in rows]))) for kind, rows in by_kind.items()}
    shipped = sets.sparkSession.sparkContext.broadcast(sampled)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for kind, rows in frame.groupby(["label", frame["vector"].map(len)]).indices.items():
                if kind not in shipped.value:
                    continue
                names, vectors = shipped.value[kind]
                true = np.zeros(len(names), np.int64)
                for at in range(0, len(rows), 1024):
                    part = rows[at : at + 1024]
                    near = vectors @ unit(np.stack(frame["vector"].to_numpy()[part])).T >= threshold
                    near &= names[:, None] != frame["node"].to_numpy()[part]
                    true += near @ frame["copies"].to_numpy()[part]
                yield pd.DataFrame({"node": names[true > 0], "true": true[true > 0]})

    everything = sets.select("node", F.col("label").cast("string").alias("label"), "vector", "copies")
    true = everything.mapInPandas(compare, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    share = F.least(F.lit(1.0), F.coalesce("links", F.lit(0)) / F.col("true"))
    recall = true.join(counted, "node", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else recall


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings of equal label: cosine 0.93 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
