"""Jaccard self-join of texts on word shingles by chosen paths.

Every different shingle set gets a MinHash signature. A run sends each set
down a random tree: at a node, a set follows the few of its signature's tokens
whose keyed hash is small, so two sets that share a token follow it together.
Buckets are split again until they are small enough to compare all their
pairs by signature in one task. Every split loses some pairs, so runs repeat
until pairs at the threshold reach the target recall at the depth that was
needed, for the sets that went that deep. A bucket that hardly shrinks when
split is full of near copies: all that are alike to one of them, its pivot, are
linked to it, and only the others are split further.

What the buckets bring together forms families, and within a family every
pair is decided by its exact Jaccard similarity, in blocks of bounded size.
Only link counts and a spanning set of links leave a block, so thousands of
near copies cost no more rows than their number times their blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.grouped import bounds, map_groups
from rivulet.llm.shingles import MinHasher, Shingler, mix
from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table

SIGNATURE = 64
SMALL = 2048  # half a megabyte of signatures
TIGHT = 0.6
MARGIN = 0.13
BLOCK_ROWS = 512
BLOCK_SHINGLES = 2_000_000


def similar_texts(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    Two texts are linked if the Jaccard similarity of their sets of ``width``
    consecutive words reaches ``threshold``; words are what white space
    separates, in lower case. ``n_links`` counts the other rows linked
    directly, exact copies included, and ``class_id`` is the smallest id
    reachable by links, a row's own id included. A pair right at the threshold
    is met with a probability of at least ``recall``, more similar ones are met
    more surely, and every pair met is decided exactly.

    Null texts and texts without words link with nothing and keep their own
    id as class. Texts shorter than ``width`` words link with texts of the
    same words. Repeated rows are copies of each other. Other columns of
    ``docs`` are ignored.
    """
    space = Workspace(docs.sparkSession, "similar-texts")
    own = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = space.keep(own.mapInPandas(_signer(width), "id long, node long, signature binary"))
    sets = space.keep(
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    )
    families = connected_components(_candidates(sets, space, threshold, recall), space)
    families = space.keep(families.withColumnRenamed("component", "family"))
    blocks = _blocks(own, sets, families, width, space)
    found = space.keep(map_groups(blocks, "block", _linker(threshold), "node long, root long, links long"))
    classes = connected_components(found.where("node <> root").selectExpr("node as src", "root as dst"), space)
    facts = (
        sets.select("node", "first", "copies")
        .join(classes, "node", "left")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    facts = space.keep(facts.drop("signature"))
    lowest = facts.groupBy("component").agg(F.min("first").alias("class_id"))
    facts = facts.join(lowest, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("id", "node").join(facts, "node", "left").select(
        F.col("id").alias(id),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def _signer(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, signature = Shingler(width), MinHasher(SIGNATURE)
        for frame in frames:
            nodes, signatures = [], []
            for text in frame["text"]:
                hashes = shingles(text)
                nodes.append(_name(hashes) if len(hashes) else None)
                signatures.append(signature(hashes).tobytes() if len(hashes) else None)
            yield pd.DataFrame(
                {"id": frame["id"], "node": pd.array(nodes, "Int64"), "signature": signatures}
            )

    return run


def _name(hashes: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    return int(mix(np.array([mix(hashes).sum() + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def _steps(frame: pd.DataFrame, paths: np.ndarray, reach: float) -> pd.DataFrame:
    """Where each row's set goes from the tree node named by its path; every
    token of a signature is followed with the chance ``reach / SIGNATURE``."""
    tokens = _signatures(frame["signature"]).astype(np.uint64) << np.uint64(8) | np.arange(SIGNATURE, dtype=np.uint64)
    keys = mix(tokens ^ mix(paths)[:, None])
    rows, columns = np.nonzero(keys < np.uint64(int(reach / SIGNATURE * 2**64)))
    return pd.DataFrame({"node": frame["node"].to_numpy()[rows], "path": mix(keys[rows, columns]).view(np.int64)})


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, SIGNATURE)


def runs_needed(depth: int, recall: float) -> int:
    """How many runs find a pair at the threshold with probability ``recall`` if
    its buckets lie ``depth`` levels deep.

    A set follows the inverse of the threshold in tokens at each level, so such a
    pair shares one token a level on average: with chance ``met`` it still shares
    a path after some levels, and ``1 - exp(-met)`` after one more.
    """
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _candidates(sets: DataFrame, space: Workspace, threshold: float, recall: float) -> DataFrame:
    """Edges ``src, dst`` that hold together whatever may be similar."""
    signatures = sets.select("node", "signature")
    edges, chosen, done, depth = None, signatures, 0, 2
    while (runs := runs_needed(depth, recall)) > done:
        found, depth, deep = _runs(chosen, signatures, range(done, runs), space, threshold)
        edges = found if edges is None else edges.unionByName(found)
        done = runs
        if deep is None:
            break
        chosen = signatures.join(deep, "node", "left_semi")
    return edges


def _runs(
    chosen: DataFrame, signatures: DataFrame, runs: range, space: Workspace, threshold: float
) -> tuple[DataFrame, int, DataFrame | None]:
    """The edges that some runs find among ``chosen``, the deepest level they
    needed, and the sets below the second level, if there are any."""
    least = threshold - MARGIN

    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for run in runs:
                yield _steps(frame, np.full(len(frame), run, np.uint64), 1 / threshold).assign(above=1 << 62)

    level = space.keep(chosen.mapInPandas(first, "node long, path long, above long"))
    edges, deep, depth = None, None, 1
    while True:
        pivot = F.min(F.struct(F.xxhash64("path", "node").alias("rank"), F.col("node").alias("pivot")))["pivot"]
        sizes = level.groupBy("path").agg(F.count("*").alias("size"), pivot.alias("pivot")).where("size > 1")
        buckets = space.keep(level.join(sizes, "path"))
        small = buckets.where(f"size <= {SMALL}").select("path", "node").join(signatures, "node")
        found = space.keep(map_groups(small, "path", _closer(least), "src long, dst long"))
        edges = found if edges is None else edges.unionByName(found)
        large = buckets.where(f"size > {SMALL}")
        if large.isEmpty():
            return edges, depth, deep
        pivots = signatures.select(F.col("node").alias("pivot"), F.col("signature").alias("pivot_signature"))
        split = space.keep(_split(large.join(signatures, "node"), pivots, least, 1 / threshold))
        edges = edges.unionByName(split.where("pivot is not null").selectExpr("pivot as src", "node as dst").distinct())
        level = split.where("pivot is null").select("node", "path", "above")
        depth += 1
        if depth > 2:
            deep = level.select("node") if deep is None else deep.unionByName(level.select("node"))


def _closer(least: float):
    def close(frame: pd.DataFrame) -> pd.DataFrame:
        signatures, paths, nodes = _signatures(frame["signature"]), frame["path"].to_numpy(), frame["node"].to_numpy()
        found = []
        for apart in range(1, min(SMALL, len(frame))):
            at = np.flatnonzero(paths[apart:] == paths[:-apart])
            if not len(at):
                break
            alike = (signatures[at] == signatures[at + apart]).mean(axis=1) >= least
            found.append(np.stack([at[alike], at[alike] + apart]))
        roots = joined_rows(np.concatenate([np.empty((2, 0), np.int64), *found], axis=1), len(frame))
        moved = roots != np.arange(len(frame))
        return pd.DataFrame({"src": nodes[roots[moved]], "dst": nodes[moved]}).drop_duplicates()

    return close


def _split(large: DataFrame, pivots: DataFrame, least: float, reach: float) -> DataFrame:
    """Take the rows of large buckets further: those of tight buckets that are
    alike to the bucket's pivot come out once with that pivot, all others with
    each bucket of the next level they go to and the size of the one above."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            same = _signatures(frame["signature"]) == _signatures(frame["pivot_signature"])
            alike = frame["tight"].to_numpy() & (same.mean(axis=1) >= least)
            yield frame.loc[alike, ["node", "pivot"]].assign(path=0, above=0)
            numbered = frame.assign(node=np.arange(len(frame)))
            steps = _steps(numbered, frame["path"].to_numpy().view(np.uint64), reach)
            steps = steps[~alike[steps["node"]]]
            at = steps["node"].to_numpy()
            nodes, above = frame["node"].to_numpy()[at], frame["size"].to_numpy()[at]
            none = pd.array([None] * len(at), "Int64")
            yield pd.DataFrame({"node": nodes, "path": steps["path"].to_numpy(), "above": above, "pivot": none})

    tight = F.col("size") > TIGHT * F.col("above")
    return large.withColumn("tight", tight).join(pivots, "pivot").mapInPandas(
        run, "node long, path long, above long, pivot long"
    )


def _blocks(own: DataFrame, sets: DataFrame, families: DataFrame, width: int, space: Workspace) -> DataFrame:
    """The shingles of every family member, once for each pair of blocks that
    its family is compared in."""

    def shingled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for frame in frames:
            hashes = [shingles(text) for text in frame["text"]]
            kept = [h for h in hashes if len(h)]
            yield pd.DataFrame(
                {"node": [_name(h) for h in kept], "n": [len(h) for h in kept], "hashes": [h.tobytes() for h in kept]}
            )

    members = families.join(sets.select("node", "first", "copies"), "node")
    firsts = members.select("first").distinct()
    texts = own.join(firsts, own["id"].eqNullSafe(firsts["first"]), "left_semi")
    texts = texts.mapInPandas(shingled, "node long, n long, hashes binary")
    texts = space.keep(texts.join(members.drop("first"), "node").dropDuplicates(["node"]))
    sizes = texts.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (
        texts.join(sizes, "family")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")))
        .select("block", "node", "copies", "hashes", (F.col("part") > F.col("other")).alias("second"),
                (F.col("part") != F.col("other")).alias("mixed"))
    )


def _linker(threshold: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        cuts = bounds(frame["block"].to_numpy())
        nodes, copies = frame["node"].to_numpy(), frame["copies"].to_numpy()
        second, mixed = frame["second"].to_numpy(), frame["mixed"].to_numpy()
        roots, links = nodes.copy(), np.zeros(len(frame), np.int64)
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            rows = slice(start, end)
            linked = _jaccard_links(frame["hashes"].iloc[rows], threshold)
            if mixed[start]:
                linked &= second[rows][:, None] != second[rows]
            links[rows] = linked @ copies[rows]
            roots[rows] = spanning_roots(linked, nodes[rows])
        return pd.DataFrame({"node": nodes, "root": roots, "links": links})

    return run


def joined_rows(pairs: np.ndarray, n: int) -> np.ndarray:
    """The first of ``n`` rows that each row is joined to through ``pairs``."""
    roots = np.arange(n)
    while True:
        lower = roots.copy()
        least = roots[pairs].min(axis=0)
        for side in pairs:
            np.minimum.at(lower, side, least)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def spanning_roots(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The smallest name that each row reaches in a symmetric link matrix."""
    roots = names.copy()
    top = np.iinfo(names.dtype).max
    reach = linked | np.eye(len(names), dtype=bool)
    while True:
        lower = np.where(reach, roots, top).min(axis=1)
        if (lower == roots).all():
            return roots
        roots = lower


def _jaccard_links(sets: pd.Series, threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, from exact overlaps."""
    arrays = [np.frombuffer(x, np.uint64) for x in sets]
    sizes = np.array([len(x) for x in arrays])
    n = len(arrays)
    tokens, counts = np.unique(np.concatenate(arrays), return_counts=True)
    shared = tokens[counts > 1]
    common = np.zeros((n, n))
    for start in range(0, len(shared), 4096):
        part = shared[start : start + 4096]
        held = np.zeros((n, len(part)), np.float32)
        for row, values in enumerate(arrays):
            own = values[np.searchsorted(values, part[0]) : np.searchsorted(values, part[-1], "right")]
            at = np.searchsorted(part, own)
            held[row, at[part[at] == own]] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: five-word shingles, Jaccard
    similarity of at least 0.8."""
    return similar_texts(read_table(spark, tables_dir, "documents"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one that comes
    first. Every row counts as a document, so ids may be null or repeated."""
    space = Workspace(spark, "without-copies")
    rows = space.keep(docs.withColumn("place in docs", F.monotonically_increasing_id()))  # written, so places stay
    copies = similar_texts(rows, "place in docs").where("class_id <> `place in docs`")
    return rows.join(copies, "place in docs", "left_anti").select(docs.columns)
