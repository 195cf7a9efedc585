"""Merkle trees over a table: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the trees' roots are the leaves
of a last tree. Digests move by time-forward processing: every node has a label
that is larger than those of its children, a node sends its digest to its
parent through a queue ordered by label, and so finds what its children sent
when its turn comes. Then the nodes are visited in reverse, and each sends its
children what their proofs have in common.

Large trees are cut into blocks of consecutive nodes. Inside a block the queue
is a heap that holds a few digests for each level. Between blocks it is a
sorted shuffle that carries one digest up and one proof down for thousands of
leaves, so three rounds are enough for a trillion rows in one tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rivulet.llm.ordering import numbered
from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table

ARITY = 3
HEIGHT = 8  # levels of a block
SPAN = ARITY**HEIGHT
CHUNK = 1 << 17
NODE = "tree long, place long, size long, digest string"
PATH = "before array<string>, after array<string>, top string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of values written as byte count, ``:`` and value; nulls as ``-``."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*written), 256)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def levels_above(size: int) -> int:
    """How often ``size`` nodes are joined until one remains."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def label(level: int, place: int, leaves: int) -> tuple[int, int]:
    """A node's last leaf and its level: larger than the labels below it."""
    return min((place + 1) * ARITY**level, leaves) - 1, level


def sweep(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest ``levels`` above a run of leaves, and all inner nodes as
    level, place and children's digests, in the order of their labels.

    Leaves come in order, so the queue holds fewer than ``ARITY`` digests a
    level at any time.
    """
    queue: list[tuple[tuple[int, int], int, str]] = []
    nodes = []
    for leaf, digest in enumerate(digests):
        level, place = 0, leaf
        while level < levels:
            heappush(queue, (label(level + 1, place // ARITY, len(digests)), place, digest))
            if queue[0][0][0] > leaf:
                break  # the next node is a leaf
            turn, children = queue[0][0], []
            while queue and queue[0][0] == turn:
                _, place, digest = heappop(queue)
                children.append(digest)
            level, place = turn[1], place // ARITY
            nodes.append((level, place, children))
            digest = sha256("".join(children).encode()).hexdigest()
    return digest, nodes


def reversed_sweep(leaves: int, nodes: list[tuple[int, int, list[str]]]) -> list[tuple]:
    """The proof of each leaf, up to the top node, as ``(before, after, rest)``:
    what stands left and right of it, then the proof of its parent."""
    queue: list[tuple[int, int, tuple]] = [(0, 0, ())]
    proofs: list[tuple] = [()] * leaves
    for level, place, children in reversed(nodes):
        rest = heappop(queue)[2]
        for at in range(len(children)):
            proof = ("".join(children[:at]), "".join(children[at + 1 :]), rest)
            child = place * ARITY + at
            if level == 1:
                proofs[child] = proof
            else:
                last, below = label(level - 1, child, leaves)
                heappush(queue, (-last, -below, proof))
    return proofs


def _by_block(frame: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to each block of each tree, its nodes in order."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, own = [], None
        for batch in batches:
            keys = np.stack([batch.column("tree").to_numpy(), batch.column("block").to_numpy()])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if start == end:
                    continue
                if held and own != tuple(keys[:, start]):
                    yield pa.Table.from_batches(held)
                    held = []
                own = tuple(keys[:, start])
                held.append(batch.slice(start, end - start))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, rows = [], 0
        for block in blocks(batches):
            done.append(function(block))
            rows += done[-1].num_rows
            if rows >= SPAN:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
                done, rows = [], 0
        if done:
            yield from pa.concat_tables(done).combine_chunks().to_batches()

    return frame.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(run, schema)


def _levels(size: int) -> int:
    return HEIGHT if size > SPAN else levels_above(size)


def _top(block: pa.Table) -> pa.Table:
    size = block["size"][0].as_py()
    digest, _ = sweep(block["digest"].to_pylist(), _levels(size))
    ids = {"tree": block["tree"][:1], "place": block["block"][:1]}
    return pa.table({**ids, "size": [-(-size // SPAN)], "digest": [digest]})


def _climb(nodes: DataFrame, space: Workspace) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of nodes from the leaves up, and each tree's last digest with
    the round that gave it."""
    rounds, tops = [], None
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("place") / SPAN))
        rounds.append(nodes)
        above = space.keep(_by_block(nodes.select("tree", "block", "place", "size", "digest"), _top, NODE))
        ended = above.where("size = 1").select("tree", F.lit(len(rounds) - 1).alias("round"), F.col("digest").alias("top"))
        tops = ended if tops is None else tops.unionByName(ended)
        nodes = above.where("size > 1")
        if nodes.isEmpty():
            return rounds, tops


def _descend(rounds: list[DataFrame], heads: DataFrame, space: Workspace) -> DataFrame:
    """The nodes of the first round with what their proofs hold. ``heads`` gives
    the proof of each tree's last digest and the round it belongs to."""
    found = None
    for number in reversed(range(len(rounds))):
        nodes = rounds[number]
        paths = heads.where(F.col("round") == number).select("tree", F.lit(0).cast("long").alias("block"), "before", "after", "top")
        if found is not None:
            paths = paths.unionByName(found.select("tree", F.col("place").alias("block"), "before", "after", "top"))
        both = nodes.unionByName(paths.withColumn("place", F.lit(-1).cast("long")), allowMissingColumns=True)  # sorted first
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        found = _by_block(both, _proofs, f"{schema}, {PATH}")
        if number:
            found = space.keep(found)
    return found


def _proofs(block: pa.Table) -> pa.Table:
    path, nodes = block.slice(0, 1), block.slice(1).drop_columns(["before", "after", "top"])
    _, inner = sweep(nodes["digest"].to_pylist(), _levels(nodes["size"][0].as_py()))
    before, after = [], []
    for proof in reversed_sweep(nodes.num_rows, inner):
        left, right = [], []
        while proof:
            left.append(proof[0])
            right.append(proof[1])
            proof = proof[2]
        before.append(left + path["before"][0].as_py())
        after.append(right + path["after"][0].as_py())
    texts = pa.list_(pa.string())
    nodes = nodes.append_column("before", pa.array(before, texts)).append_column("after", pa.array(after, texts))
    return nodes.append_column("top", pa.array(path["top"].to_pylist() * nodes.num_rows, pa.string()))


def merkle_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    The digests in column ``leaf`` are the leaves of one tree for each value of
    ``group``, in the order of ``order``. Of the nodes of a level, every
    ``ARITY`` neighbours become the SHA-256 of their joined digests, until one
    remains: ``subroot``. The subroots, in the order of their groups, give
    ``root`` in the same way. ``proof`` lists the siblings ``before`` and
    ``after`` from the leaf up to the root.

    Nulls are a group of their own and come first, in ``order`` as well. Rows
    equal in both are ordered by their leaf. An empty table stays empty. Other
    columns are passed on, except ones with the names of the new columns.
    """
    space = Workspace(rows.sparkSession, "merkle")
    names = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    held = [F.col(f"`{name}`").alias(f"column {n}") for n, name in enumerate(names)]
    own = rows.select(*held, F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"))
    own = space.keep(own.withColumn("row", F.monotonically_increasing_id()))
    placed = numbered(own, [F.col(x) for x in ("group", "order", "digest", "row")], space)

    # A group's rows lie side by side, so each chunk of positions holds a bounded part of it
    chunk = F.shiftright("position", 17).alias("chunk")
    parts = space.keep(placed.groupBy("group", chunk).agg(F.min("position").alias("start"), F.count("*").alias("size")))
    groups = parts.groupBy("group").agg(F.min("start").alias("start"), F.sum("size").alias("size"))
    groups = space.keep(numbered(groups, [F.col("start")], space, "tree"))
    parts = parts.select(F.col("group").alias("of"), "chunk").join(groups, F.col("of").eqNullSafe(F.col("group"))).drop("group")
    same = placed["group"].eqNullSafe(parts["of"]) & (F.shiftright("position", 17) == parts["chunk"])
    leaves = placed.join(parts, same).withColumn("place", F.col("position") - F.col("start"))
    leaves = leaves.select("tree", "place", "size", "digest", *(f"column {n}" for n in range(len(names))))

    rounds, subroots = _climb(leaves, space)
    trees = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("long").alias("size"),
        F.col("top").alias("digest"),
    )
    last, top = _climb(trees, space)
    nothing = F.array().cast("array<string>")
    heads = _descend(last, top.withColumn("before", nothing).withColumn("after", nothing), space)
    heads = heads.select(F.col("place").alias("tree"), "before", "after", F.col("top").alias("root"))
    found = _descend(rounds, space.keep(subroots.join(heads.drop("root"), "tree")), space)
    root = top.first()
    return found.select(
        *(F.col(f"column {n}").alias(name) for n, name in enumerate(names)),
        F.col("top").alias("subroot"),
        F.lit(root and root["top"]).cast("string").alias("root"),
        F.arrays_zip("before", "after").alias("proof"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proofs of all documents, one tree for each source.

    Every other document, by a checksum of its id, is then checked without its
    line breaks: the proof holds for a text that had none, and for no other.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = docs.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, changed).alias("now")
    )
    proven = merkle_proofs(rows, "source", "doc_id", "leaf")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("now"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
