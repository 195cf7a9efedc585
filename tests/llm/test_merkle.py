"""Merkle proofs against a tree built level by level, over rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rivulet.llm import merkle
from rivulet.llm.merkle import folded, merkle_proofs, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and the siblings of each."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[at : at + 3] for at in range(0, len(nodes), 3)]
        for number, run in enumerate(runs):
            for at in range(len(run)):
                for leaf in members[3 * number + at]:
                    proofs[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
        members = [sum(members[at : at + 3], []) for at in range(0, len(members), 3)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 2, 8])
def test_proofs_match_a_tree_built_by_levels(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)  # low blocks, so that trees span several rounds
    monkeypatch.setattr(merkle, "SPAN", 3**height)
    sizes = {None: 2, "": 1, "a": 31, "b": 9, "é": 10, "z": 1}
    rows = [(group, i, digest(str(group), str(i)), None) for group, n in sizes.items() for i in range(n)]
    rows += [("b", 4, digest("b", "4"), None), ("b", None, digest("null"), 7)]  # a repeated row and a null id
    subroots, leaves = [], []
    for group in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        subroot, proofs = tree([r[2] for r in own])
        subroots.append(subroot)
        leaves.append((own, proofs))
    root, above = tree(subroots)
    expected = [
        (*row, subroot, root, proof + top)
        for subroot, top, (own, proofs) in zip(subroots, above, leaves, strict=True)
        for row, proof in zip(own, proofs, strict=True)
    ]
    frame = spark.createDataFrame(rows, "tree string, place long, `my leaf` string, root long")
    out = merkle_proofs(frame.withColumnRenamed("root", "size"), "tree", "place", "my leaf")
    assert out.columns == ["tree", "place", "my leaf", "size", "subroot", "root", "proof"]
    assert sorted(map(repr, ((*r[:6], [tuple(p) for p in r.proof]) for r in out.collect()))) == sorted(map(repr, expected))
    assert out.where(folded(F.col("my leaf"), F.col("proof")) == F.col("root")).count() == len(rows)
    assert out.where(folded(F.lit("x"), F.col("proof")) == F.col("root")).count() == 0


def test_digests_of_odd_rows(spark):
    row = spark.createDataFrame([(None, "ä\n", "")], "a long, b string, c string").select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("-3:ä\n0:")


def test_empty_table_and_single_row(spark):
    schema = "g string, i long, leaf string"
    assert merkle_proofs(spark.createDataFrame([], schema), "g", "i", "leaf").count() == 0
    only = merkle_proofs(spark.createDataFrame([("g", 1, "x")], schema), "g", "i", "leaf").first()
    assert only.subroot == only.root == "x" and only.proof == []
