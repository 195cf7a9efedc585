"""Connected components of a graph held as an edge table.

Randomised contraction: in each round every node joins the node with the
smallest keyed hash among itself, its neighbours and their neighbours, and the
edges between the joined nodes form the next, smaller graph. A star of any size
takes one round. Of a chain a fifth of the nodes is left after each, so a
million links take some nine. All work is grouping and joining of edges; no
task holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rivulet.llm.storage import Workspace


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """``node, component`` for every node of ``edges(src, dst)``, where
    ``component`` is the smallest node reachable from it.

    Edges count in both directions; repeated edges and loops are harmless, and
    rows with a null end are skipped. An empty edge table gives an empty
    result. Nodes are 64-bit integers.
    """
    ends = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
    graph = space.keep(ends.where("src is not null and dst is not null").distinct())
    joined = None
    level = 0
    while True:
        both = graph.unionByName(graph.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where("src <> dst")
        rank = lambda name: F.struct(F.xxhash64(F.lit(level), name).alias("rank"), F.col(name).alias("node"))
        near = both.groupBy("dst").agg(F.min(rank("src")).alias("near")).withColumn("near", F.least("near", rank("dst")))
        step = space.keep(
            both.join(near, "dst").groupBy(F.col("src").alias("node")).agg(F.min("near")["node"].alias("joins"))
        )
        if step.isEmpty():
            break
        joined = step if joined is None else space.keep(_follow(joined, step))
        ahead = step.select(F.col("node").alias("src"), F.col("joins").alias("a"))
        behind = step.select(F.col("node").alias("dst"), F.col("joins").alias("b"))
        graph = space.keep(
            graph.where("src <> dst")
            .join(ahead, "src")
            .join(behind, "dst")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .where("src <> dst")
            .distinct()
        )
        level += 1
    loops = ends.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("joins"))
    if joined is None:
        return loops.distinct().select("node", F.col("joins").alias("component"))
    members = joined.unionByName(loops.distinct().join(joined.select("node"), "node", "left_anti"))
    smallest = members.groupBy("joins").agg(F.min("node").alias("component"))
    return members.join(smallest, "joins").select("node", "component")


def _follow(joined: DataFrame, step: DataFrame) -> DataFrame:
    """Where each original node stands after one more step; nodes whose
    stand-in no longer has edges stay where they are."""
    onward = step.select(F.col("node").alias("joins"), F.col("joins").alias("next"))
    return joined.join(onward, "joins", "left").select("node", F.coalesce("next", "joins").alias("joins"))
