"""Connected components of a graph given by its edges, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdesk.llm import tables


def _follow(up: DataFrame) -> DataFrame:
    """Replace the target of every ``(node, up)`` by the end of its chain, doubling steps each time.

    Targets are smaller than their nodes, so chains end.
    """
    while True:
        after = up.select(F.col("node").alias("up"), F.col("up").alias("further"))
        longer = tables.stored(
            up.join(after, "up", "left").select("node", F.coalesce("further", "up").alias("up"), F.col("further").isNotNull().alias("moved")), "chains"
        )
        up = longer.select("node", "up")
        if longer.where("moved").isEmpty():
            return up


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; the root is the component's least node.

    In each round every component joins its least neighbour, and edges inside components go.
    """
    edges = tables.stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).where("up < node")
        up = _follow(tables.stored(up, "hooks"))
        root_of = up.select(F.col("node").alias("root"), "up")
        roots = tables.stored(roots.join(root_of, "root", "left").select("node", F.coalesce("up", "root").alias("root")), "roots")
        left = up.select(F.col("node").alias("a"), F.col("up").alias("new_a"))
        right = up.select(F.col("node").alias("b"), F.col("up").alias("new_b"))
        moved = edges.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("new_a", "a").alias("a"), F.coalesce("new_b", "b").alias("b"))
        edges = tables.stored(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    return roots
