"""Assign rows to shards by a weighted hash tree of regions, racks and shards.

At each level every child draws a number from the hash of the row's key and its own name,
scaled by its weight, and the smallest draw wins. A child is so chosen in proportion to its
weight, and changing the weights below one node only moves rows into or out of that node. A new
shard in a region of its own therefore takes rows from the others and moves none between them.

A null key is a key like any other, and rows with equal keys share a shard. All steps are
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termdesk.llm import tables
from termdesk.llm.numbering import number_within, with_parts

# Region -> rack -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def balanced_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Tree:
    """Equal shards, filled into racks and regions in order."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // shards_per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(f"rack-{rack}", {})[s] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential waiting time with the child's weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + 0.5) / float(2**53)
    return -F.log(uniform) / weight


def shard_of(key: Column, tree, path: str = "") -> Column:
    """Descend from the root to a shard number."""
    children = [(name, node) for name, node in tree.items() if _weight(node) > 0]
    below = [shard_of(key, node, f"{path}/{name}") if isinstance(node, dict) else F.lit(int(name)) for name, node in children]
    if len(children) == 1:
        return below[0]
    draws = [_draw(key, f"{path}/{name}", _weight(node)) for name, node in children]
    winner = F.array_position(F.array(*draws), F.array_min(F.array(*draws)))
    chosen = F.when(winner == 1, below[0])
    for i, column in enumerate(below[1:], 2):
        chosen = chosen.when(winner == i, column)
    return chosen


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Put every document into a shard and number the documents of each shard from 0.

    ``grown_shard`` is the document's shard once there is one more.
    """
    tree = balanced_tree(shards)
    key, text = F.col("doc_id"), tables.text_or_empty()
    placed = tables.read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, with_new_region(tree, shards)).alias("grown_shard"),
    )
    numbered = number_within(tables.stored(with_parts(placed), "sharding"), "shard", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
