"""Resolve parent-pointer chains (a supervision tree) by pointer jumping.

Every node starts pointing at its parent. In each round an unresolved node looks at
the node it points to: if that node is resolved, the answer is inherited; if it is
missing, the chain is broken; otherwise the pointer jumps to that node's pointer and
the distances add. Pointers double in reach each round, so a chain of depth d takes
about log2(d) rounds, each one join. A node whose distance exceeds the number of
nodes is in a loop. Each round's state is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdesk.session import checkpoint_root

ROOT = "root"
BROKEN = "broken"
LOOP = "loop"
OPEN = "open"


def resolve_chains(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Classify each node's chain and give its depth and top node.

    ``nodes`` holds unique ``node`` ids with a nullable ``parent``. Returns
    (node, status, level, root_id): status 'root' when the chain reaches a node with
    NULL parent (level 1 for that node, root_id the top node), 'broken' when it reaches
    a parent id that is not a node, and 'loop' when it cycles. Level and root_id are
    NULL unless the status is 'root'.
    """
    checkpoint_root(nodes.sparkSession)
    total = nodes.count()
    ids = nodes.select(F.col(node).alias("id"))
    state = nodes.select(
        F.col(node).alias("id"),
        F.col(parent).alias("ptr"),
        F.when(F.col(parent).isNull(), F.lit(ROOT)).otherwise(F.lit(OPEN)).alias("status"),
        F.lit(1).cast("bigint").alias("dist"),
        F.when(F.col(parent).isNull(), F.col(node)).alias("root_id"),
    )
    # Parents that are not nodes break the chain at once.
    missing = (
        state.where(F.col("status") == OPEN)
        .join(ids.withColumnRenamed("id", "ptr"), "ptr", "left_anti")
        .select("id", F.lit(True).alias("_missing"))
    )
    state = (
        state.join(missing, "id", "left")
        .withColumn("status", F.when(F.col("_missing"), F.lit(BROKEN)).otherwise(F.col("status")))
        .drop("_missing")
        .checkpoint()
    )

    # Ends by itself: distances double, and one above the number of nodes marks a loop.
    while not state.where(F.col("status") == OPEN).isEmpty():
        target = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("t_ptr"),
            F.col("status").alias("t_status"),
            F.col("dist").alias("t_dist"),
            F.col("root_id").alias("t_root"),
        )
        opened = state.where(F.col("status") == OPEN).join(target, "ptr", "left")
        inherit = F.col("t_status").isin(ROOT, BROKEN, LOOP)
        dist = F.col("dist") + F.col("t_dist")
        stepped = opened.select(
            "id",
            F.when(inherit, F.col("ptr")).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(F.col("t_status").isNull(), F.lit(BROKEN))
            .when(inherit, F.col("t_status"))
            .when(dist > total, F.lit(LOOP))
            .otherwise(F.lit(OPEN))
            .alias("status"),
            dist.alias("dist"),
            F.when(F.col("t_status") == ROOT, F.col("t_root")).alias("root_id"),
        )
        state = state.where(F.col("status") != OPEN).unionByName(stepped).checkpoint()

    return state.select(
        F.col("id").alias(node),
        "status",
        F.when(F.col("status") == ROOT, F.col("dist")).cast("int").alias("level"),
        F.when(F.col("status") == ROOT, F.col("root_id")).alias("root_id"),
    )
