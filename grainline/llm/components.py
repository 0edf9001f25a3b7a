"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.operators.partitioning import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame that maps each node to the minimum node of its component.

    Each edge must point from a ``node`` to a smaller ``parent``. The minimum node has no row of its own. Each
    iteration attaches a node's other parents to its minimum parent, then redirects each edge to its parent's
    minimum parent (pointer jumping). This preserves connectivity and shortens paths geometrically.
    """
    edges = checkpointed(edges.select("node", "parent").distinct(), "edges")
    while True:
        min_parents = edges.groupBy("node").agg(
            F.min("parent").alias("least"), F.count("*").alias("parents")
        )
        min_parents = checkpointed(min_parents, "least-parents")
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("least").alias("grandparent")
        )
        multi_parent_nodes = min_parents.filter(F.col("parents") > 1)
        non_root_edges = edges.join(grandparents, "parent", "left_semi")
        if (
            multi_parent_nodes.select("node")
            .union(non_root_edges.select("node"))
            .count()
            == 0
        ):
            return edges
        reparented = edges.join(min_parents, "node").select(
            F.when(F.col("parent") == F.col("least"), F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.col("least").alias("parent"),
        )
        compressed = reparented.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        edges = checkpointed(compressed.distinct(), "edges")
