"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a high-degree node is reduced before the shuffle and
never collected in one task. Long chains converge in a roughly logarithmic number of steps.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import MeasuredCheckpoint, CheckpointScope
from millrace.operators.joins import aggregate_for_skew_join


def connected_components(
    input_edges: DataFrame, checkpoints: CheckpointScope
) -> MeasuredCheckpoint:
    """Return each ``node`` that has an edge with its ``component``, the smallest reachable node.

    ``input_edges`` has two columns of the same orderable type. Edge direction, duplicates, null
    endpoints and self-loops are ignored. Every step is materialized in ``checkpoints``.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = pairs.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    while True:
        edges = checkpoints.keep(edges.distinct()).rows
        # In a star forest, a node with a smaller neighbour has no other neighbour.
        unconverged_count = F.count_if(
            F.expr("component < node AND component != highest")
        )
        nodes = checkpoints.keep(
            _aggregate_neighbours(edges), unsettled=unconverged_count
        )
        if not nodes.figures["unsettled"]:
            return replace(nodes, rows=nodes.rows.select("node", "component"))
        edges = _small_star(_large_star(edges, nodes.for_join()))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    return symmetric_edges.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("component"),
        F.max("neighbour").alias("highest"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(nodes, edges.low == nodes.node).select(
        "high", nodes.component.alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    roots = aggregate_for_skew_join(edges, ["high"], F.min("low").alias("root"))
    child = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low"))
    return edges.join(roots, "high").select(
        child.alias("high"), F.col("root").alias("low")
    )
