"""Lineage graph structure: resources, edges, paths, build levels and impact analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint
from millrace.operators.graph import (
    find_cycle_edges,
    compute_shortest_distances,
    levels,
)
from millrace.operators.joins import aggregate_for_skew_join
from millrace.plans.lineage.resources import (
    edges_of,
    links_of,
    of_type,
    build_lineage_paths,
    read_resources,
)
from millrace.workspace import Workspace


def lineage_resources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog of enabled resources, including each model's layer."""
    resources = Workspace(spark, output_dir).store(
        "resources", read_resources(spark, data_dir)
    )
    return resources.select(
        "resource_id",
        "resource_name",
        "resource_type",
        "prefix",
        "directory_path",
        "file_name",
        "folder_layer",
        "layer",
    )


def lineage_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each resource's edges to its direct parents, flagging whether each parent exists."""
    return Workspace(spark, output_dir).store(
        "edges", edges_of(read_resources(spark, data_dir))
    )


def lineage_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per dependency path of any length, even when paths share both endpoints."""
    resources = read_resources(spark, data_dir)
    return Workspace(spark, output_dir).store(
        "paths", build_lineage_paths(resources, links_of(resources))
    )


def lineage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resource's topological build level, or null if in or downstream of a cycle."""
    resources = read_resources(spark, data_dir)
    nodes = resources.filter(~of_type("test")).select(
        F.col("resource_id").alias("node")
    )
    return levels(nodes, links_of(resources)).toDF("resource_id", "build_level")


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of dependency cycles, which prevent the graph from being built.

    Cycles that share a resource count as one. ``cycle_id`` is the lowest resource ID in the cycle,
    and ``cycle_size`` is its number of resources.
    """
    cycle_edges = find_cycle_edges(links_of(read_resources(spark, data_dir)))
    cycle_sizes = aggregate_for_skew_join(
        cycle_edges, ["cycle_id"], F.count_distinct("child_id").alias("cycle_size")
    )
    return cycle_edges.join(cycle_sizes, "cycle_id")


def lineage_selection(
    spark: SparkSession,
    data_dir: str,
    start_condition: str = "resource_type = 'model' AND materialization = 'incremental'",
) -> DataFrame:
    """Find the descendants of the selected resources and all dependencies needed to rebuild them.

    ``start_condition`` is a SQL predicate that selects the start resources. ``steps_down`` and
    ``steps_up`` are the shortest downstream and upstream distances from a start resource. Both are
    null for a resource that is only a dependency of a descendant.

    The three searches run as a single traversal over (resource, direction) nodes. A downstream
    path can switch to upstream at any resource, after which visited nodes are tagged ``needed``.
    """
    resources = read_resources(spark, data_dir)
    transitions = [
        (
            _resource_direction_struct("parent_id", "down"),
            _resource_direction_struct("child_id", "down"),
        ),
        (
            _resource_direction_struct("child_id", "up"),
            _resource_direction_struct("parent_id", "up"),
        ),
        (
            _resource_direction_struct("child_id", "down"),
            _resource_direction_struct("parent_id", "needed"),
        ),
        (
            _resource_direction_struct("child_id", "needed"),
            _resource_direction_struct("parent_id", "needed"),
        ),
    ]
    edge_structs = [
        F.struct(src.alias("parent_id"), dst.alias("child_id"))
        for src, dst in transitions
    ]
    edges = checkpoint(links_of(resources).select("parent_id", "child_id"))
    start_nodes = F.array(
        _resource_direction_struct("resource_id", "down"),
        _resource_direction_struct("resource_id", "up"),
    )
    distances = compute_shortest_distances(
        edges.select(F.inline(F.array(*edge_structs))),
        resources.filter(start_condition).select(F.explode(start_nodes).alias("node")),
    )
    return distances.groupBy("node.resource_id").agg(
        F.min(F.when(F.col("node.way") == "down", F.col("steps"))).alias("steps_down"),
        F.min(F.when(F.col("node.way") == "up", F.col("steps"))).alias("steps_up"),
    )


def _resource_direction_struct(resource_col: str, direction: str) -> Column:
    return F.struct(
        F.col(resource_col).alias("resource_id"), F.lit(direction).alias("way")
    )
