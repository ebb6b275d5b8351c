"""Traversals of a directed graph stored as a table of distinct ``parent_id``, ``child_id`` edges.

Each traversal runs until convergence, so it has no depth limit and terminates on cyclic graphs.
Every iteration is checkpointed to the shared directory, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import (
    Checkpoints,
    MeasuredCheckpoint,
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    estimate_row_bytes,
)
from millrace.operators.joins import distinct_keys
from millrace.operators.unions import union_all, union_superset

_EDGE_COLUMNS = ["parent_id", "child_id"]


def find_all_paths(edges: DataFrame, flag_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per simple path (no repeated nodes) with at least one edge.

    ``path`` lists the nodes from ``parent_id`` to ``child_id``, ``distance`` counts the edges, and
    each boolean column in ``flag_columns`` is ANDed across those edges. Each iteration doubles the
    maximum length by extending paths of exactly n edges with paths of at most n edges.
    """
    new_paths = edges.filter(F.col("parent_id") != F.col("child_id")).select(
        F.array("parent_id", "child_id").alias("path"),
        "parent_id",
        "child_id",
        F.lit(1).alias("distance"),
        *flag_columns,
    )
    checkpoints = Checkpoints(edges.sparkSession)
    max_length = 1
    while True:
        is_max_length = F.col("distance") == max_length
        iteration = checkpoints.add(
            new_paths,
            head_bytes=F.sum(F.when(is_max_length, estimate_row_bytes(new_paths))),
        )
        paths = checkpoints.all().rows
        if iteration.figures["head_bytes"] is None:
            return paths
        prefixes = broadcast_if_small(
            iteration.rows.filter(is_max_length), iteration.figures["head_bytes"]
        )
        new_paths = _extend_paths(prefixes, paths, flag_columns)
        max_length = max_length * 2


def compute_shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return all reachable nodes, including the start nodes, with the minimum ``steps`` to each.

    ``start_nodes`` must have a ``node`` column. Its other columns must be non-null and are passed
    through; each combination of their values defines an independent breadth-first search.

    Only a small frontier is broadcast, so a node is collected at most once per search. The visited
    set is needed in every iteration and keeps growing, so it stays on the executors.
    """
    search_keys = [column for column in start_nodes.columns if column != "node"]
    visited = Checkpoints(edges.sparkSession)
    frontier = visited.add(start_nodes.distinct().withColumn("steps", F.lit(0)))
    while frontier.count:
        outgoing_edges = edges.join(
            frontier.for_large_join(), F.col("parent_id") == F.col("node")
        )
        neighbors = outgoing_edges.select(
            F.col("child_id").alias("node"),
            *search_keys,
            (F.col("steps") + 1).alias("steps"),
        )
        unvisited = neighbors.distinct().join(
            visited.all().rows.hint("merge"), start_nodes.columns, "left_anti"
        )
        frontier = visited.add(unvisited)
    return visited.all().rows


def levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its topological ``level``: 0 for roots, else max parent level + 1.

    Each iteration removes the outgoing edges of nodes with no incoming edges left, so a node's
    level is the number of iterations in which it has an incoming edge. Nodes on or downstream of a
    cycle always have one and get a null level.
    """
    checkpoints = Checkpoints(edges.sparkSession)
    remaining_edges = checkpoints.add(
        edges.select("parent_id", "child_id", F.lit(1).alias("level"))
    )
    previous_count = None
    while remaining_edges.count not in (0, previous_count):
        non_root_nodes = remaining_edges.for_join().select(
            F.col("child_id").alias("parent_id")
        )
        next_edges = remaining_edges.rows.join(non_root_nodes, "parent_id", "left_semi")
        previous_count = remaining_edges.count
        remaining_edges = checkpoints.add(
            next_edges.withColumn("level", F.col("level") + 1)
        )

    candidate_levels = [
        nodes.select("node", F.lit(0).alias("level")),
        checkpoints.all().rows.select(F.col("child_id").alias("node"), "level"),
        remaining_edges.rows.select(
            F.col("child_id").alias("node"), F.lit(None).alias("level")
        ),
    ]
    level = F.when(F.every(F.isnotnull("level")), F.max("level"))
    return union_all(candidate_levels).groupBy("node").agg(level.alias("level"))


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that lie on a cycle, labeled by strongly connected component.

    ``cycle_id`` is the smallest node in the component. Nodes in one component share the same
    ancestors and descendants, so edges whose endpoints differ in their minimum ancestor or
    descendant are removed until no such edges remain (Orzan, 2004).
    """
    candidate_edges = _prune_dangling_edges(edges.select(_EDGE_COLUMNS))
    while candidate_edges.count:
        labels = _propagate_min_labels(candidate_edges).for_join()
        parent_labels, child_labels = (
            labels.toDF(endpoint, "cycle_id", "below") for endpoint in _EDGE_COLUMNS
        )
        same_label_edges = candidate_edges.rows.join(parent_labels, "parent_id").join(
            child_labels, child_labels.columns, "semi"
        )
        labeled_edges = checkpoint_with_metrics(
            same_label_edges.select(*_EDGE_COLUMNS, "cycle_id")
        )
        if labeled_edges.count == candidate_edges.count:
            return labeled_edges.rows
        candidate_edges = _prune_dangling_edges(
            labeled_edges.rows.select(_EDGE_COLUMNS)
        )
    return candidate_edges.rows.withColumn("cycle_id", F.col("parent_id"))


def compute_longest_distances(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the ``distance`` of the longest path ending at it.

    Paths are simple, as in ``find_all_paths``, but are not enumerated. For a node that no cycle
    reaches, the distance is its topological level, regardless of how many paths lead to it.
    """
    edges = checkpoint(edges.select(_EDGE_COLUMNS).filter("parent_id != child_id"))
    depths = checkpoint_with_metrics(
        levels(edges.selectExpr("parent_id AS node"), edges).toDF("node", "distance"),
        tangled=F.count_if(F.isnull("distance")),
    )
    if not depths.figures["tangled"]:
        return depths.rows
    resolved_nodes, unresolved_nodes = (
        depths.rows.filter(f"distance IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    outgoing_edges = edges.join(
        depths.for_join().toDF("parent_id", "distance"), "parent_id"
    )
    initial_distances = outgoing_edges.selectExpr(
        "child_id AS node", "coalesce(distance + 1, 0) AS distance"
    )
    start_nodes = initial_distances.join(unresolved_nodes, "node", "semi")
    return resolved_nodes.union(
        _longest_distances_with_cycles(
            checkpoint(outgoing_edges.filter("distance IS NULL")), start_nodes
        )
    )


def _longest_distances_with_cycles(
    edges: DataFrame, start_nodes: DataFrame
) -> DataFrame:
    """Compute longest distances in a cyclic graph from each start ``node`` and its ``distance``.

    A path cannot re-enter a strongly connected component, so it only tracks the nodes visited in
    its current one. Among paths with the same end node and visited set, only the longest is
    extended. The cost is inherently exponential in the size of a dense component, and otherwise
    linear.
    """
    edges = checkpoint(
        edges.select(_EDGE_COLUMNS).join(find_cycle_edges(edges), _EDGE_COLUMNS, "left")
    )
    checkpoints = Checkpoints(edges.sparkSession)
    max_distance = F.max("distance").alias("distance")
    paths = start_nodes.withColumn("visited", F.array("node"))
    while (
        frontier := checkpoints.add(paths.groupBy("node", "visited").agg(max_distance))
    ).count:
        outgoing_edges = edges.join(
            frontier.for_join(), F.col("parent_id") == F.col("node")
        )
        visited_in_component = F.when(
            F.isnotnull("cycle_id"), F.col("visited")
        ).otherwise(F.array())
        paths = outgoing_edges.filter(
            ~F.array_contains("visited", F.col("child_id"))
        ).select(
            F.col("child_id").alias("node"),
            F.sort_array(F.array_append(visited_in_component, F.col("child_id"))).alias(
                "visited"
            ),
            (F.col("distance") + 1).alias("distance"),
        )
    return checkpoints.all().rows.groupBy("node").agg(max_distance)


def _prune_dangling_edges(edges: DataFrame) -> MeasuredCheckpoint:
    """Repeatedly remove edges that lack a predecessor or successor edge, and return the rest."""
    remaining_edges, previous_count = checkpoint_with_metrics(edges), None
    while remaining_edges.count not in (0, previous_count):
        non_root_nodes, non_leaf_nodes = (
            broadcast_if_small(
                distinct_keys(remaining_edges.rows, [endpoint]).toDF(join_key),
                remaining_edges.size,
            )
            for endpoint, join_key in (
                ("child_id", "parent_id"),
                ("parent_id", "child_id"),
            )
        )
        interior_edges = remaining_edges.rows.join(
            non_root_nodes, "parent_id", "semi"
        ).join(non_leaf_nodes, "child_id", "semi")
        remaining_edges, previous_count = (
            checkpoint_with_metrics(interior_edges.select(_EDGE_COLUMNS)),
            remaining_edges.count,
        )
    return remaining_edges


def _propagate_min_labels(edges: MeasuredCheckpoint) -> MeasuredCheckpoint:
    """Label each node with its minimum ancestor (``above``) and descendant (``below``).

    A node counts as its own ancestor and descendant.
    """
    nodes = edges.rows.selectExpr("parent_id AS node").distinct()
    labels = nodes.selectExpr("node", "node AS above", "node AS below")
    while True:
        forward_messages = edges.for_join().join(
            labels, F.col("parent_id") == F.col("node")
        )
        backward_messages = edges.for_join().join(
            labels, F.col("child_id") == F.col("node")
        )
        candidate_labels = union_superset(
            [
                labels.withColumn("known", F.struct("above", "below")),
                forward_messages.selectExpr("child_id AS node", "above"),
                backward_messages.selectExpr("parent_id AS node", "below"),
            ]
        )
        min_aggregates = (
            F.min(name).alias(name) for name in ("above", "below", "known")
        )
        min_labels = candidate_labels.groupBy("node").agg(*min_aggregates)
        iteration = checkpoint_with_metrics(
            min_labels, news=F.count_if(F.expr("known != struct(above, below)"))
        )
        labels = iteration.rows.drop("known")
        if not iteration.figures["news"]:
            return replace(iteration, rows=labels)


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, flag_columns: Sequence[str]
) -> DataFrame:
    """Extend each prefix with every suffix that starts at its end node and shares no other node."""
    suffix_nodes = F.slice("tail.path", 2, F.col("tail.distance"))
    join_condition = F.col("head.child_id") == F.col("tail.parent_id")
    path_pairs = prefixes.alias("head").join(suffixes.alias("tail"), join_condition)
    return path_pairs.filter(~F.arrays_overlap("head.path", suffix_nodes)).select(
        F.concat("head.path", suffix_nodes).alias("path"),
        "head.parent_id",
        "tail.child_id",
        (F.col("head.distance") + F.col("tail.distance")).alias("distance"),
        *(
            (F.col(f"head.{flag}") & F.col(f"tail.{flag}")).alias(flag)
            for flag in flag_columns
        ),
    )
