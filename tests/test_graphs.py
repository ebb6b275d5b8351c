"""Tests for graph traversals against exhaustive search, and for audits of a small project."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace import execution
from millrace.operators import graph
from millrace.plans import lineage
from millrace.plans.lineage.audits import EXCEPTION_SCHEMA, RULE_NAMES
from millrace.plans.lineage.resources import links_of, read_resources
from millrace.plans.lineage.rules import mark_exceptions
from tests.support import assert_rows_equal, get_query_plan, read_records

NODES = range(24)
RNG = random.Random(6)
EDGES = sorted(
    {(node, node + 1) for node in range(9)}
    | {tuple(sorted(RNG.sample(range(18), 2))) for _ in range(12)}
    | {(17, 18), (18, 19), (19, 17), (19, 20), (21, 21), (21, 22)}
)


def paths_from(path: list[int]) -> list[list[int]]:
    children = [
        child for parent, child in EDGES if parent == path[-1] and child not in path
    ]
    return [path] + [
        extended for child in children for extended in paths_from([*path, child])
    ]


PATHS = [path for node in NODES for path in paths_from([node])]


@pytest.fixture
def links(frame, monkeypatch):
    """Return the edge DataFrame, with broadcasts disabled to simulate a large graph."""
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 0)
    return frame("parent_id int, child_id int", *EDGES)


def test_find_all_paths(links):
    expected = [
        (path, path[0], path[-1], len(path) - 1) for path in PATHS if len(path) > 1
    ]
    assert_rows_equal(graph.find_all_paths(links), expected)


def test_shortest_distances_per_origin(links, frame):
    distances = {}
    for path in sorted(PATHS, key=len):
        if path[0] in (0, 18, 23):
            distances.setdefault((path[-1], path[0]), len(path) - 1)
    origins_df = frame("node int, origin int", (0, 0), (18, 18), (23, 23))
    assert_rows_equal(
        graph.compute_shortest_distances(links, origins_df),
        [(*pair, hops) for pair, hops in distances.items()],
    )


@pytest.mark.parametrize(
    ("allowed", "broadcasts"), [(execution.BROADCAST_BYTES, 1), (0, 0)]
)
def test_bfs_broadcasts_frontier_only_below_threshold(
    links, frame, monkeypatch, allowed, broadcasts
):
    plans = []
    original_add = execution.Checkpoints.add

    def record_plan_and_add(checkpoints, df):
        plans.append(get_query_plan(df, "simple"))
        return original_add(checkpoints, df)

    monkeypatch.setattr(execution, "BROADCAST_BYTES", allowed)
    monkeypatch.setattr(execution.Checkpoints, "add", record_plan_and_add)
    distances_df = graph.compute_shortest_distances(links, frame("node int", (18,)))
    assert_rows_equal(distances_df, [(18, 0), (19, 1), (17, 2), (20, 2)])
    assert [plan.count("BroadcastExchange") for plan in plans[1:]] == [broadcasts] * 3


def test_edges_are_built_without_broadcasting_resources(spark, small_tables):
    assert "Broadcast" not in get_query_plan(
        links_of(read_resources(spark, small_tables))
    )


def test_cycles_are_labelled_by_minimum_node_id(frame):
    # Two cycles share node 5. A path connects them to a third cycle, and node 1 has a self-loop.
    cyclic = [(5, 3), (3, 5), (5, 9), (9, 8), (8, 5)]
    acyclic = [(9, 0), (0, 2), (2, 7), (8, 1), (6, 10), (11, 3)]
    edges_df = frame(
        "parent_id int, child_id int", *cyclic, *acyclic, (7, 6), (6, 7), (1, 1)
    )
    expected = [*((*edge, 3) for edge in cyclic), (7, 6, 6), (6, 7, 6), (1, 1, 1)]
    assert_rows_equal(graph.find_cycle_edges(edges_df), expected)
    assert (
        graph.find_cycle_edges(frame("parent_id int, child_id int", *acyclic)).count()
        == 0
    )


def test_longest_distances_match_exhaustive_search_on_cyclic_graphs(frame):
    rng = random.Random(1)
    subgraphs = [range(start, start + 6) for start in range(0, 240, 6)]
    edges = {tuple(rng.choices(nodes, k=2)) for nodes in subgraphs for _ in range(9)}
    paths = [
        [node]
        for node in {node for edge in edges if edge[0] != edge[1] for node in edge}
    ]
    for path in paths:
        children = {child for parent, child in edges if parent == path[-1]} - set(path)
        paths += [[*path, child] for child in children]
    longest = {path[-1]: len(path) - 1 for path in paths}
    assert_rows_equal(
        graph.compute_longest_distances(frame("parent_id int, child_id int", *edges)),
        longest.items(),
    )


def test_longest_view_chain_is_found_among_a_billion_paths(
    spark, small_tables, tmp_path
):
    parents = {"top0": []}
    for step in range(30):
        parents |= {f"{side}{step}": [f"top{step}"] for side in ("left", "right")}
        parents[f"top{step + 1}"] = [f"left{step}", f"right{step}"]
    defaults = {
        "resource_type": "model",
        "package_name": "shop",
        "materialization": "view",
    }
    nodes = [
        defaults
        | {
            "unique_id": name,
            "node_name": name,
            "file_path": "a.sql",
            "depends_on": deps,
        }
        for name, deps in parents.items()
    ]
    schema = pq.read_schema(f"{small_tables}/lineage_nodes.parquet")
    pq.write_table(
        pa.Table.from_pylist(nodes, schema), tmp_path / "lineage_nodes.parquet"
    )
    findings_df = lineage.lineage_convention_audit(spark, str(tmp_path))
    chained_views_df = findings_df.filter("rule_name = 'chained_views'")
    chain_lengths = dict(chained_views_df.select("resource_id", "measure").collect())
    assert (len(chain_lengths), chain_lengths["left1"], chain_lengths["top30"]) == (
        87,
        3,
        60,
    )


def test_levels_are_null_in_and_downstream_of_cycles(links, frame):
    cycle_nodes = {path[0] for path in PATHS if (path[-1], path[0]) in EDGES}

    def compute_level(node: int) -> int | None:
        incoming_paths = [path for path in PATHS if path[-1] == node]
        reachable_from_cycle = any(path[0] in cycle_nodes for path in incoming_paths)
        return None if reachable_from_cycle else max(map(len, incoming_paths)) - 1

    nodes_df = frame("node int", *((node,) for node in NODES))
    assert_rows_equal(
        graph.levels(nodes_df, links), [(node, compute_level(node)) for node in NODES]
    )


def test_exceptions_are_scoped_by_rule_and_match_nulls(frame):
    expected = [
        ("a", "x1", True),
        ("a", "y", False),
        ("a", None, True),
        ("b", "x1", False),
    ]
    findings_df = frame("rule_name string, id string", *(row[:2] for row in expected))
    exceptions_df = frame(EXCEPTION_SCHEMA, ("a", "id", "x_"), ("a", "id", "x%"))
    assert_rows_equal(mark_exceptions(findings_df, exceptions_df), expected)
    with pytest.raises(Exception, match="no text column typo"):
        mark_exceptions(
            findings_df, frame(EXCEPTION_SCHEMA, ("a", "typo", "%"))
        ).collect()


def test_lineage_audit_reports_violations_in_small_project(
    spark, frame, tmp_path, output
):
    def make_node(name, kind, folder, *parents):
        source = "shop" if kind == "source" else None
        materialization = "view" if kind == "model" else None
        path = f"models/{folder}/{name}.sql"
        return (
            name,
            name,
            kind,
            path,
            materialization,
            "demo",
            None,
            source,
            True,
            True,
            list(parents),
        )

    frame(
        """unique_id string, node_name string, resource_type string, file_path string,
           materialization string, package_name string, tested_column string, source_name string,
           is_enabled boolean, is_described boolean, depends_on array<string>""",
        make_node("raw", "source", "staging/shop"),
        make_node("spare", "source", "staging/shop"),
        make_node("stg_a", "model", "staging/shop", "raw"),
        make_node("int_b", "model", "marts", "stg_a"),
        make_node("fct_c", "model", "marts", "stg_a", "int_b", "raw"),
        make_node("unique_c", "test", "marts", "fct_c"),
        make_node("not_null_c", "test", "marts", "fct_c"),
    ).write.parquet(f"{tmp_path}/lineage_nodes.parquet")
    exceptions_path = tmp_path / "exceptions.csv"
    exceptions_path.write_text(
        "rule_name,column_name,pattern\nunused_source,resource_id,spare\n"
    )

    results_df = lineage.lineage_audit_run(
        spark, str(tmp_path), output, str(exceptions_path)
    )

    violations = {
        "direct_join_to_source": (3, 0, "warn"),
        "marts_on_source": (1, 0, "warn"),
        "source_fanout": (1, 0, "warn"),
        "unused_source": (1, 1, "pass"),
        "layer_directory": (1, 0, "warn"),
        "rejoined_upstream": (1, 0, "warn"),
        "missing_key_tests": (2, 0, "warn"),
    }
    expected = [(rule, *violations.get(rule, (0, 0, "pass"))) for rule in RULE_NAMES]
    assert_rows_equal(results_df, expected)
    for rule, n_findings, n_excepted, _ in expected:
        assert (
            len(read_records(f"{output}/findings/rule_name={rule}"))
            == n_findings - n_excepted
        )
    assert {"resources", "edges", "paths", "coverage"} <= {
        p.name for p in Path(output).iterdir()
    }
