"""Tests for detecting and rebuilding stale models."""

from dataclasses import replace
from datetime import date

import pytest

from millrace.operators.data_tests import DataTest, DataTestError, no_rows_matching
from millrace.operators.dependencies import DependencyError
from millrace.operators.models import Model
from millrace.operators.staleness import build_stale, fingerprint
from millrace.operators.upkeep import Incremental, RunConfig
from millrace.plans import sales
from millrace.workspace import Workspace
from tests.support import assert_rows_equal, failing

SIZES = Model("sizes", lambda raw: raw.selectExpr("abs(n) AS n"), ["raw"])
DOUBLED = Model(
    "doubled", lambda sizes: sizes.selectExpr("2 * n AS n"), ["sizes"], stored=False
)
TOTAL = Model("total", lambda doubled: doubled.selectExpr("sum(n) AS n"), ["doubled"])
MODEL_CHAIN = [TOTAL, SIZES, DOUBLED]


@pytest.fixture
def workspace(spark, output) -> Workspace:
    return Workspace(spark, output)


@pytest.fixture
def build(workspace, frame):
    """Return a helper that builds models from source values and lists actions in dependency order."""

    def run_build(*values, models=MODEL_CHAIN, **kwargs) -> list[str]:
        sources = {"raw": frame("n int", *zip(values))}
        return [
            action for action, _ in build_stale(workspace, sources, models, **kwargs)
        ]

    return run_build


def test_fingerprint_depends_on_schema_and_data_but_not_row_order(frame):
    schema = "a string, b string"
    dfs = [
        frame(schema),
        frame("a string, b int"),
        frame(schema, ("x", None)),
        frame(schema, (None, "x")),
        frame(schema, ("x", "")),
        frame(schema, ("x", None), ("x", None)),
        frame(schema, ("y", None), ("y", None)),
    ]
    assert len(set(map(fingerprint, dfs))) == len(dfs)
    df = frame(
        "`a.b` double, tags array<string>",
        (1.0, ["x"]),
        (float("nan"), None),
        (2.0, []),
    )
    assert fingerprint(df) == fingerprint(df.repartition(3))


def test_fingerprint_is_independent_of_session_time_zone(spark, settings):
    df = spark.range(3).selectExpr(
        "timestamp_micros(id) AS at", "map('id', id) AS extras"
    )
    original_fingerprint = fingerprint(df)
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert fingerprint(df) == original_fingerprint


def test_rebuild_propagates_downstream_only_when_output_changes(build, workspace):
    assert build(1, 2) == ["changed"] * 3
    initial_parts = workspace.table("total").parts
    assert build(2, 1) == ["kept"] * 3
    assert build(-1, 2) == ["same", "kept", "kept"]
    assert workspace.table("total").parts == initial_parts
    assert build(1, 5) == ["changed"] * 3
    assert_rows_equal(workspace.table("total").read(), [(12,)])


def test_new_revision_or_external_write_makes_model_stale(build, workspace, frame):
    build(1)
    revised_models = [TOTAL, SIZES, replace(DOUBLED, revision=2)]
    assert build(1, models=revised_models) == ["kept", "changed", "same"]
    workspace.table("sizes").replace(frame("n int", (7,)))
    assert build(1, models=revised_models) == ["same", "kept", "kept"]
    assert_rows_equal(workspace.table("sizes").read(), [(1,)])


def test_failed_model_is_rebuilt_even_when_input_is_reverted(
    spark, build, workspace, frame
):
    models = [
        TOTAL,
        DOUBLED,
        replace(SIZES, tests=[DataTest("small", no_rows_matching("n > 9"))]),
    ]
    build(1, models=models)
    assert build(10, models=models) == ["failed", "held_back", "held_back"]
    with pytest.raises(DataTestError, match="sizes"):
        sales.stale_model_rebuild(
            spark, {"raw": frame("n int", (10,))}, workspace.root, {}, models
        )
    assert build(1, models=models) == ["same", "kept", "kept"]
    assert_rows_equal(workspace.table("sizes").read(), [(1,)])


def test_source_with_unchanged_version_is_not_read(build, workspace, frame):
    build(1, models=[SIZES], versions={"raw": "monday"})
    unreadable_sources = {"raw": failing(frame("n int", (1,)))}
    (result,) = build_stale(workspace, unreadable_sources, [SIZES], {"raw": "monday"})
    assert result == ("kept", ("sizes", "pass", 1, 0))
    assert build(2, models=[SIZES], versions={"raw": "tuesday"}) == ["changed"]


def test_incremental_model_loads_unchanged_batch_once(build, workspace):
    models = [replace(SIZES, upkeep=Incremental())]
    with pytest.raises(DependencyError, match="needs a run date"):
        build(1, models=models)
    for day, value, action in [(1, 1, "changed"), (2, 1, "kept"), (3, 2, "changed")]:
        assert build(value, models=models, run=RunConfig(date(2024, 5, day))) == [
            action
        ]
    assert_rows_equal(workspace.table("sizes").read(), [(1,), (2,)])
    assert build(
        2, models=models, run=RunConfig(date(2024, 5, 4), full_refresh=True)
    ) == ["changed"]
    assert_rows_equal(workspace.table("sizes").read(), [(2,)])


def test_second_batch_on_same_run_date_is_not_lost(build, workspace):
    models = [replace(SIZES, upkeep=Incremental())]
    for day, value in [(1, 1), (1, 2), (2, 2), (3, 2)]:
        build(value, models=models, run=RunConfig(date(2024, 5, day)))
    assert_rows_equal(workspace.table("sizes").read(), [(1,), (2,)])
