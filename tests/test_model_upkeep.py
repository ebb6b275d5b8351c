"""Tests for incremental and snapshot models, whose tables persist across runs."""

from datetime import date
from pathlib import Path

import pytest

from millrace.operators.dependencies import DependencyError
from millrace.operators.history import ByComparison, HistoryTable
from millrace.operators.models import Model, build_and_test_models, build_models
from millrace.operators.upkeep import Incremental, RunConfig, Snapshot
from millrace.plans import staff
from millrace.plans.expected import load_expected_sql
from millrace.workspace import Workspace
from tests.support import assert_matches_sql, assert_rows_equal, outage

FIRST, SECOND, THIRD = (date(2024, 5, day) for day in (1, 2, 3))
MODELS = [
    Model("total", lambda df: df.selectExpr("sum(price) AS total"), ["merged"]),
    Model(
        "merged", lambda df: df, ["raw"], upkeep=Incremental(["id"], newer="version")
    ),
    Model("log", lambda df: df.select("id"), ["raw"], upkeep=Incremental()),
    Model(
        "history",
        lambda df: df,
        ["raw"],
        upkeep=Snapshot(["id"], ByComparison(["price"])),
    ),
]


@pytest.fixture
def build(spark, frame, output):
    """Provide a function that builds models from (id, version, price) rows and returns a table reader."""

    def run_build(run_config: RunConfig | None, *rows: tuple):
        workspace = Workspace(spark, output)
        sources = {"raw": frame("id int, version int, price int", *rows)}
        build_and_test_models(workspace, sources, MODELS, run=run_config)
        return lambda name: workspace.table(name).read()

    return run_build


def test_tables_persist_across_runs_and_full_refresh_preserves_only_snapshots(build):
    build(RunConfig(FIRST), (1, 1, 10), (2, 2, 20))
    for _ in range(2):
        read_model = build(RunConfig(SECOND), (1, 3, 11), (3, 2, 30))
        assert_rows_equal(read_model("merged"), [(1, 3, 11), (2, 2, 20)])
        assert_rows_equal(read_model("total"), [(31,)])
        assert_rows_equal(read_model("log"), [(1,), (1,), (2,), (3,)])

    read_model = build(RunConfig(THIRD, full_refresh=True), (3, 2, 30))
    assert_rows_equal(read_model("merged"), [(3, 2, 30)])
    assert_rows_equal(read_model("log"), [(3,)])
    versions = [
        (10, FIRST, SECOND),
        (11, SECOND, None),
        (20, FIRST, None),
        (30, SECOND, None),
    ]
    assert_rows_equal(
        read_model("history").select("price", "valid_from", "valid_to"), versions
    )
    with pytest.raises(DependencyError, match="cannot go back to 2024-05-02"):
        build(RunConfig(SECOND))


def test_build_without_run_date_fails_before_writing(spark, build, output):
    with pytest.raises(DependencyError, match="needs a run date"):
        build(None)
    with pytest.raises(DependencyError, match="needs a run date"):
        build_models(Workspace(spark, output), {"raw": spark.range(1)}, MODELS)
    assert not Path(output).exists()


def test_incremental_model_must_be_materialized():
    with pytest.raises(ValueError, match="not stored"):
        Model("view", lambda df: df, ["raw"], stored=False, upkeep=Incremental())


def test_rerun_recovers_from_failure_between_models(spark, small_tables, output):
    with outage(HistoryTable, "snapshot", after=2):
        staff.staff_model_runs(spark, small_tables, output)
    report_df = staff.staff_model_runs(spark, small_tables, output)
    assert_matches_sql(report_df, small_tables, load_expected_sql()["staff_model_runs"])
