"""Tests for versioned tables, catalog tables and models, including write atomicity."""

from datetime import date
from pathlib import Path

import pytest

from millrace.operators.data_tests import DataTest, DataTestError, unique
from millrace.operators.models import Model, build_models
from millrace.plans import quality, sales, trips
from millrace.sources.catalog import register_external_table
from millrace.sources.cursor import Cursor
from millrace.sources.parquet import read_table
from millrace.sources.stores import Store
from millrace.sources.versioned import VersionedTable
from millrace.workspace import Workspace
from tests.support import assert_rows_equal, failing, list_data_files


@pytest.fixture
def ids(frame):
    return lambda *values: frame("id int", *((value,) for value in values))


def test_table_can_be_overwritten_from_its_own_rows(spark, ids, output):
    table = VersionedTable(spark, output)
    assert not table.exists()
    table.replace(ids(1, 2))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id * 10 AS id"), "second")
    assert_rows_equal(VersionedTable(spark, output).read(), ids(10, 20))
    assert_rows_equal(previous_df, ids(1, 2))
    assert table.label == "second"


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, ids, output, write
):
    table = VersionedTable(spark, output)
    table.replace(ids(1), "first")
    with pytest.raises(Exception, match="USER_RAISED"):
        getattr(table, write)(failing(ids(2)), "second")
    assert_rows_equal(table.read(), ids(1))
    assert not table.holds("second")
    getattr(table, write)(ids(2), "second")
    assert_rows_equal(table.read(["second"]), ids(2))


def test_append_is_idempotent_per_label(spark, ids, output):
    table = VersionedTable(spark, output)
    for value, label in [(1, "a"), (2, "b"), (3, "a")]:
        table.append(ids(value), label)
    assert_rows_equal(table.read(), ids(1, 2))


def test_writer_deletes_only_its_own_expired_versions(spark, ids, output):
    VersionedTable(spark, output).replace(ids(0))
    table = VersionedTable(spark, output, keep_versions=2)
    for value in range(1, 5):
        table.replace(ids(value))
    assert [int(path.name) for path in sorted(Path(output).glob("0*"))] == [1, 4, 5]
    assert [int(Path(path).name) for path in table.unused_folders()] == [1]


def test_cursor_loads_last_saved_position(spark, output):
    assert Cursor(spark, output).load() is None
    for position in ("b", "a"):
        Cursor(spark, output).save(position)
    assert Cursor(spark, output).load() == "a"


def test_failed_rebuild_keeps_serving_previous_version(spark, ids, output):
    workspace = Workspace(spark, output)
    model = Model(
        "kept", lambda df: df, ["source"], True, [DataTest("key", unique("id"))]
    )
    table_name = f"{workspace.schema}.kept"
    build_models(workspace, {"source": ids(1)}, [model])
    with pytest.raises(Exception, match="USER_RAISED"):
        build_models(workspace, {"source": failing(ids(2))}, [model])
    with pytest.raises(DataTestError, match="key"):
        build_models(workspace, {"source": ids(3, 3)}, [model])
    assert_rows_equal(spark.table(table_name), ids(1))
    build_models(workspace, {"source": ids(4)}, [model])
    assert_rows_equal(spark.table(table_name), ids(4))
    build_models(
        workspace, {"source": ids(5).selectExpr("id", "'new' AS extra")}, [model]
    )
    assert_rows_equal(spark.table(table_name), [(5, "new")])


def test_register_external_table_does_not_drop_managed_table(spark, ids, output):
    table_name = f"{Workspace(spark, output).schema}.managed"
    ids(1).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, table_name, f"{output}/elsewhere", ids().schema)
    assert_rows_equal(spark.table(table_name), ids(1))


def test_catalog_lists_tables_views_and_comments(spark, small_tables, output):
    view_columns = [
        ("o_orderkey", "bigint"),
        ("o_totalprice", "double"),
        ("c_name", "string"),
    ]
    relations = {
        ("orders", "table"): read_table(spark, small_tables, "orders").dtypes,
        ("customer", "table"): read_table(spark, small_tables, "customer").dtypes,
        ("order_customers", "view"): view_columns,
    }
    expected = [
        (
            table,
            name,
            table_type,
            position,
            data_type,
            "urgency" if name == "o_orderpriority" else None,
        )
        for (table, table_type), columns in relations.items()
        for position, (name, data_type) in enumerate(columns, start=1)
    ]
    assert_rows_equal(sales.catalog_columns(spark, small_tables, output), expected)
    assert not list_data_files(output, "*.parquet")


def test_report_is_written_to_provided_store(spark, small_tables, output):
    store = Store("orc", {"path": output})
    report_df = trips.hail_top_routes(spark, small_tables, store=store, top=2)
    assert report_df.count() == 2
    assert_rows_equal(store.read(spark), report_df)


def test_date_dimension_covers_requested_range(spark):
    dates_df = sales.date_dimension(spark, date(2024, 2, 28), date(2024, 3, 1))
    assert_rows_equal(
        dates_df.select("day_key"), [(20240228,), (20240229,), (20240301,)]
    )


def test_reconciles_table_between_two_directories(spark, small_tables, tmp_path):
    filtered_df = read_table(spark, small_tables, "region").filter("r_regionkey > 0")
    filtered_df.write.parquet(f"{tmp_path}/region.parquet")
    comparison_df = quality.table_comparison(
        spark, small_tables, str(tmp_path), "region"
    )
    assert_rows_equal(comparison_df, [(1, 1, 0, 4, 1)])
