"""Test jobs on small synthetic tables against hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.execution import CheckpointScope
from millrace.operators.data_tests import DataTest, DataTestError, in_range, not_null
from millrace.operators.models import Model
from millrace.operators.profiling import profile
from millrace.operators.rates import class_share
from millrace.operators.shaping import conform_to_schema
from millrace.plans import content, lineage, quality, sales
from millrace.plans.lineage.conventions import Conventions
from millrace.plans.sales.facts import EXPORT_SCHEMAS
from millrace.sources.delimited import write_csv
from millrace.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    column,
    failing,
    list_data_files,
    get_query_plan,
)

MAY_1, MAY_4, MAY_11 = (datetime(2024, 5, day) for day in (1, 4, 11))

# Orphaned foreign keys: order 30 references a missing customer, Bo references a missing nation,
# and line items reference order 99, part 9 and supplier 9, which do not exist.
SHOP_TABLES = {
    "region": ("r_regionkey int, r_name string", (1, "North")),
    "nation": ("n_nationkey int, n_name string, n_regionkey int", (1, "Norway", 1)),
    "supplier": ("s_suppkey long, s_name string, s_nationkey int", (1, "Mill", 1)),
    "part": ("p_partkey long, p_name string, p_type string", (1, "bolt", "steel")),
    "customer": (
        "c_custkey long, c_name string, c_nationkey int, c_mktsegment string",
        (1, "Ann", 1, "web"),
        (2, "Bo", 9, "web"),
    ),
    "orders": (
        "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz",
        (10, 1, 1.005, MAY_4),
        (11, 1, 2e16, MAY_1),
        (20, 2, None, MAY_4),
        (30, 9, 7.0, MAY_11),
    ),
    "lineitem": (
        """l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_quantity double,
        l_extendedprice double""",
        (10, 1, 1, 1, 2.0, 5.0),
        (10, 2, 9, 1, 2.0, 5.0),
        (11, 1, 1, 9, 3.0, 5.0),
        (11, 2, 1, 1, 3.0, 0.25),
        (20, 1, 1, 1, 1.0, None),
        (30, 1, 1, 1, 1.0, 5.0),
        (99, 1, 1, 1, 1.0, 5.0),
    ),
}

# Direct upstream dependencies of each model. Nodes t1 to t5 are sources.
MODEL_PARENTS = {
    "stg_1": ["t1"],
    "stg_2": ["t1", "t2"],
    "stg_3": ["t3"],
    "stg_4": ["stg_2"],
    "stg_5": ["fct_9"],
    "int_4": ["stg_1", "t2"],
    "int_5": ["stg_1", "int_4"],
    "fct_6": ["stg_3"],
    "dim_7": ["stg_4", "int_5"],
    "model_8": [],
    "fct_9": ["t5"],
    "report_1": ["fct_6"],
    "report_2": ["fct_6"],
    "report_3": ["fct_6"],
}


@pytest.fixture(scope="module")
def shop(frame, tmp_path_factory) -> str:
    """Write ``SHOP_TABLES`` as Parquet and CSV exports and return their directory."""
    data_dir = tmp_path_factory.mktemp("shop")
    for name, table in SHOP_TABLES.items():
        df = conform_to_schema(
            frame(*table), frame(EXPORT_SCHEMAS[name]).schema
        ).coalesce(1)
        df.write.parquet(f"{data_dir}/{name}.parquet")
        write_csv(df, f"{data_dir}/{name}.csv")
    return str(data_dir)


@pytest.fixture(scope="module")
def project(frame, tmp_path_factory) -> str:
    """Write the ``MODEL_PARENTS`` lineage graph and return its directory.

    The only model materialized as a table is fct_6. Nine tests cover four models.
    """
    test_targets = ["stg_1"] * 3 + ["stg_2", "stg_3", "stg_4"] * 2
    nodes = [(name, "model", parents) for name, parents in MODEL_PARENTS.items()]
    nodes += [(f"t{i}", "source", None) for i in range(1, 6)]
    nodes += [(f"test_{i}", "test", [model]) for i, model in enumerate(test_targets)]
    nodes += [
        ("board", "exposure", ["fct_6", "dim_7"]),
        ("revenue", "metric", ["dim_7"]),
    ]
    data_dir = tmp_path_factory.mktemp("project")
    frame(
        "unique_id string, resource_type string, depends_on array<string>", *nodes
    ).selectExpr(
        "*",
        "unique_id AS node_name",
        "concat('models/', unique_id, '.sql') AS file_path",
        "'shop' AS package_name",
        "if(unique_id = 'fct_6' OR resource_type != 'model', 'table', 'ephemeral') materialization",
        "string(NULL) AS tested_column",
        "'crm' AS source_name",
        "true AS is_enabled",
        "unique_id IN ('stg_1', 'stg_2', 'fct_6') AS is_described",
    ).write.parquet(
        f"{data_dir}/lineage_nodes.parquet"
    )
    return str(data_dir)


def test_customer_rfm_metrics(spark, shop):
    ann_rfm = ("Ann", 10, 2, Decimal("20000000000000001.01"))
    assert_rows_equal(
        sales.customer_rfm(spark, shop), [ann_rfm, ("Bo", 7, 0, None), (None, 0, 1, 7)]
    )


def test_repeat_transaction_series_is_sorted_by_date(spark, shop):
    series = [(6.0, date(2024, 5, 1)), (4.0, date(2024, 5, 4))]
    assert_rows_equal(
        sales.repeat_transaction_series(spark, shop), [("Norway", "web", series)]
    )


def test_wide_table_keeps_unmatched_rows_only_for_part_and_supplier_joins(spark, shop):
    wide_df = sales.order_wide_table(spark, shop, splittable=["lineitem"])
    expected = [
        (10, 1, "bolt", "North"),
        (10, 2, None, "North"),
        (11, 1, "bolt", None),
        (11, 2, "bolt", "North"),
    ]
    assert_rows_equal(
        wide_df["l_orderkey", "l_linenumber", "product_name", "supplier_region"],
        expected,
    )


def test_sales_reports_aggregate_by_dimension(spark, shop):
    expected = [
        ("day", "2024-05-01", 1, 1, 1, Decimal("0.25"), None),
        ("day", "2024-05-04", 2, 2, 1, Decimal("5.00"), None),
        ("store", "1", 3, 2, 2, Decimal("5.25"), None),
        ("category", "steel", 3, 2, 2, Decimal("5.25"), None),
        ("country", "Norway", 2, 1, 2, Decimal("5.25"), None),
        ("country", None, 1, 1, 0, None, None),
        ("customer", "Ann", 2, 1, 2, Decimal("5.25"), 3),
        ("customer", "Bo", 1, 1, 0, None, 0),
    ]
    assert_rows_equal(sales.sales_warehouse_run(spark, shop), expected)


@pytest.mark.parametrize("job", [sales.sales_mart, sales.sales_warehouse_run])
def test_row_count_mismatch_preserves_previous_mart(spark, shop, tmp_path, output, job):
    job(spark, shop, output)
    for name in SHOP_TABLES:
        df = spark.read.parquet(f"{shop}/{name}.parquet")
        (df.union(df) if name == "region" else df).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with pytest.raises(RuntimeError, match="fact has 3 rows but the mart has 5"):
        job(spark, str(tmp_path), output)
    assert VersionedTable(spark, f"{output}/sales_mart").read().count() == 3


def test_lineage_audits_report_edge_violations_fanouts_and_rejoins(spark, project):
    edge_violations = [
        ("direct_join_to_source", "t2", "int_4"),
        ("direct_join_to_source", "stg_1", "int_4"),
        ("marts_on_source", "t2", "int_4"),
        ("marts_on_source", "t5", "fct_9"),
        ("staging_on_marts", "fct_9", "stg_5"),
        ("staging_on_staging", "stg_2", "stg_4"),
        ("exposure_on_view", "dim_7", "board"),
    ]
    fanout_violations = [
        ("model_fanout", "fct_6", 3, "report_1, report_2, report_3"),
        ("source_fanout", "t1", 2, "stg_1, stg_2"),
        ("source_fanout", "t2", 2, "int_4, stg_2"),
        ("multiple_sources_joined", "stg_2", 2, "crm.t1, crm.t2"),
    ]
    assert_rows_equal(lineage.lineage_edge_audit(spark, project), edge_violations)
    assert_rows_equal(lineage.lineage_fanout_audit(spark, project), fanout_violations)
    assert_rows_equal(
        lineage.lineage_rejoins(spark, project), [("stg_1", "int_4", "int_5")]
    )


def test_lineage_audits_report_orphan_nodes_chained_views_and_coverage(spark, project):
    orphan_nodes_df = lineage.lineage_node_audit(spark, project).filter(
        "rule_name RLIKE 'root|unused'"
    )
    assert sorted(column(orphan_nodes_df, "resource_id")) == ["model_8", "t4"]
    chains = column(lineage.lineage_chained_views(spark, project), "path")
    assert (len(chains), max(chains, key=len)) == (
        13,
        ["stg_1", "int_4", "int_5", "dim_7"],
    )
    overall_coverage = (
        lineage.lineage_coverage(spark, project).filter("scope = 'all'").first()
    )
    assert overall_coverage[1:] == (
        14,
        3,
        4,
        9,
        Decimal("21.43"),
        Decimal("28.57"),
        Decimal("0.6429"),
    )


def test_convention_audit_uses_custom_prefixes_and_thresholds(spark, project):
    prefixes = {"work": ["stg_", "int_", "fct_", "dim_"], "shown": ["report_"]}
    conventions = Conventions(prefixes, folders={}, chain_links=3)
    expected = [
        ("naming_violation", "model_8", "other", None, None),
        ("model_fanout", "fct_6", "work", None, 3),
        ("chained_views", "dim_7", "work", None, 3),
    ]
    assert_rows_equal(
        lineage.lineage_convention_audit(spark, project, conventions), expected
    )


def test_failed_data_test_skips_only_downstream_models(spark, shop, output):
    def make_models(max_price: float, transform) -> list[Model]:
        not_null_test = DataTest("priced", not_null("o_totalprice"), severity="warn")
        range_test = DataTest("modest", in_range("o_totalprice", 0, max_price))
        return [
            Model("all_orders", lambda df: df, ["orders"], tests=[not_null_test]),
            Model(
                "paid",
                lambda df: df.filter("o_totalprice > 0"),
                ["all_orders"],
                tests=[range_test],
            ),
            Model("totals", transform, ["paid"]),
            Model("summary", transform, ["totals"]),
            Model(
                "buyers", lambda df: df.select("o_custkey").distinct(), ["all_orders"]
            ),
        ]

    quality.gated_model_build(
        spark, shop, output, make_models(1e17, lambda df: df), strict=True
    )
    expected = [
        ("all_orders", "warn", 4, 1),
        ("paid", "fail", 3, 1),
        ("totals", "skipped", None, None),
        ("summary", "skipped", None, None),
        ("buyers", "pass", 3, 0),
    ]
    assert_rows_equal(
        quality.gated_model_build(spark, shop, output, make_models(100, failing)),
        expected,
    )
    assert VersionedTable(spark, f"{output}/summary").read().count() == 3
    with pytest.raises(DataTestError, match="paid"):
        quality.gated_model_build(
            spark, shop, output, make_models(100, failing), strict=True
        )


def test_comment_threads_load_tolerates_invalid_fields_and_quarantines_corrupt_file(
    spark, tmp_path, output
):
    partition_dir = tmp_path / "raw" / "day=2024-05-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "good.json").write_text("""[
        {"id": 1, "total": "12", "per_page": 1.5, "current_page": "99999999999999999999",
         "comments": [{"id": 5, "content": ""}, {"id": null, "content": "x"}, null, 7]},
        {"id": 2, "comments": []},
        {"id": 3, "comments": "closed"}]""")
    # This JSON is intentionally truncated.
    (partition_dir / "broken.json").write_text('[{"id": 4, "comments": [{}]}, {"id":')
    threads_df = content.comment_threads_load(spark, str(partition_dir.parent), output)
    assert_rows_equal(threads_df, [(date(2024, 5, 1), 1, 12, None, None, 4, 1)])
    (path,) = column(spark.read.parquet(f"{output}/comment_threads/quarantine"), "path")
    assert path.endswith("/broken.json")


def test_class_share_supports_totals_over_eighteen_digits(frame):
    shares_df = class_share(
        frame("label int, amount double", (1, 2e16), (1, 0.01)), "label", "amount"
    )
    assert column(shares_df, "total_amount") == [Decimal("20000000000000000.01")]


def test_profile_sample_values_reuse_count_scan(spark, shop):
    profile_df = profile(
        spark.read.parquet(f"{shop}/lineitem.parquet").select("l_quantity"), samples=2
    )
    samples_by_column = {
        row.column_name: row.sample_values for row in profile_df.collect()
    }
    assert samples_by_column["l_quantity"] == ["1.0", "2.0"]
    final_plan = get_query_plan(profile_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2


def test_checkpoint_scope_deletes_files_on_exit(spark):
    with CheckpointScope(spark) as scope:
        checkpoint = scope.keep(spark.range(3), total=F.sum("id"))
        checkpoint_dir = checkpoint.rows.inputFiles()[0].rpartition("/")[0]
        assert (checkpoint.count, checkpoint.figures) == (
            3,
            {"total": 3},
        ) and list_data_files(checkpoint_dir)
    assert not list_data_files(checkpoint_dir)
