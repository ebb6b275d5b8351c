"""Fraud warehouse serving tables: one partitioned by hour and one nested by booking time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import run_concurrently
from millrace.functions.dates import truncate
from millrace.functions.numbers import to_money
from millrace.operators.nesting import nest, unnest
from millrace.operators.unions import union_common
from millrace.plans.payments.fields import SCHEMA, with_calendar
from millrace.sources.catalog import publish_view
from millrace.sources.delimited import read_csv
from millrace.sources.parquet import cluster_for_write, read_table
from millrace.workspace import Workspace

_NESTING_LEVELS = {
    "kinds": ["booked_at"],
    "payments": ["days", "hours", "step", "txn_type"],
}


def payments_partitioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned payments partitioned by hour and clustered by transaction type.

    The cleaned rows are also published as the view ``tidy_payments``.
    """
    tidy = _publish_cleaned_payments(read_table(spark, data_dir, "payments"))
    return _store_partitioned(tidy, Workspace(spark, output_dir))


def payments_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned payments nested by booking time, then by step and transaction type.

    A booking time with too many payments for one row is split into rows numbered by ``part_no``.
    """
    tidy = _publish_cleaned_payments(read_table(spark, data_dir, "payments"))
    return _store_nested(tidy, Workspace(spark, output_dir))


def fraud_warehouse_run(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Ingest the CSV files, rebuild both layouts, and compute the daily fraud report from each.

    The ``flat_`` metrics come from the partitioned table and the ``nested_`` metrics from the
    nested table, so a mismatch means that one layout dropped or duplicated rows.
    """
    workspace = Workspace(spark, output_dir)
    raw_payments = read_csv(spark, delivery_dir, SCHEMA, splittable=splittable)
    tidy = _publish_cleaned_payments(workspace.store("payments", raw_payments))
    flat, nested = run_concurrently(
        spark,
        lambda store_fn: store_fn(tidy, workspace),
        [_store_partitioned, _store_nested],
    )
    combined = union_common(
        {"flat": flat, "nested": unnest(nested, *_NESTING_LEVELS)}, "layout"
    )
    grouped = combined.groupBy(F.to_date("booked_at").alias("booked_date"), "txn_type")
    return grouped.agg(*_daily_aggregates("flat"), *_daily_aggregates("nested"))


def _publish_cleaned_payments(payments: DataFrame) -> DataFrame:
    """Add calendar columns and balance differences, and publish the ``tidy_payments`` view.

    Both differences are the old balance minus the new one, so money received is negative.
    """
    tidy = with_calendar(payments).select(
        "booked_at",
        "days",
        "hours",
        "step",
        "txn_type",
        "amount",
        "nameorig",
        "oldbalanceorg",
        "newbalanceorig",
        to_money(F.col("oldbalanceorg") - F.col("newbalanceorig")).alias("difforg"),
        "namedest",
        "oldbalancedest",
        "newbalancedest",
        to_money(F.col("oldbalancedest") - F.col("newbalancedest")).alias("diffdest"),
        "isfraud",
        "isflaggedfraud",
    )
    return publish_view(tidy, "tidy_payments")


def _store_partitioned(tidy: DataFrame, workspace: Workspace) -> DataFrame:
    with_hour = tidy.select(truncate("booked_at", "hour").alias("booked_hour"), "*")
    clustered = cluster_for_write(with_hour, ["booked_hour"], ["txn_type"])
    return workspace.store("payments_partitioned", clustered, ["booked_hour"])


def _store_nested(tidy: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store("payments_nested", nest(tidy, _NESTING_LEVELS))


def _daily_aggregates(layout: str) -> list[Column]:
    in_layout = F.col("layout") == layout
    return [
        F.count_if(in_layout).alias(f"{layout}_rows"),
        F.count_if(in_layout & (F.col("isfraud") == 1)).alias(f"{layout}_frauds"),
        F.coalesce(F.sum(F.when(in_layout, F.col("difforg"))), F.lit(0)).alias(
            f"{layout}_outflow"
        ),
    ]
