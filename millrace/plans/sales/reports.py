"""End-to-end sales warehouse pipeline, from source tables to reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import run_concurrently
from millrace.operators.unions import union_all
from millrace.plans.sales.facts import build_mart_from_fact, sales_fact_build
from millrace.sources.databases import Database
from millrace.workspace import Workspace

# SQL expression used to group the mart for each report.
REPORTS = {
    "day": "date(payment_date)",
    "store": "store_id",
    "category": "category_name",
    "country": "country",
    "customer": "customer_name",
}


def sales_warehouse_run(
    spark: SparkSession, source: str | Database, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table, mart and sales reports by day, store, category, country and customer.

    Each report overwrites its ``sales_by_NAME`` directory, and their union is returned. If the fact
    and mart row counts differ, the job fails and the previous mart and reports are preserved.
    ``recency`` is the number of days from a customer's first payment to the latest payment overall.
    """
    workspace = Workspace(spark, output_dir)
    mart = build_mart_from_fact(
        workspace, source, sales_fact_build(spark, source, workspace.root)
    )
    recency = F.datediff(mart.agg(F.max("payment_date")).scalar(), "first_payment")

    def publish_report(name: str) -> DataFrame:
        report = _build_report(
            mart, REPORTS[name], recency if name == "customer" else F.lit(None)
        )
        return workspace.store(f"sales_by_{name}", report).select(
            F.lit(name).alias("report"), "*"
        )

    return union_all(run_concurrently(spark, publish_report, REPORTS))


def _build_report(mart: DataFrame, group_expr: str, recency: Column) -> DataFrame:
    aggregated = mart.groupBy(F.expr(group_expr).alias("group_value")).agg(
        F.count("*").alias("sales"),
        F.count_distinct("customer_name").alias("customers"),
        F.count("amount").alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.min("payment_date").alias("first_payment"),
    )
    output_columns = {
        "group_value": F.col("group_value").cast("string"),
        "recency": recency.cast("int"),
    }
    return aggregated.withColumns(output_columns).drop("first_payment")
