"""Surrogate keys, date dimensions, time series and models for the orders table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import quote_name
from millrace.functions.dates import day_key, month_key, period_end, period_start
from millrace.operators.data_tests import DataTest, not_null, unique
from millrace.operators.joins import Lookup, denormalize
from millrace.operators.models import Model, build_models
from millrace.operators.nesting import collect_sorted
from millrace.operators.ordering import add_sequence_key
from millrace.operators.timeseries import date_spine, fill_missing_days
from millrace.sources.catalog import (
    create_view,
    describe_schema,
    register_external_table,
)
from millrace.sources.parquet import read_table, table_path
from millrace.workspace import Workspace


def order_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1, sorted by date, descending price and order key."""
    sort_keys = [
        F.asc_nulls_last("o_orderdate"),
        F.desc_nulls_last("o_totalprice"),
        "o_orderkey",
    ]
    orders = read_table(spark, data_dir, "orders")
    projected = orders.select("o_orderkey", "o_orderdate", "o_totalprice")
    return add_sequence_key(projected, sort_keys, "surrogate_key").select(
        "o_orderkey", "surrogate_key"
    )


def order_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the first to the last order date, with daily order counts."""
    orders = read_table(spark, data_dir, "orders")
    daily = orders.groupBy(F.to_date("o_orderdate").alias("day")).agg(
        F.count("*").alias("orders")
    )
    return fill_missing_days(daily, "day").select(*_calendar_columns(), "orders")


def date_dimension(
    spark: SparkSession, first: date, last: date, output_dir: str | None = None
) -> DataFrame:
    """Write a date dimension for the given range, which may include future dates."""
    days = date_spine(spark, first, last).select(_calendar_columns())
    return Workspace(spark, output_dir).store("date_dimension", days)


def repeat_transaction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the repeated transactions for each country and channel, sorted by date.

    A transaction groups an order's lines by quantity and is repeated if it has more than one
    line. Each element of ``series`` holds a transaction's total quantity and order date.
    """
    repeat_transactions = (
        read_table(spark, data_dir, "lineitem")
        .groupBy("l_orderkey", "l_quantity")
        .agg(F.count("*").alias("lines"), F.sum("l_quantity").alias("total"))
        .filter(F.col("lines") > 1)
    )
    enriched = denormalize(
        repeat_transactions,
        Lookup(
            read_table(spark, data_dir, "orders"), {"l_orderkey": "o_orderkey"}, "inner"
        ),
        Lookup(
            read_table(spark, data_dir, "customer"), {"o_custkey": "c_custkey"}, "inner"
        ),
        Lookup(
            read_table(spark, data_dir, "nation"),
            {"c_nationkey": "n_nationkey"},
            "inner",
        ),
    ).withColumnsRenamed({"n_name": "country", "c_mktsegment": "channel"})
    sort_struct = F.struct(F.to_date("o_orderdate").alias("order_date"), "total")
    series = collect_sorted(enriched, ["country", "channel"], sort_struct, "series")
    reordered_fields = F.transform(
        "series",
        lambda x: F.struct(x.total.alias("total"), x.order_date.alias("order_date")),
    )
    return series.withColumn("series", reordered_fields)


def model_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish orders joined to customers as a view, and materialize that view as a table.

    A rebuild swaps the table only once the new one is complete and its key is unique and non-null.
    """
    key_tests = [
        DataTest("unique_order_key", unique("o_orderkey")),
        DataTest("not_null_order_key", not_null("o_orderkey")),
    ]
    models = [
        Model(
            "orders_with_customers",
            _with_customers,
            ["orders", "customer"],
            stored=False,
        ),
        Model(
            "order_book", lambda view: view, ["orders_with_customers"], tests=key_tests
        ),
    ]
    workspace = Workspace(spark, output_dir, schema)
    sources = {
        name: read_table(spark, data_dir, name) for name in ("orders", "customer")
    }
    return build_models(workspace, sources, models)["order_book"]


def catalog_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Register orders, customers and a view over both in the catalog, and list their columns."""
    schema = Workspace(spark, output_dir, schema).schema
    for table, comments in {
        "orders": {"o_orderpriority": "urgency"},
        "customer": {},
    }.items():
        location = table_path(data_dir, table)
        columns = read_table(spark, data_dir, table).schema
        register_external_table(
            spark, f"{schema}.{table}", location, columns, comments=comments
        )
    create_view(
        spark,
        f"{schema}.order_customers",
        f"""SELECT o_orderkey, o_totalprice, c_name
            FROM {quote_name(schema)}.orders
            LEFT JOIN {quote_name(schema)}.customer ON c_custkey = o_custkey""",
    )
    return describe_schema(spark, schema)


def _calendar_columns() -> list[Column]:
    return [
        day_key("day").alias("day_key"),
        F.col("day"),
        month_key("day").alias("month_key"),
        F.year("day").alias("year"),
        period_start("day", "week").alias("week_start"),
        period_end("day", "quarter").alias("quarter_end"),
    ]


def _with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return denormalize(orders, Lookup(customers, {"o_custkey": "c_custkey"})).select(
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
        "o_totalprice",
        "c_name",
        "c_mktsegment",
    )
