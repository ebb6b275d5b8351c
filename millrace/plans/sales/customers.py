"""Customer metrics and order histories derived from the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import period_start
from millrace.functions.numbers import (
    MONEY_TOTAL,
    to_money,
    is_finite_amount,
    sum_money,
)
from millrace.operators.joins import Lookup, denormalize, flag_matches
from millrace.operators.nesting import children_as_json, json_pages
from millrace.sources.parquet import read_table
from millrace.workspace import Workspace


def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recency_from: str = "first",
) -> DataFrame:
    """Build the customer recency, frequency and monetary value (RFM) mart.

    Rows are grouped by name, so customers with the same name are merged and unknown customers are
    grouped under null. Recency is the number of days from the group's ``first`` or ``last`` payment
    to the latest payment overall. Orders are pre-aggregated per customer to avoid join skew.
    """
    if recency_from not in ("first", "last"):
        raise ValueError(
            f"recency counts from the 'first' or 'last' payment, not {recency_from!r}"
        )
    date_agg = F.min if recency_from == "first" else F.max
    orders = read_table(spark, data_dir, "orders")
    per_customer = orders.groupBy("o_custkey").agg(
        date_agg("o_orderdate").alias("paid_at"),
        F.count_if(is_finite_amount("o_totalprice")).alias("payments"),
        sum_money("o_totalprice").alias("paid"),
    )
    customer_lookup = Lookup(
        read_table(spark, data_dir, "customer"), {"o_custkey": "c_custkey"}
    )
    per_name = (
        denormalize(per_customer, customer_lookup)
        .groupBy(F.col("c_name").alias("customer_name"))
        .agg(
            date_agg("paid_at").alias("paid_at"),
            F.sum("payments").alias("frequency"),
            F.sum("paid").cast(MONEY_TOTAL).alias("monetary"),
        )
    )
    latest_order_date = orders.agg(F.max("o_orderdate")).scalar()
    recency = F.datediff(latest_order_date, "paid_at").alias("recency")
    mart = per_name.select("customer_name", recency, "frequency", "monetary")
    return Workspace(spark, output_dir).store("customer_rfm", mart)


def customer_activity_split(
    spark: SparkSession, data_dir: str, months: int = 2
) -> DataFrame:
    """Label each customer ``active`` if they have a recent order, otherwise ``dormant``.

    The lookback window covers the month of the latest order overall and the ``months`` before it.
    """
    orders = read_table(spark, data_dir, "orders")
    cutoff = F.add_months(period_start(F.max("o_orderdate"), "month"), -months)
    recent_orders = orders.filter(F.col("o_orderdate") >= orders.agg(cutoff).scalar())
    customers = read_table(spark, data_dir, "customer")
    activity = F.when(F.col("ordered"), "active").otherwise("dormant").alias("activity")
    flagged = flag_matches(
        customers, recent_orders, {"c_custkey": "o_custkey"}, "ordered"
    )
    return flagged.select("c_custkey", "c_name", activity)


def customer_orders_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer with their orders as one JSON array, or null if they have none.

    Each array is validated during the write. Invalid JSON fails the load and leaves the
    previous table in place.
    """
    orders = _read_order_records(spark, data_dir)
    arrays = children_as_json(
        orders, "c_custkey", "o_orderkey", F.col("record"), "order_details"
    )
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    is_invalid = (
        F.isnotnull("order_details") & F.json_array_length("order_details").isNull()
    )
    error_message = F.format_string(
        "the orders of customer %s are not valid JSON", "c_custkey"
    )
    validated = F.when(is_invalid, F.raise_error(error_message)).otherwise(
        F.col("order_details")
    )
    documents = customers.join(arrays, "c_custkey", "left").withColumn(
        "order_details", validated
    )
    return Workspace(spark, output_dir).reload("customer_orders", documents)


def customer_order_pages(
    spark: SparkSession, data_dir: str, orders_per_page: int = 10_000
) -> DataFrame:
    """Paginate each customer's orders into JSON arrays of bounded size, numbered from 0.

    Only a customer's last page can be partial. Use this when a customer has too many orders to
    fit in a single value.
    """
    orders = _read_order_records(spark, data_dir)
    pages = json_pages(
        orders, "c_custkey", "o_orderkey", F.col("record"), orders_per_page
    )
    return pages.withColumnRenamed("json", "order_details")


def _read_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    record = F.struct(
        F.col("o_orderkey").alias("order_id"),
        F.to_date("o_orderdate").alias("order_date"),
        to_money("o_totalprice").alias("total"),
    ).alias("record")
    orders = read_table(spark, data_dir, "orders").filter(F.isnotnull("o_custkey"))
    return orders.select(F.col("o_custkey").alias("c_custkey"), "o_orderkey", record)
