"""Deviation of sale prices from list prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.parquet import read_table

MEASURES = ["total", "price", "qty", "unit_price", "price_gap", "deviation"]


def read_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales and add ``unit_price``, ``price_gap`` (unit minus list price) and ``deviation``.

    ``deviation`` is the gap divided by the list price. Null inputs and zero divisors yield null.
    """
    return (
        read_table(spark, data_dir, "vehicle_sales")
        .withColumn("unit_price", F.try_divide("total", "qty"))
        .withColumn("price_gap", F.col("unit_price") - F.col("price"))
        .withColumn("deviation", F.try_divide("price_gap", "price"))
    )
