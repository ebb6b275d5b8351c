"""Outlier detection for sale quantities and prices, overall and by dealer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import percent
from millrace.functions.predicates import complete
from millrace.operators.outliers import count_outliers, iqr_bounds, sigma_bounds
from millrace.operators.shaping import explode_matching_conditions
from millrace.plans.vehicles.pricing import MEASURES, read_priced_sales


def vehicle_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR bounds of each sales measure and count the outliers."""
    sales = read_priced_sales(spark, data_dir)
    return count_outliers(sales, iqr_bounds(sales, MEASURES))


def vehicle_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-sigma bounds of each sales measure and count the outliers."""
    sales = read_priced_sales(spark, data_dir)
    return count_outliers(sales, sigma_bounds(sales, MEASURES))


def dealer_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price deviation outliers per dealer, using IQR and z-score bounds over all sales."""
    sales = read_priced_sales(spark, data_dir)
    (iqr_limits,) = iqr_bounds(sales, ["deviation"])
    (zscore_limits,) = sigma_bounds(sales, ["deviation"])
    outlier_conditions = {
        "iqr": iqr_limits.exceeded(),
        "zscore": zscore_limits.exceeded(),
    }
    return (
        explode_matching_conditions(
            sales.filter(F.isnotnull("dealer_origin")), outlier_conditions, "method"
        )
        .groupBy("method", "dealer_origin")
        .agg(F.count("*").alias("anomalies"))
    )


def vehicle_anomaly_rate(
    spark: SparkSession, data_dir: str, min_deviation: float = 3
) -> DataFrame:
    """Return the percentage of anomalous sales for each model and dealer with at least one.

    A sale is anomalous if its markup is at least ``min_deviation`` times the list price.
    """
    keys = ["motorcycle_name", "motorcycle_group", "dealer_origin"]
    return (
        read_priced_sales(spark, data_dir)
        .filter(complete(keys))
        .groupBy(keys)
        .agg(
            F.count_if(F.col("deviation") >= min_deviation).alias("anomalies"),
            F.count("total").alias("sale_count"),
        )
        .filter(F.col("anomalies") > 0)
        .withColumn("anomaly_pct", percent("anomalies", "sale_count"))
    )
