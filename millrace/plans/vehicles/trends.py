"""Sales time series and the distribution of sale totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import month_key
from millrace.operators.distributions import box_plot_stats, kernel_density
from millrace.operators.timeseries import fill_missing_days, resample_sum
from millrace.sources.parquet import read_table


def _parse_dates(year: int, month_days: str) -> tuple[date, ...]:
    return tuple(
        date.fromisoformat(f"{year}-{month_day}") for month_day in month_days.split()
    )


# The dealers' public holidays and joint leave days, as MM-DD. Some dates are on both lists.
PUBLIC_HOLIDAYS = _parse_dates(
    2023,
    """01-01 01-22 02-18 03-22 04-07 04-22 04-23 05-01
       05-18 06-01 06-04 06-29 07-19 08-17 09-28 12-25""",
)
JOINT_LEAVE_DAYS = _parse_dates(2023, "01-23 03-22 04-21 04-23 04-25 04-26 06-02 12-26")


def vehicle_sales_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sales to daily, weekly (ending on Monday) and monthly totals.

    Weeks and months without sales are zero-filled; days without sales are omitted.
    """
    sales = read_table(spark, data_dir, "vehicle_sales")
    totals = resample_sum(
        sales, "purchase_date", "total", ["day", "week", "month"], "Tue"
    )
    return totals.withColumnRenamed("total", "total_sum")


def holiday_sales_calendar(
    spark: SparkSession,
    data_dir: str,
    holidays: Sequence[date] = PUBLIC_HOLIDAYS,
    joint_leave: Sequence[date] = JOINT_LEAVE_DAYS,
) -> DataFrame:
    """Return holiday flags and sales totals for every date from the first sale to the last."""
    calendar_date = F.col("calendar_date")
    daily_sales = (
        read_table(spark, data_dir, "vehicle_sales")
        .groupBy(F.col("purchase_date").alias("calendar_date"))
        .agg(F.count("*").alias("sale_count"), F.sum("total").alias("total_sum"))
    )
    return fill_missing_days(daily_sales, "calendar_date").select(
        calendar_date,
        month_key(calendar_date).alias("month_key"),
        calendar_date.isin(*holidays).alias("is_holiday"),
        calendar_date.isin(*joint_leave).alias("is_joint_leave"),
        "sale_count",
        "total_sum",
    )


def vehicle_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of sale totals for each motorcycle group."""
    sales = read_table(spark, data_dir, "vehicle_sales").filter(
        F.isnotnull("motorcycle_group")
    )
    return box_plot_stats(sales, "total", ["motorcycle_group"])


def vehicle_sales_density(
    spark: SparkSession, data_dir: str, num_points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of sale totals."""
    return kernel_density(
        read_table(spark, data_dir, "vehicle_sales"), "total", num_points
    )
