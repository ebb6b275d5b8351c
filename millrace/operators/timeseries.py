"""Date spines, resampling and pivoting for time series."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint
from millrace.functions.dates import period_end, period_start
from millrace.operators.unions import union_all

_STEPS = {
    "day": "1 DAY",
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}


def date_spine(
    spark: SparkSession, start: date, end: date, grain: str = "day"
) -> DataFrame:
    """Return the start date (``day``) of each period overlapping ``start`` through ``end``."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return spark.range(1).select(
        _explode_periods(F.lit(start), F.lit(end), grain, "Mon").alias("day")
    )


def date_spine_from_data(
    df: DataFrame, date_col: str, grain: str = "day", week_starts: str = "Mon"
) -> DataFrame:
    """Return the start date of each period from the minimum to the maximum of ``date_col``."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds_df.select(
        _explode_periods(F.col("first"), F.col("last"), grain, week_starts).alias(
            date_col
        )
    )


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add the missing dates to a DataFrame with one row per day, filling numeric nulls with 0."""
    daily_df = checkpoint(daily_df)
    return (
        date_spine_from_data(daily_df, date_col)
        .join(daily_df, date_col, "left")
        .fillna(0)
    )


def resample_sum(
    df: DataFrame,
    time_col: str,
    measure_col: str,
    grains: Sequence[str],
    week_starts: str = "Mon",
) -> DataFrame:
    """Sum a measure into ``total`` per ``grain`` and period, labelled by the period's end date.

    Empty periods within the date range are filled with 0, except at the daily grain. The input is
    scanned once; coarser grains are rolled up from the daily totals.
    """
    grouped_by_day = df.dropna(subset=[time_col]).groupBy(
        F.to_date(time_col).alias("day")
    )
    daily_df = checkpoint(
        grouped_by_day.agg(F.coalesce(F.sum(measure_col), F.lit(0)).alias("total"))
    )

    def assign_periods(grain: str) -> DataFrame:
        totals_df = daily_df
        if grain != "day":
            spine_df = date_spine_from_data(daily_df, "day", grain, week_starts)
            totals_df = daily_df.unionByName(spine_df.withColumn("total", F.lit(0)))
        end = period_end("day", grain, week_starts)
        return totals_df.select(
            F.lit(grain).alias("grain"), end.alias("period_end"), "total"
        )

    grouped_by_period = union_all(map(assign_periods, grains)).groupBy(
        "grain", "period_end"
    )
    return grouped_by_period.agg(F.sum("total").alias("total"))


def pivot_latest(
    df: DataFrame,
    index_col: str,
    key_col: str,
    value_col: str,
    order_by: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per ``index_col``, with ``columns`` mapping keys to output column names.

    Each cell takes its value from the row with the highest ``order_by``, even if that value is null.
    """
    agg_exprs = [
        F.max_by(value_col, F.when(F.col(key_col) == key, F.col(order_by))).alias(name)
        for key, name in columns.items()
    ]
    return df.filter(F.col(key_col).isin(*columns)).groupBy(index_col).agg(*agg_exprs)


def _explode_periods(
    start: Column, end: Column, grain: str, week_starts: str
) -> Column:
    first_period, last_period = (
        period_start(day, grain, week_starts) for day in (start, end)
    )
    return F.explode(
        F.sequence(first_period, last_period, F.expr(f"INTERVAL {_STEPS[grain]}"))
    )
