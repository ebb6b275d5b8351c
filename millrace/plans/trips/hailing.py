"""Reports on dispatched ride-hail trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.predicates import complete, within_period
from millrace.operators.ordering import top_k
from millrace.operators.unions import union_superset
from millrace.plans.trips.reports import publish_report
from millrace.sources.parquet import read_table
from millrace.sources.stores import Store

_BASE_COLUMN = "dispatching_base_num"
_ROUTE_COLUMNS = ["pulocationid", "dolocationid"]
_TIMESTAMP_COLUMNS = ["request_datetime", "pickup_datetime", "dropoff_datetime"]


def hail_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Publish the trip count, same-day trip count and longest distance for each pickup date."""
    pickup_date = F.to_date("pickup_datetime")
    report = (
        read_table(spark, data_dir, "hail_trips")
        .groupBy(pickup_date.alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(
                within_period(
                    _TIMESTAMP_COLUMNS, pickup_date, F.date_add(pickup_date, 1)
                )
            ).alias("same_day_trips"),
            F.max("trip_miles").alias("longest_miles"),
        )
    )
    return publish_report(report, "hail_daily_report", output_dir, store)


def hail_top_bases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: Store | None = None,
    top: int = 5,
) -> DataFrame:
    """Publish the top dispatching bases by trip count, with the grand total at ``place`` 0.

    A null base is ranked like any other; ``is_total`` distinguishes it from the total row.
    """
    trips = read_table(spark, data_dir, "hail_trips")
    trip_count = F.count("*").alias("trips")
    order_by = [F.desc("trips"), F.asc_nulls_last(_BASE_COLUMN)]
    top_bases = top_k(trips.groupBy(_BASE_COLUMN).agg(trip_count), order_by, top)
    report = union_superset(
        [top_bases, trips.agg(F.lit(0).alias("place"), trip_count)]
    ).select("place", (F.col("place") == 0).alias("is_total"), _BASE_COLUMN, "trips")
    return publish_report(report, "hail_top_bases", output_dir, store)


def hail_base_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per dispatching base and pickup date, with all subtotals and the grand total.

    ``all_bases`` and ``all_dates`` distinguish subtotals from rows with a null base or date.
    """
    trips = read_table(spark, data_dir, "hail_trips")
    daily_counts = trips.groupBy(
        _BASE_COLUMN, F.to_date("pickup_datetime").alias("pickup_date")
    ).count()
    return daily_counts.cube(_BASE_COLUMN, "pickup_date").agg(
        (F.grouping(_BASE_COLUMN) == 1).alias("all_bases"),
        (F.grouping("pickup_date") == 1).alias("all_dates"),
        F.sum("count").alias("trips"),
    )


def hail_top_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: Store | None = None,
    top: int = 5,
) -> DataFrame:
    """Publish the most frequent pickup and drop-off zone pairs, excluding null zones."""
    trips = read_table(spark, data_dir, "hail_trips").filter(complete(_ROUTE_COLUMNS))
    routes = trips.groupBy(_ROUTE_COLUMNS).agg(F.count("*").alias("trips"))
    report = top_k(routes, [F.desc("trips"), *_ROUTE_COLUMNS], top)
    return publish_report(report, "hail_top_routes", output_dir, store)
