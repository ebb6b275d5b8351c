"""Batch aggregations over all stored ratings: declarative metrics and per-member summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.lists import join_distinct, join_ordered
from millrace.operators.latest import top_per_key
from millrace.operators.metrics import (
    MetricDefinitions,
    DerivedMetric,
    Metric,
    evaluate_by_period,
    evaluate_trailing,
)
from millrace.sources.parquet import read_table

RATING_METRICS = (
    Metric("rating_count", "count"),
    Metric("commented_stars", "sum", "stars", where="message IS NOT NULL"),
    DerivedMetric("stars_per_rating", "commented_stars / rating_count"),
)


def metrics_by_grain(
    spark: SparkSession,
    data_dir: str,
    metrics: MetricDefinitions = RATING_METRICS,
    grains: Sequence[str] = ("day", "week", "month"),
    dimensions: Sequence[str] = ("channel",),
) -> DataFrame:
    """Evaluate rating metrics per period and dimension. Redelivered rows are not deduplicated."""
    ratings = read_table(spark, data_dir, "ratings")
    return evaluate_by_period(ratings, metrics, "rated_at", grains, dimensions)


def metric_rolling_window(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Compute each member's rolling rating count and star total for each day they left a rating."""
    metrics = [
        Metric(f"ratings_{days}d", "count"),
        Metric(f"stars_{days}d", "sum", "stars"),
    ]
    ratings = read_table(spark, data_dir, "ratings")
    return evaluate_trailing(ratings, metrics, "rated_at", days, ["member_id"])


def member_rating_lists(
    spark: SparkSession, data_dir: str, num_recent: int = 3
) -> DataFrame:
    """Return each member's distinct and recent channels, a sample message and a low-rating flag."""
    ratings = read_table(spark, data_dir, "ratings").filter(F.isnotnull("member_id"))
    summary = ratings.groupBy("member_id").agg(
        join_distinct("channel").alias("channels"),
        F.min("message").alias("sample_message"),
        F.bool_or(F.col("stars") <= 2).alias("any_unhappy"),
    )
    with_channel = ratings.select(
        "member_id", "rated_at", "rating_id", "channel"
    ).dropna()
    newest_first = [F.desc("rated_at"), F.desc("rating_id")]
    recent_channels = (
        top_per_key(with_channel.distinct(), ["member_id"], newest_first, num_recent)
        .groupBy("member_id")
        .agg(join_ordered("channel", "place", "|").alias("recent_channels"))
    )
    return summary.join(recent_channels, "member_id", "left").select(
        "member_id", "channels", "recent_channels", "sample_message", "any_unhappy"
    )
