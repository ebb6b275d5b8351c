"""Model DAG build that uses data tests as quality gates for downstream models."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import create_small_dataframe
from millrace.operators.data_tests import (
    DataTest,
    DataTestError,
    in_range,
    not_null,
    unique,
)
from millrace.operators.latest import latest_per_key
from millrace.operators.models import Model, build_and_test_models, read_sources
from millrace.operators.upkeep import RunConfig
from millrace.streaming.capture import as_changelog
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)


def _members(envelopes: DataFrame) -> DataFrame:
    latest = latest_per_key(
        as_changelog(envelopes, ["member_id", "log_pos"]), ["member_id"], ["log_pos"]
    )
    return latest.filter(~F.col("deleted")).drop("deleted")


def _member_reviews(reviews: DataFrame, members: DataFrame) -> DataFrame:
    return reviews.join(members.select("member_id", "club_status"), "member_id")


def _channel_totals(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("channel").agg(F.count("*").alias("reviews"))


def _daily_status_counts(reviews: DataFrame) -> DataFrame:
    grouped = reviews.groupBy("club_status", F.to_date("rated_at").alias("rated_on"))
    return grouped.agg(F.count("*").alias("reviews"))


def _status_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("club_status").agg(F.sum("reviews").alias("reviews"))


REVIEW_MODELS = (
    Model(
        "members",
        _members,
        ["member_changes"],
        tests=[DataTest("one_row", unique("member_id"))],
    ),
    Model(
        "reviews",
        lambda ratings: ratings.distinct(),
        ["ratings"],
        tests=[DataTest("has_stars", not_null("stars"), severity="warn")],
    ),
    Model(
        "member_reviews",
        _member_reviews,
        ["reviews", "members"],
        tests=[DataTest("stars_in_range", in_range("stars", 1, 5))],
    ),
    Model("channel_totals", _channel_totals, ["reviews"]),
    Model("status_days", _daily_status_counts, ["member_reviews"]),
    Model("status_totals", _status_totals, ["status_days"]),
)


def gated_model_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[Model] = REVIEW_MODELS,
    strict: bool = False,
    run_date: date | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build and test a model DAG. A failed test blocks all downstream models; a warning does not.

    Models may be listed in any order. Inputs that are not models are read from ``data_dir``.
    If any test fails, the build is logged as failed; with ``strict`` it also raises, after all
    unblocked models are built. Incremental and snapshot models require a ``run_date``, and
    ``full_refresh`` rebuilds incremental models from scratch.
    """
    sources = read_sources(spark, data_dir, models)
    run_config = RunConfig(run_date, full_refresh) if run_date else None
    results = build_and_test_models(
        Workspace(spark, output_dir), sources, models, run=run_config
    )
    if failed_models := ", ".join(
        result.model_name for result in results if result.status == "fail"
    ):
        logger.error("the build failed at %s", failed_models)
        if strict:
            raise DataTestError(f"data tests failed on {failed_models}")
    result_schema = (
        "model_name string, status string, row_count bigint, failures bigint"
    )
    return create_small_dataframe(spark, results, result_schema)
