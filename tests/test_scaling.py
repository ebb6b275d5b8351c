"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.execution import (
    BROADCAST_BYTES,
    checkpoint,
    checkpoint_with_metrics,
    get_checkpoint_dir,
)
from millrace.operators.documents import decode_objects
from millrace.operators.joins import Lookup, denormalize, flag_matches
from millrace.operators.latest import latest_per_key, top_per_key
from millrace.operators.merges import without_keys_of
from millrace.plans import lineage, members, payments, quality, sales
from millrace.plans.sales.facts import EXPORT_SCHEMAS
from millrace.sources.delimited import write_csv
from millrace.sources.parquet import read_table
from millrace.workspace import Workspace
from tests.support import get_query_plan

# Simulate large tables on small data: disable automatic broadcasts and lower the skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(30_000).select(
        key.alias("k"), F.md5(F.col("id").cast("string")).alias("x")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: denormalize(
            df, Lookup(keys_df.withColumn("y", keys_df.k), {"k": "k"})
        ),
        lambda df, keys_df: flag_matches(df, keys_df, {"k": "k"}, "known"),
        lambda df, keys_df: without_keys_of(df, keys_df, ["k"]),
    ],
    ids=["denormalize", "flag_matches", "without_keys_of"],
)
def test_skewed_join_key_is_split_across_tasks(spark, hot, settings, join):
    settings(LARGE_SCALE_CONF)
    joined_df = join(hot, spark.range(100).toDF("k"))
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_skewed_key_is_reduced_before_shuffle(hot):
    assert "partial_max_by" in get_query_plan(latest_per_key(hot, ["k"], ["x"]))
    assert "3, Partial" in get_query_plan(top_per_key(hot, ["k"], [F.col("x")], 3))


@pytest.mark.parametrize(
    ("width", "broadcast"), [(10, True), (BROADCAST_BYTES // 8, False)]
)
def test_broadcast_depends_on_uncompressed_size_not_row_count(
    spark, hot, settings, width, broadcast
):
    settings(LARGE_SCALE_CONF)
    lookup_df = spark.range(8).select(
        F.col("id").alias("k"), F.repeat(F.lit("y"), width).alias("y")
    )
    joined_df = hot.join(checkpoint_with_metrics(lookup_df).for_join(), "k")
    assert ("Broadcast" in get_query_plan(joined_df)) == broadcast


@pytest.mark.parametrize(
    "job",
    [
        sales.customer_activity_split,
        sales.order_surrogate_keys,
        payments.payments_describe,
        members.metric_rolling_window,
        lineage.lineage_rejoins,
        quality.history_range_check,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_percentile_aggregates(
    spark, small_tables, job
):
    plan = get_query_plan(job(spark, small_tables))
    for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "percentile("):
        assert operator not in plan


def test_line_item_shuffles_exclude_order_columns(
    spark, small_tables, output, settings, monkeypatch
):
    for name in EXPORT_SCHEMAS:
        write_csv(read_table(spark, small_tables, name), f"{output}/{name}.csv")
    # At this threshold, only suppliers, nations and regions are small enough to broadcast.
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    monkeypatch.setattr(Workspace, "store", lambda workspace, name, df: df)
    plan = get_query_plan(sales.order_wide_table(spark, output))
    shuffles = re.findall(r"\) Exchange\nInput (.*)", plan)
    line_item_shuffles = [columns for columns in shuffles if "l_quantity" in columns]
    assert len(line_item_shuffles) == 2
    assert not any(
        "o_totalprice" in columns or "c_name" in columns
        for columns in line_item_shuffles
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_query_plan(members.portable_text_columns(spark, small_tables))
    assert "PushedFilters: [IsNotNull(after_row)]" in plan
    assert "before_row" not in plan and "create_ts" not in plan


def test_json_is_parsed_once_when_filtering_on_multiple_fields(hot):
    decoded_df = decode_objects(hot, "x", "a int, b string").select("document.*")
    assert (
        get_query_plan(decoded_df.filter("a > 1 AND b <> ''")).count("from_json") == 1
    )


def test_checkpoints_are_written_to_shared_directory(spark, hot):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in checkpoint(hot).inputFiles())


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
