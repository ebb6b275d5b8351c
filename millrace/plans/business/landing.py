"""Ingest every topic into raw files or into tables with schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import create_small_dataframe
from millrace.functions.columns import named
from millrace.operators.unions import union_all
from millrace.plans.business.messages import read_message_stream
from millrace.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.sinks import ORIGIN_COLUMN, FileSink, TopicTables
from millrace.streaming.topics import Source
from millrace.workspace import Workspace

_COMPLETENESS_SCHEMA = (
    "topic string, column_name string, table_rows bigint, filled_rows bigint"
)


def topic_file_landing(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    file_format: str = "json",
    records_per_file: int = 2048,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write all messages unchanged to JSON or CSV files, partitioned by topic and partition."""
    workspace = Workspace(spark, output_dir)
    partition_cols = ["topic", "partition_no"]
    messages_df = read_message_stream(spark, source, pace)
    messages_df = messages_df.select(
        *partition_cols, *messages_df.drop(*partition_cols).columns
    )
    sink_name = f"landed_{file_format}"
    sink = FileSink(
        workspace.path(sink_name), file_format, partition_cols, records_per_file
    )
    run_streams(workspace, {sink_name: sink.writer(messages_df)}, pace)
    return sink.read(spark, messages_df.schema)


def topic_table_sink(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream each topic into its own table, adding a column for every new field.

    Return the total and non-null row counts for each table and column.
    """
    workspace = Workspace(spark, output_dir)
    tables = TopicTables(spark, workspace.path("topic_tables"))
    messages_df = read_message_stream(spark, source, pace)
    run_streams(
        workspace,
        {"topic_tables": foreach_batch_writer(messages_df, tables.append)},
        pace,
    )
    dfs_by_topic = {
        topic: tables.table(topic).read().drop(ORIGIN_COLUMN)
        for topic in tables.topics()
    }
    report_dfs = [
        _count_non_nulls(topic, df) for topic, df in dfs_by_topic.items() if df.columns
    ]
    return union_all(
        [create_small_dataframe(spark, [], _COMPLETENESS_SCHEMA), *report_dfs]
    )


def _count_non_nulls(topic: str, df: DataFrame) -> DataFrame:
    count_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("table_rows"),
            F.count(named(name)).alias("filled_rows"),
        )
        for name in df.columns
    ]
    counts_df = df.agg(F.array(*count_exprs).alias("counts"))
    return counts_df.select(F.lit(topic).alias("topic"), F.inline("counts"))
