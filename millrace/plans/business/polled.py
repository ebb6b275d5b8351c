"""Poll profiles from a database table into a topic and use them to enrich transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.plans.business.messages import (
    PROFILE_FIELDS,
    read_message_stream,
    valid_transactions,
)
from millrace.plans.business.transactions import with_current_profile
from millrace.sources.cursor import Cursor
from millrace.sources.databases import Database
from millrace.streaming.changelog import ChangelogTable
from millrace.streaming.polling import poll_into_topic, read_source_table
from millrace.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.sinks import append_batch
from millrace.streaming.topics import FolderTopic, Source, Topic, parse_message_value
from millrace.workspace import Workspace


def polled_profiles_run(
    spark: SparkSession,
    source: str | Database,
    table: str,
    id_column: str,
    transactions: Source,
    output_dir: str,
    profile_topic: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish new profiles to a topic, merge that topic into a table, and enrich new transactions.

    The three steps run in order, each resuming from its own checkpoint, so an interrupted run can be
    retried. ``profile_topic`` defaults to the directory ``topics/jdbc_<table>`` in ``output_dir``.
    Other producers may publish profile updates or tombstones (null values) to it. A transaction is
    permanently dropped if its business has no profile at processing time.

    Return all transactions enriched so far. ``round_no`` identifies the run that added each one.
    """
    workspace = Workspace(spark, output_dir)
    run_counter = Cursor(spark, workspace.position("calls"))
    run_number = int(run_counter.load() or 0) + 1

    topic = profile_topic or FolderTopic(workspace.path("topics", f"jdbc_{table}"))
    source_table = read_source_table(spark, source, table, id_column)
    poll_into_topic(
        source_table, topic, id_column, Cursor(spark, workspace.position("polls"))
    )

    changes_df = _profile_changes(topic.subscribe(spark, pace), source_table.schema)
    storage = workspace.table("profiles")
    profile_table = ChangelogTable(
        storage, changes_df.schema, ["business_id"], ["offset"]
    )
    transactions_df = valid_transactions(read_message_stream(spark, transactions, pace))
    output_table = workspace.table("enriched_transactions")

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return with_current_profile(batch_df, profile_table).select(
            F.lit(run_number).alias("round_no"), "*"
        )

    streams = {
        "profiles": foreach_batch_writer(changes_df, profile_table.merge),
        "enriched_transactions": foreach_batch_writer(
            transactions_df,
            lambda batch_df, label: append_batch(
                output_table, enrich_batch(batch_df), label
            ),
        ),
    }
    run_streams(workspace, streams, pace)
    run_counter.save(str(run_number))
    return output_table.read_or_empty(enrich_batch(transactions_df).schema)


def _profile_changes(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse topic messages into profile changes.

    Messages with the same key share a partition, so the offset alone determines their order.
    """
    changes_df = messages_df.withColumn("row", parse_message_value(schema)).select(
        F.col("key").cast("string").try_cast("bigint").alias("business_id"),
        "offset",
        *(F.col("row")[field].alias(field) for field in PROFILE_FIELDS),
        F.isnull("value").alias("deleted"),
    )
    return changes_df.filter(F.isnotnull("business_id"))
