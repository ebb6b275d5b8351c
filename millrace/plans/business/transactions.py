"""Parse the transaction stream, maintain the profile table, and join the two."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.execution import cached
from millrace.operators.documents import decode_failure_reason
from millrace.operators.joins import as_of_join
from millrace.plans.business.messages import (
    PROFILE_FIELDS,
    PROFILE_ORDER,
    TRANSACTION_FIELDS,
    decode_transactions,
    read_message_stream,
    profile_changes,
    valid_transactions,
)
from millrace.streaming.changelog import ChangelogTable
from millrace.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.sinks import FileSink, append_batch
from millrace.streaming.topics import Source
from millrace.workspace import Workspace


def business_transactions_parse(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Decode the transaction topic into typed rows with their event time.

    Invalid messages are written with their partition, offset and payload to the
    ``outcome=quarantined`` directory of the same sink, so each message is decoded and committed once.
    """
    workspace = Workspace(spark, output_dir)
    is_invalid = F.isnull("event_time")
    classified_df = decode_transactions(
        read_message_stream(spark, source, pace)
    ).select(
        *TRANSACTION_FIELDS,
        F.when(is_invalid, F.col("payload")).alias("payload"),
        F.when(is_invalid, decode_failure_reason("payload")).alias("reason"),
        F.when(is_invalid, "quarantined").otherwise("valid").alias("outcome"),
    )
    sink = FileSink(workspace.path("transactions"), partition_by=["outcome"])
    run_streams(workspace, {"transactions": sink.writer(classified_df)}, pace)
    stored_df = sink.read(spark, classified_df.schema)
    return stored_df.filter(F.col("outcome") == "valid").select(TRANSACTION_FIELDS)


def business_profiles_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest profile for each business, by offset rather than arrival order."""
    workspace = Workspace(spark, output_dir)
    messages_df = read_message_stream(spark, source, pace)
    profile_table = _profile_table(workspace, "profiles", messages_df)
    run_streams(
        workspace, {"profiles": _profile_stream(messages_df, profile_table)}, pace
    )
    return profile_table.current().select("business_id", "msg_offset", *PROFILE_FIELDS)


def business_transactions_enriched(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the profile table, then append each transaction enriched with its business profile.

    Each micro-batch reads the current state of the profile table. Transactions for unknown or
    deleted businesses are dropped.
    """
    workspace = Workspace(spark, output_dir)
    messages_df = read_message_stream(spark, source, pace)
    profile_table = _profile_table(workspace, "profiles", messages_df)
    output_table = workspace.table("enriched_transactions")

    def enrich_and_append(batch_df: DataFrame, label: str) -> None:
        append_batch(output_table, with_current_profile(batch_df, profile_table), label)

    streams = {
        "profiles": _profile_stream(messages_df, profile_table),
        "enriched_transactions": foreach_batch_writer(
            valid_transactions(messages_df), enrich_and_append
        ),
    }
    run_streams(workspace, streams, pace)
    return output_table.read()


def business_transactions_live_join(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich transactions using an as-of join against continuously changing profiles.

    Both topics are consumed as one stream. A transaction joins to the stored profile, unless a newer
    version precedes it in the same micro-batch. It never joins to a version from later in the batch,
    regardless of backlog size. ``profile_offset`` identifies the matched version. Transactions for
    businesses that are unknown or deleted at that point are dropped.
    """
    workspace = Workspace(spark, output_dir)
    messages_df = read_message_stream(spark, source, pace)
    profile_table = _profile_table(workspace, "live_profiles", messages_df)
    output_table = workspace.table("live_transactions")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(valid_transactions(batch_df)) as transactions_df, cached(
            profile_changes(batch_df)
        ) as changes_df:
            # Append before merging so that a replayed batch still sees the pre-batch profiles.
            append_batch(
                output_table,
                _with_profile_as_of(
                    transactions_df, changes_df, profile_table.latest()
                ),
                label,
            )
            profile_table.merge(changes_df, label)

    run_streams(
        workspace,
        {"live_transactions": foreach_batch_writer(messages_df, process_batch)},
        pace,
    )
    return output_table.read()


def with_current_profile(
    transactions_df: DataFrame, profile_table: ChangelogTable
) -> DataFrame:
    """Join transactions to their current business profile, dropping unmatched transactions."""
    profiles_df = profile_table.current().select("business_id", *PROFILE_FIELDS)
    return transactions_df.join(profiles_df, "business_id").select(
        *TRANSACTION_FIELDS, *PROFILE_FIELDS
    )


def _with_profile_as_of(
    transactions_df: DataFrame, changes_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    version = F.struct(*PROFILE_ORDER, "deleted", *PROFILE_FIELDS)
    versions_df = changes_df.withColumn("arrived", version)
    profile = F.col("profile")
    return (
        as_of_join(transactions_df, versions_df, "business_id", "sent_at", "arrived")
        .join(
            stored_df.select("business_id", version.alias("stored")),
            "business_id",
            "left",
        )
        .withColumn("profile", F.greatest("arrived", "stored"))
        .filter(~profile["deleted"])
        .select(
            *TRANSACTION_FIELDS,
            profile["msg_offset"].alias("profile_offset"),
            *(profile[field].alias(field) for field in PROFILE_FIELDS),
        )
    )


def _profile_table(
    workspace: Workspace, name: str, messages_df: DataFrame
) -> ChangelogTable:
    schema = profile_changes(messages_df).schema
    return ChangelogTable(workspace.table(name), schema, ["business_id"], PROFILE_ORDER)


def _profile_stream(
    messages_df: DataFrame, profile_table: ChangelogTable
) -> DataStreamWriter:
    return foreach_batch_writer(profile_changes(messages_df), profile_table.merge)
