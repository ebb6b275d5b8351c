"""Jobs that consume the member table's CDC log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.functions.strings import parse_digits, quote_literal
from millrace.sources.parquet import read_table
from millrace.streaming import capture
from millrace.streaming.changelog import ChangelogTable
from millrace.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.sinks import FileSink
from millrace.streaming.topics import Source, Topic, stream_source
from millrace.workspace import Workspace

MEMBER_SCHEMA = """
    first_name string, last_name string, email string, gender string, club_status string,
    comments string, create_ts timestamp_ntz, update_ts timestamp_ntz"""


def build_member_replica(
    workspace: Workspace, source: Source, pace: Pace
) -> tuple[ChangelogTable, DataStreamWriter]:
    """Return the member replica table and the unstarted stream writer that updates it."""
    return _build_replica(workspace, _read_cdc_envelopes(workspace.spark, source, pace))


def member_table_replica(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Replicate the member table, ordering changes by log position rather than arrival time."""
    workspace = Workspace(spark, output_dir)
    members, writer = build_member_replica(workspace, source, pace)
    run_streams(workspace, {"members": writer}, pace)
    return members.current()


def member_changes_unwrap(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    source_name: str = "shop change feed",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write each change's after image with source metadata, partitioned by topic.

    Raw envelopes, including deletes, are written under the same topic name with a ``-raw`` suffix.
    """
    workspace = Workspace(spark, output_dir)
    envelopes = _read_cdc_envelopes(spark, source, pace)
    raw_topic = capture.rewrite_topic_name("(.*)", "$1-raw")
    unwrapped = capture.unwrap_envelopes(
        envelopes, ["topic", "changed_at", "log_pos", "member_id", "op"]
    )
    records = (
        capture.add_source_metadata(unwrapped, source_name, "changed_at")
        .withColumn("raw_topic", raw_topic)
        .drop("changed_at")
    )
    flat_sink = FileSink(workspace.path("flat_changes"), partition_by=["topic"])
    raw_sink = FileSink(workspace.path("raw_changes"), partition_by=["raw_topic"])
    streams = {
        "flat_changes": flat_sink.writer(records),
        "raw_changes": raw_sink.writer(envelopes.withColumn("raw_topic", raw_topic)),
    }
    run_streams(workspace, streams, pace)
    return flat_sink.read(spark, records.schema).drop("topic")


def change_topic_ingest(
    spark: SparkSession,
    topic: Topic,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest a topic of JSON CDC envelopes into raw files, a typed log and the member replica.

    The log is partitioned by ``outcome``: changes with before and after images, tombstones, and
    quarantined messages, which retain their partition, offset and value. The replica reads from
    the log, so each message is decoded only once. Returns one row per message.
    """
    workspace = Workspace(spark, output_dir)
    messages = topic.subscribe(spark, pace)
    quarantined_value = F.when(F.col("outcome") == "quarantined", F.col("value"))
    decoded = _decoded(messages).withColumn("value", quarantined_value)
    log_sink = FileSink(workspace.path("change_log"), partition_by=["outcome"])
    changes = log_sink.stream(spark, decoded.schema, pace).filter(
        F.col("outcome") == "change"
    )
    streams = {
        "raw_messages": FileSink(workspace.path("raw_messages")).writer(messages),
        "change_log": log_sink.writer(decoded),
        "logged_members": _build_replica(workspace, changes)[1],
    }
    run_streams(workspace, streams, pace)
    return log_sink.read(spark, decoded.schema).select(
        "member_id",
        "outcome",
        "log_pos",
        "op",
        "changed_at",
        *(
            F.col("before_row")[name].alias(f"old_{name}")
            for name in ("email", "club_status")
        ),
        *(
            f"after_row.{name}"
            for name in ("last_name", "email", "club_status", "comments")
        ),
        "after_row.update_ts",
    )


def portable_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive name, comment and email columns from each after image, using warehouse SQL semantics.

    A derived column is null if any of its inputs is null.
    """
    changes = read_table(spark, data_dir, "member_changes").filter(
        F.isnotnull("after_row")
    )
    fields = ["first_name", "last_name", "email", "comments", "club_status"]
    after_images = changes.select(
        "log_pos", *(f"after_row.{field}" for field in fields)
    ).distinct()
    mailbox = F.split_part("email", F.lit("@"), F.lit(1))
    return after_images.select(
        "log_pos",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.length("comments").alias("comment_length"),
        F.replace("comments", F.lit(" "), F.lit("-")).alias("comment_slug"),
        F.position(F.lit("@"), "email").alias("at_position"),
        mailbox.alias("mailbox"),
        F.split_part("email", F.lit("@"), F.lit(-1)).alias("mail_domain"),
        parse_digits(F.right(mailbox, F.lit(3)), "int").alias("mailbox_number"),
        quote_literal("last_name").alias("name_literal"),
        (F.col("club_status") == "platinum").cast("string").alias("is_platinum"),
    )


def _build_replica(
    workspace: Workspace, envelopes: DataFrame
) -> tuple[ChangelogTable, DataStreamWriter]:
    changes = capture.as_changelog(envelopes, ["member_id", "log_pos"])
    members = ChangelogTable(
        workspace.table("members"), changes.schema, ["member_id"], ["log_pos"]
    )
    return members, foreach_batch_writer(changes, members.merge)


def _decoded(messages: DataFrame) -> DataFrame:
    return capture.decode_envelopes(messages, "member_id", MEMBER_SCHEMA)


def _read_cdc_envelopes(spark: SparkSession, source: Source, pace: Pace) -> DataFrame:
    def decode_changes(messages: DataFrame) -> DataFrame:
        columns = [
            "log_pos",
            "member_id",
            "op",
            "changed_at",
            "topic",
            "before_row",
            "after_row",
        ]
        return _decoded(messages).filter(F.col("outcome") == "change").select(columns)

    return stream_source(spark, source, "member_changes", decode_changes, pace)
