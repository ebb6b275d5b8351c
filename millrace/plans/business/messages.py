"""Decode profile and transaction messages from streaming or batch DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import from_epoch_micros, parse_iso_time
from millrace.operators.documents import decode_objects
from millrace.streaming.running import Pace
from millrace.streaming.topics import Source, stream_source

PROFILE_ORDER = ["msg_offset", "partition_no"]
PROFILE_FIELDS = ["title", "genre", "founded_year", "contact", "revenue"]
TRANSACTION_FIELDS = [
    "partition_no",
    "msg_offset",
    "business_id",
    "event_time",
    "email_address",
    "card_number",
    "amount",
]

_PROFILE_SCHEMA = "title string, genre string, year int, contact string, revenue double"
_TRANSACTION_SCHEMA = (
    "timestamp string, email_address string, card_number int, amount decimal(12,2)"
)


def read_message_stream(
    spark: SparkSession, source: Source, stream_options: Pace
) -> DataFrame:
    """Stream the messages of both topics from the ``business_messages`` table or a broker."""

    def decode(messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("partition").alias("partition_no"),
            from_epoch_micros(F.unix_micros("timestamp")).alias("sent_at"),
            F.col("key").cast("string").try_cast("bigint").alias("business_id"),
            F.col("value").cast("string").alias("payload"),
        )

    return stream_source(spark, source, "business_messages", decode, stream_options)


def profile_changes(messages_df: DataFrame) -> DataFrame:
    """Parse the profile changelog, treating null payloads as tombstones.

    Messages with a malformed payload or no key are dropped.
    """
    keyed_df = messages_df.filter(
        (F.col("topic") == "business_profiles") & F.isnotnull("business_id")
    )
    return (
        decode_objects(keyed_df, "payload", _PROFILE_SCHEMA)
        .withColumn("deleted", F.isnull("payload"))
        .filter(F.col("deleted") | F.isnotnull("document"))
        .select("business_id", *PROFILE_ORDER, "sent_at", "document.*", "deleted")
        .withColumnRenamed("year", "founded_year")
    )


def decode_transactions(messages_df: DataFrame) -> DataFrame:
    """Parse transaction messages into typed columns; invalid ones have a null ``event_time``."""
    topic_df = messages_df.filter(F.col("topic") == "business_transactions")
    decoded_df = decode_objects(topic_df, "payload", _TRANSACTION_SCHEMA).select(
        *topic_df.columns, "document.*"
    )
    return decoded_df.withColumn("event_time", parse_iso_time("timestamp")).drop(
        "timestamp"
    )


def valid_transactions(messages_df: DataFrame) -> DataFrame:
    """Return the valid transactions with their ``sent_at`` time.

    A transaction is valid if its payload is a single JSON object with a parseable timestamp.
    """
    valid_df = decode_transactions(messages_df).filter(F.isnotnull("event_time"))
    return valid_df.select(*TRANSACTION_FIELDS, "sent_at")
