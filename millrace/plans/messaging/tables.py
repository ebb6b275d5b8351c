"""Tables materialized from a topic."""

from pyspark.sql import DataFrame, SparkSession

from millrace.streaming.replicas import mirror_topic
from millrace.streaming.running import AVAILABLE_NOW, Pace
from millrace.streaming.topics import Subscription
from millrace.workspace import Workspace


def topic_replica(
    spark: SparkSession,
    topic: Subscription,
    table: str,
    schema: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Materialize a topic's latest JSON row per key as a table; a tombstone deletes the key.

    ``schema`` is a DDL string such as ``"id bigint, name string"``. If ``table_poll_publish``
    produces the topic, the result is a replica of the polled table.
    """
    return mirror_topic(
        Workspace(spark, output_dir), table, topic, schema, pace
    ).select("row.*")
