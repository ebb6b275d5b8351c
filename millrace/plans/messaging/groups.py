"""Publish a table as keyed messages and consume them with independent consumer groups."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.execution import run_concurrently, create_small_dataframe
from millrace.functions.columns import is_true
from millrace.functions.dates import timestamp_literal
from millrace.operators.ordering import add_row_number_per_key
from millrace.operators.unions import union_all
from millrace.sources.parquet import read_table
from millrace.streaming.consumers import ConsumerGroup, list_consumer_groups
from millrace.streaming.running import AVAILABLE_NOW, Pace
from millrace.streaming.sinks import append_batch
from millrace.streaming.topics import (
    FolderTopic,
    Topic,
    parse_message_value,
    to_messages,
)
from millrace.workspace import Workspace

RATING_CONSUMER_GROUPS = {"archive": "earliest", "live": "latest"}


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    table: str,
    key: str,
    topic: Topic,
    sequence_no: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish each row of an input table as a JSON message and return the topic's messages.

    Within each key, offsets follow ``order_by``. Use an increasing ``sequence_no`` for each batch
    of a table. A ``FolderTopic`` skips batches it already has, so a failed call is safe to retry.
    """
    df = read_table(spark, data_dir, table)
    topic.send(
        to_messages(df.orderBy(*order_by) if order_by else df, key), table, sequence_no
    )
    return topic.read(spark)


def topic_consume(
    spark: SparkSession,
    topic: FolderTopic,
    group: str,
    schema: str,
    output_dir: str,
    starting_offsets: str = "earliest",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume all available JSON messages and return everything the consumer group has read.

    ``schema`` is a DDL string such as ``"id bigint, name string"``. ``starting_offsets`` sets
    whether a new group starts at the ``earliest`` or after the ``latest`` message; an existing
    group resumes from its saved offsets. ``run_no`` identifies the run that consumed a message,
    and ``key_position`` is its row number among the group's messages with the same key.
    """
    consumer = _TableConsumer(
        Workspace(spark, output_dir),
        ConsumerGroup(topic, group, starting_offsets),
        schema,
    )
    consumer.catch_up(pace)
    return consumer.messages()


def consumer_lag(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Return the number of unread messages per consumer group and partition."""
    end_offsets, rows = topic.end_offsets(spark), []
    for group in list_consumer_groups(spark, topic):
        saved_offsets = dict(enumerate(group.position(spark).offsets))
        rows += [
            (group.name, partition, saved_offsets.get(partition, 0), end)
            for partition, end in enumerate(end_offsets)
        ]
    schema = (
        "consumer_group string, partition_no int, next_offset bigint, end_offset bigint"
    )
    return create_small_dataframe(spark, rows, schema).withColumn(
        "lag", F.expr("end_offset - next_offset")
    )


def topic_consumer_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: FolderTopic | None = None,
    groups: Mapping[str, str] = RATING_CONSUMER_GROUPS,
    period_starts: Sequence[date] = (date(2024, 3, 16), date(2024, 3, 31)),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Backfill ratings into a topic one period at a time and return what each group consumed.

    Ratings are keyed by member and published in ID order. ``groups`` maps consumer group names to
    starting offsets. After each period, all groups catch up as in ``topic_consume``. ``topic``
    defaults to a ``FolderTopic`` with four partitions.
    """
    workspace = Workspace(spark, output_dir)
    ratings = read_table(spark, data_dir, "ratings")
    topic = topic or FolderTopic(workspace.path("topics", "ratings"), partitions=4)
    consumers = [
        _TableConsumer(
            workspace, ConsumerGroup(topic, name, starting_offsets), ratings.schema
        )
        for name, starting_offsets in groups.items()
    ]
    cutoff_conditions = [
        is_true(F.col("rated_at") < timestamp_literal(day))
        for day in sorted(period_starts)
    ]
    for sequence_no, (before_start, before_end) in enumerate(
        pairwise([F.lit(False), *cutoff_conditions, F.lit(True)]), 1
    ):
        period_ratings = ratings.filter(before_end & ~before_start).orderBy("rating_id")
        topic.send(to_messages(period_ratings, "member_id"), "ratings", sequence_no)
        run_concurrently(spark, lambda consumer: consumer.catch_up(pace), consumers)
    return union_all(consumer.messages() for consumer in consumers)


class _TableConsumer:
    """A consumer that appends a consumer group's decoded messages to a table."""

    def __init__(
        self, workspace: Workspace, group: ConsumerGroup, schema: StructType | str
    ):
        self._workspace = workspace
        self._group = group
        self._schema = schema
        self._table = workspace.table(f"groups/{group.topic.name}/{group.name}")

    def catch_up(self, pace: Pace) -> None:
        """Consume all available messages from the topic."""

        def write_batch(batch: DataFrame, label: str, run_no: int) -> None:
            append_batch(self._table, self._decoded(batch, run_no), label)

        self._group.catch_up(self._workspace, write_batch, pace)

    def messages(self) -> DataFrame:
        """Return all consumed messages, numbered in offset order within each partition and key."""
        schema = self._decoded(
            self._group.topic.subscribe(self._workspace.spark), 0
        ).schema
        keys = ["partition_no", "key"]
        consumed = self._table.read_or_empty(schema)
        return add_row_number_per_key(consumed, keys, "msg_offset", "position").select(
            F.lit(self._group.name).alias("consumer_group"),
            "run_no",
            "partition_no",
            "msg_offset",
            F.when(F.isnotnull("key"), F.col("position")).alias("key_position"),
            "row.*",
        )

    def _decoded(self, messages: DataFrame, run_no: int) -> DataFrame:
        return messages.select(
            F.lit(run_no).alias("run_no"),
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            "key",
            parse_message_value(self._schema).alias("row"),
        )
