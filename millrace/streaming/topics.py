"""Streaming sources: incoming files and topics of keyed messages."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from millrace.execution import CheckpointScope
from millrace.operators.ordering import add_group_sequence
from millrace.operators.shaping import conform_to_schema
from millrace.sources.folders import Folder
from millrace.sources.json_files import TIMESTAMP_FORMAT_OPTIONS
from millrace.sources.parquet import read_table, table_path
from millrace.streaming.running import AVAILABLE_NOW, Pace, get_stream_id

_PRODUCER_RECORD_SCHEMA = """
    key binary, value binary, topic string, timestamp timestamp,
    headers array<struct<key: string, value: binary>>"""
_MESSAGE_SCHEMA = f"{_PRODUCER_RECORD_SCHEMA}, partition int, offset bigint"
_SEND_METADATA_FILE = "_send.json"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, options: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the existing and future files of an input table, whether or not it is partitioned."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # Spark only streams from a directory or a glob, so match a single file with a glob.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{parent_dir}/{{{filename}}}"
    return parquet_stream_reader(
        spark, read_table(spark, data_dir, name).schema, options
    ).load(path)


def parquet_stream_reader(
    spark: SparkSession, schema: StructType | str, options: Pace
) -> DataStreamReader:
    """Return a streaming Parquet reader with the micro-batch size limit from ``options``."""
    return (
        spark.readStream.format("parquet").schema(schema).options(**options.file_limit)
    )


class _TopicState(NamedTuple):
    """A folder topic's send count, end offsets and last sequence number per producer."""

    sends: int
    offsets: list[int]
    producers: dict[str, int]


@dataclass(frozen=True)
class FolderTopic:
    """A partitioned topic backed by Parquet files, for use without a broker.

    Messages are hash-partitioned by key, and those with a null key are assigned round-robin. Each
    partition's offsets are contiguous from 0. Partitions are logical and only used for offsets: any
    number of tasks can read and write one, so a hot key does not cause skew.

    Each send is committed atomically as a subdirectory, which requires a file system with atomic
    directory renames. If two sends run concurrently, one fails and can be retried.
    """

    path: str
    partitions: int = 8

    def __post_init__(self):
        if self.partitions < 1:
            raise ValueError(
                f"a topic has at least one partition, not {self.partitions}"
            )

    @property
    def name(self) -> str:
        """The topic name, taken from its directory."""
        return self.path.rstrip("/").rpartition("/")[2]

    def send(self, messages: DataFrame, producer_id: str, sequence_no: int) -> None:
        """Atomically publish a DataFrame of ``key`` and ``value``, preserving row order.

        ``topic``, ``timestamp`` and ``headers`` are passed through if present. Each producer must
        use increasing sequence numbers. A send at or below the producer's last sequence number is
        ignored as a duplicate, so it is safe to retry after a failure at any point.
        """
        folder = Folder(messages.sparkSession, self.path)
        state = self._progress(folder)
        if (
            producer_id in state.producers
            and sequence_no <= state.producers[producer_id]
        ):
            return
        if len(state.offsets) != self.partitions:
            raise ValueError(
                f"{self.name} has {len(state.offsets)} partitions for good"
            )
        with CheckpointScope(messages.sparkSession) as scope:
            sequenced_df, end_offsets = add_group_sequence(
                self._addressed(messages), "partition", "offset", state.offsets, scope
            )
            if end_offsets == state.offsets:
                return
            new_state = _TopicState(
                state.sends + 1,
                end_offsets,
                state.producers | {producer_id: sequence_no},
            )
            with folder.drafted(f"{new_state.sends:010d}") as staging_dir:
                sequenced_df.write.parquet(f"{folder.uri}/{staging_dir}", mode="append")
                folder.write_text(
                    f"{staging_dir}/{_SEND_METADATA_FILE}",
                    json.dumps(new_state._asdict()),
                )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of ``key`` and ``value``, one send per batch."""
        return messages.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.send(
                batch_df, get_stream_id(batch_df), batch_id
            )
        )

    def subscribe(
        self, spark: SparkSession, options: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream every message once, starting from the earliest, with Kafka-style columns.

        Sends arrive in order, but one can be split across micro-batches, so sort by ``offset``
        where order matters. Parquet files added to the directory by other tools are read as is.
        """
        Folder(spark, self.path).create()
        return parquet_stream_reader(spark, _MESSAGE_SCHEMA, options).load(
            self.path, recursiveFileLookup=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        Folder(spark, self.path).create()
        return spark.read.schema(_MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def end_offsets(self, spark: SparkSession) -> list[int]:
        """Return the next offset to be assigned in each partition."""
        return self._progress(Folder(spark, self.path)).offsets

    def _progress(self, folder: Folder) -> _TopicState:
        if send_dirs := [name for name in folder.names() if name.isdigit()]:
            return _TopicState(
                **json.loads(folder.read_text(f"{send_dirs[-1]}/{_SEND_METADATA_FILE}"))
            )
        return _TopicState(0, [0] * self.partitions, {})

    def _addressed(self, messages: DataFrame) -> DataFrame:
        round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
        partition_key = F.when(F.isnull("key"), round_robin_index).otherwise(
            F.xxhash64("key")
        )
        return conform_to_schema(
            messages, StructType.fromDDL(_PRODUCER_RECORD_SCHEMA)
        ).withColumns(
            {
                "topic": F.coalesce("topic", F.lit(self.name)),
                "timestamp": F.coalesce("timestamp", F.current_timestamp()),
                "partition": F.pmod(partition_key, F.lit(self.partitions)).cast("int"),
            }
        )


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires Spark's Kafka connector; retries may publish duplicates."""

    servers: str
    name: str
    starting: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, messages: DataFrame, producer_id: str, sequence_no: int) -> None:
        """Publish ``key`` and ``value`` rows. The connector cannot detect duplicate sends."""
        messages.write.format("kafka").options(
            **self._connection, topic=self.name
        ).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of ``key`` and ``value`` to the topic."""
        return messages.writeStream.format("kafka").options(
            **self._connection, topic=self.name
        )

    def subscribe(
        self, spark: SparkSession, options: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream the topic. The connector option ``maxOffsetsPerTrigger`` sets the batch size."""
        reader = spark.readStream.format("kafka").options(
            **self._connection, includeHeaders=True
        )
        return reader.options(subscribe=self.name, startingOffsets=self.starting).load()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages that the broker still retains as a batch DataFrame."""
        reader = spark.read.format("kafka").options(
            **self._connection, includeHeaders=True
        )
        return reader.load(subscribe=self.name)

    @property
    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


class Subscription(Protocol):
    """A streaming source of messages, such as a topic or a consumer group."""

    def subscribe(
        self, spark: SparkSession, options: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream the messages with Kafka-style columns."""


Topic = BrokerTopic | FolderTopic
# A streaming job's input: a data directory, or a mapping from table name to topic.
Source = str | Mapping[str, Subscription]


def stream_source(
    spark: SparkSession,
    source: Source,
    name: str,
    decode: Callable[[DataFrame], DataFrame],
    options: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the input table ``name``. For a topic, ``decode`` converts messages to table rows."""
    if isinstance(source, str):
        return stream_table(spark, source, name, options)
    return decode(source[name].subscribe(spark, options))


def to_messages(df: DataFrame, key: str, **headers: object) -> DataFrame:
    """Serialize each full row to a UTF-8 JSON message, keyed by the ``key`` column as a string."""
    messages = df.select(
        F.col(key).cast("string").cast("binary").alias("key"),
        F.to_json(F.struct("*"), TIMESTAMP_FORMAT_OPTIONS)
        .cast("binary")
        .alias("value"),
    )
    entries = [
        F.struct(F.lit(name).alias("key"), F.lit(str(value).encode()).alias("value"))
        for name, value in headers.items()
    ]
    return messages.withColumn("headers", F.array(*entries)) if entries else messages


def from_messages(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialize ``to_messages`` output, keeping the key as ``message_key``. Fail if malformed."""
    key = F.col("key").cast("string").alias("message_key")
    return messages.select(key, parse_message_value(schema).alias("row")).select(
        "message_key", "row.*"
    )


def parse_message_value(schema: StructType | str) -> Column:
    """Parse a message's JSON value into a struct. Nulls stay null; malformed JSON is an error."""
    return F.from_json(F.col("value").cast("string"), schema, {"mode": "FAILFAST"})


def header(name: str) -> Column:
    """Return the string value of a message's last header with this name, or null if absent."""
    entries = F.filter("headers", lambda entry: entry["key"] == name)
    return F.try_element_at(entries, F.lit(-1))["value"].cast("string")
