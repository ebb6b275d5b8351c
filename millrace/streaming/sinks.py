"""Streaming sinks: file directories and per-topic tables with schema evolution."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from millrace.execution import cached, run_concurrently
from millrace.functions.columns import let
from millrace.operators.documents import decode_members, decode_failure_reason
from millrace.operators.shaping import conform_to_schema
from millrace.sources.delimited import WRITE_OPTIONS, read_csv
from millrace.sources.folders import Folder
from millrace.sources.json_files import TIMESTAMP_FORMAT_OPTIONS, read_json
from millrace.sources.parquet import read_parquet
from millrace.sources.versioned import VersionedTable
from millrace.streaming.running import AVAILABLE_NOW, Pace
from millrace.streaming.topics import parquet_stream_reader

_WRITE_OPTIONS = {"parquet": {}, "json": TIMESTAMP_FORMAT_OPTIONS, "csv": WRITE_OPTIONS}
_READERS = {"parquet": read_parquet, "json": read_json, "csv": read_csv}
# Spark reads an empty partition value back as null. URL encoding never produces a lone "%".
_EMPTY_STRING_MARKER = "%"
_COMPACTED_PREFIX = "merged-"
_COMPACTED_PART_COLUMN = "_merged_part"

ORIGIN_COLUMN = "_origin"


@dataclass(frozen=True)
class FileSink:
    """An exactly-once sink that writes a stream to a directory of Parquet, JSON or CSV files.

    String partition values are URL-encoded because file systems reject some characters.
    """

    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    records_per_file: int | None = None

    def __post_init__(self):
        if self.format not in _READERS:
            raise ValueError(f"{self.format!r} is not one of {', '.join(_READERS)}")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that writes the stream to this sink."""
        limit = (
            {"maxRecordsPerFile": self.records_per_file}
            if self.records_per_file
            else {}
        )
        encoded = {
            name: F.url_encode(name) for name in self._text_partitions(stream_df.schema)
        }
        stream_df = stream_df.withColumns(encoded).replace(
            "", _EMPTY_STRING_MARKER, list(encoded)
        )
        writer = stream_df.writeStream.format(self.format).partitionBy(
            *self.partition_by
        )
        return writer.options(**_WRITE_OPTIONS[self.format], **limit, path=self.path)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the rows of all committed batches."""
        read_schema = schema
        if self.format == "csv":
            # For streaming output, Spark expects any declared partition columns in the CSV header.
            read_schema = StructType(
                [f for f in schema if f.name not in self.partition_by]
            )
        return self._as_written(
            _READERS[self.format](spark, self.path, schema=read_schema), schema
        )

    def stream(
        self, spark: SparkSession, schema: StructType, options: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Read a Parquet sink as a stream, so that a downstream step can consume it."""
        Folder(spark, self.path).create()
        ordered_fields = sorted(
            schema, key=lambda field: field.name in self.partition_by
        )
        df = parquet_stream_reader(spark, StructType(ordered_fields), options).load(
            self.path
        )
        return self._as_written(df, schema)

    def _as_written(self, df: DataFrame, schema: StructType) -> DataFrame:
        decoded = {name: F.url_decode(name) for name in self._text_partitions(schema)}
        return (
            conform_to_schema(df, schema)
            .replace(_EMPTY_STRING_MARKER, "", list(decoded))
            .withColumns(decoded)
        )

    def _text_partitions(self, schema: StructType) -> list[str]:
        return [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]


def append_batch(
    table: VersionedTable, df: DataFrame, label: str, merge_every: int = 64
) -> None:
    """Idempotently append a micro-batch as the partition ``label``.

    Every ``merge_every`` batches, the earlier ones are compacted into one partition of well-sized
    files, so that a long-running stream does not accumulate a directory per batch.
    """
    if table.holds(label):
        return
    batch_parts = [
        part for part in table.parts if not part.startswith(_COMPACTED_PREFIX)
    ]
    if len(batch_parts) >= merge_every:
        compacted_df = (
            table.read(batch_parts)
            .hint("rebalance")
            .withColumn(_COMPACTED_PART_COLUMN, F.lit(_COMPACTED_PREFIX + label))
        )
        table.replace_parts(
            compacted_df, _COMPACTED_PART_COLUMN, batch_parts, table.label
        )
    table.append(df, label)


class TopicTables:
    """One table per topic, created on its first message and evolved as new JSON fields appear.

    Field names are lowercased. Values are stored as strings, so none are lost to a type mismatch.
    The message's other columns are kept in the ``_origin`` struct, and a JSON field with that name
    is escaped with an extra underscore. Messages that are not a single JSON object go to the
    dead-letter table ``set_aside``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self.set_aside = VersionedTable(spark, f"{base_dir}/set_aside")

    def table(self, topic: str) -> VersionedTable:
        """Return the table for a topic."""
        return VersionedTable(
            self._spark, f"{self._folder}/topics/{quote(topic, safe='')}.table"
        )

    def topics(self) -> list[str]:
        """List the topics that have a table."""
        table_dirs = Folder(self._spark, self._folder).names("topics")
        names = [unquote(table_dir.removesuffix(".table")) for table_dir in table_dirs]
        return [topic for topic in names if self.table(topic).exists()]

    def append(self, messages: DataFrame, label: str) -> None:
        """Append a batch of ``topic`` and ``payload`` rows. Idempotent per table and label."""
        decoded_df = decode_members(messages, "payload").select(
            F.struct(*messages.drop("payload").columns).alias(ORIGIN_COLUMN),
            _normalize_json_fields(F.col("members")).alias("members"),
            F.when(F.isnull("members"), F.col("payload")).alias("payload"),
        )
        with cached(decoded_df):
            valid_df = decoded_df.filter(F.isnotnull("members"))
            fields_by_topic = self._members_by_topic(valid_df)
            run_concurrently(
                self._spark,
                lambda topic: self._append_topic(
                    valid_df, topic, fields_by_topic[topic], label
                ),
                fields_by_topic,
            )
            reason = decode_failure_reason("payload").alias("reason")
            invalid_df = decoded_df.filter(F.isnull("members")).select(
                f"{ORIGIN_COLUMN}.*", "payload", reason
            )
            if not invalid_df.isEmpty():
                append_batch(self.set_aside, invalid_df, label)

    def _members_by_topic(self, valid_df: DataFrame) -> dict[str, list[str]]:
        """Map each topic to the fields that are non-null in at least one of its messages."""
        fields_df = valid_df.select(
            f"{ORIGIN_COLUMN}.topic", F.explode_outer("members")
        )
        return dict(
            fields_df.groupBy("topic").agg(F.sort_array(F.collect_set("key"))).collect()
        )

    def _append_topic(
        self, valid_df: DataFrame, topic: str, fields: list[str], label: str
    ) -> None:
        table = self.table(topic)
        existing = table.read([]).drop(ORIGIN_COLUMN).columns if table.exists() else []
        columns = [
            F.col("members")[name].alias(name)
            for name in dict.fromkeys(existing + fields)
        ]
        topic_df = valid_df.filter(F.col(ORIGIN_COLUMN).topic == topic).select(
            ORIGIN_COLUMN, *columns
        )
        append_batch(table, topic_df, label)


def _normalize_json_fields(fields: Column) -> Column:
    """Return a map of the non-null JSON fields, keyed by normalized column name.

    If names collide, keep the field whose original name sorts first.
    """

    def normalize_entry(field: Column) -> Column:
        name = F.regexp_replace(F.lower(field["key"]), rf"\A_*{ORIGIN_COLUMN}\z", "_$0")
        return F.struct(name.alias("name"), field.alias("member"))

    def deduplicate(entries: Column) -> Column:
        unique = F.filter(
            entries,
            lambda entry, i: ~entry["name"].eqNullSafe(F.get(entries, i - 1)["name"]),
        )
        return F.transform(
            unique, lambda entry: F.struct(entry["name"], entry["member"]["value"])
        )

    non_null = F.filter(F.map_entries(fields), lambda field: field["value"].isNotNull())
    return F.map_from_entries(
        let(F.sort_array(F.transform(non_null, normalize_entry)), deduplicate)
    )
