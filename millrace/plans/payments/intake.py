"""Payment ingestion: timestamped files, weekly CSV batches, a message stream and Avro."""

import logging
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.dates import date_add, timestamp_literal
from millrace.plans.payments.fields import (
    CALENDAR_COLUMNS,
    COLUMN_TYPES,
    SCHEMA,
    with_calendar,
)
from millrace.sources.avro import RecordSchema
from millrace.sources.delimited import read_csv, write_csv
from millrace.sources.folders import Folder
from millrace.sources.parquet import read_table, write_parquet
from millrace.streaming.running import AVAILABLE_NOW, Pace, run_streams
from millrace.streaming.sinks import FileSink
from millrace.streaming.topics import (
    BrokerTopic,
    FolderTopic,
    from_messages,
    stream_table,
    to_messages,
)
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)

LANDING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in COLUMN_TYPES if name != "step"]
)
_MAX_JITTER_SECONDS = 360


def payment_timestamps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = date(2022, 10, 1),
    monotonic: bool = False,
) -> DataFrame:
    """Derive a timestamp from each payment's hour counter and export the rows as CSV.

    ``base_time`` is ``start_date`` plus ``day_trans`` days and ``hours`` hours, or plus ``step``
    hours if ``monotonic`` is set. ``stamped_at`` adds up to six minutes of jitter, derived from a
    row hash so that the result is deterministic.
    """
    payments = read_table(spark, data_dir, "payments")
    offset_hours = (
        F.col("step") if monotonic else F.col("day_trans") * 24 + F.col("hours")
    )
    jitter = F.pmod(F.xxhash64(*payments.columns), F.lit(_MAX_JITTER_SECONDS + 1))
    timestamped = (
        with_calendar(payments)
        .withColumn(
            "base_time", date_add(timestamp_literal(start_date), offset_hours, "hour")
        )
        .withColumn("stamped_at", date_add("base_time", jitter, "second"))
    )
    write_csv(timestamped, Workspace(spark, output_dir).path("stamped_payments"))
    output_cols = [
        "step",
        "nameorig",
        "namedest",
        "amount",
        *CALENDAR_COLUMNS,
        "base_time",
        "stamped_at",
    ]
    return timestamped.select(output_cols)


def payments_batch_landing(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Append each new CSV batch to the landing table, keeping all values as raw strings.

    Each batch is a subdirectory of ``lake_dir`` and is left in place. The table tracks batches by
    name, so retries and later runs skip those already loaded.
    """
    landing_table = Workspace(spark, output_dir).table("payments_landing")
    for batch_name in Folder(spark, lake_dir).names():
        if batch_name.startswith(("_", ".")) or landing_table.holds(batch_name):
            continue
        batch_dir = f"{lake_dir}/{batch_name}"
        batch = read_csv(
            spark, batch_dir, LANDING_SCHEMA, splittable=splittable, empty_is_null=True
        )
        landing_table.append(batch, batch_name)
        logger.info("landed the delivery %s", batch_name)
    return landing_table.read_or_empty(LANDING_SCHEMA)


def payments_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker: BrokerTopic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish incoming payments as JSON messages keyed by ``step`` and consume them into a table.

    If ``broker`` is omitted, a ``FolderTopic`` in the output directory is used.
    """
    workspace = Workspace(spark, output_dir)
    topic = broker or FolderTopic(workspace.path("payments_topic"))
    messages = to_messages(stream_table(spark, data_dir, "payments", pace), key="step")
    consumed = from_messages(topic.subscribe(spark, pace), SCHEMA)
    sink = FileSink(workspace.path("streamed_payments"))
    streams = {"publish": topic.publisher(messages), "consume": sink.writer(consumed)}
    run_streams(workspace, streams, pace)
    return sink.read(spark, consumed.schema)


def payments_avro_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    avsc: str | None = None,
) -> DataFrame:
    """Write payments as Avro and read them back, quarantining rows that do not match the schema.

    ``avsc`` is the Avro schema as a JSON string. It defaults to the bundled schema, whose 32-bit
    floats lose cent precision for large amounts.
    """
    workspace = Workspace(spark, output_dir)
    avro_schema = RecordSchema(
        avsc or (resources.files(__package__) / "payment.avsc").read_text()
    )
    payments = read_table(spark, data_dir, "payments")
    write_parquet(
        payments.filter(~avro_schema.fits()), workspace.path("rejected_payments")
    )
    avro_schema.write(
        payments.filter(avro_schema.fits()), workspace.path("payment_records")
    )
    return avro_schema.read(spark, workspace.path("payment_records"))
