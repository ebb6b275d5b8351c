"""Change feed for the staff table, with replica drift detection and repair."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.incremental import list_batch_dates
from millrace.operators.latest import latest_per_key
from millrace.plans.staff.extracts import (
    EMPLOYEE_KEY,
    get_latest_records,
    read_extracts,
)
from millrace.sources.cursor import Cursor
from millrace.streaming.differences import publish_differences
from millrace.streaming.polling import count_completed_polls, poll_into_topic
from millrace.streaming.replicas import mirror_topic
from millrace.streaming.running import AVAILABLE_NOW, Pace
from millrace.streaming.topics import FolderTopic, Topic, header
from millrace.workspace import Workspace

PUBLISHED_COLUMNS = ["modifieddate", "jobtitle", "department", "rate"]


def employee_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    stream_options: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish each extract's employee changes to a topic, then update and reconcile a replica.

    Each new extract is polled once for rows modified after the high-water mark. Returns the
    replica with the poll that last wrote each row and its ``state`` relative to the latest extract:
    ``current``, ``stale`` (backdated change), ``gone`` (deleted from the source) or ``missing``
    (never fetched by a poll). Timestamp-based polling cannot detect the last three.
    """
    workspace = Workspace(spark, output_dir)
    extracts = read_extracts(spark, data_dir)
    topic = topic or FolderTopic(workspace.path("topics", "employees"))
    cursor = Cursor(spark, workspace.position("employee_polls"))
    extract_dates = list_batch_dates(extracts, "extract_date")
    for extract_date in extract_dates[count_completed_polls(cursor) :]:
        employees = _get_latest_employees(extracts, [extract_date])
        poll_into_topic(employees, topic, EMPLOYEE_KEY, cursor, modified="modifieddate")
    source = _get_latest_employees(extracts, extract_dates[-1:])
    replica = mirror_topic(
        workspace, "employee_replica", topic, source.schema, stream_options
    )
    return _reconcile_replica(replica, source)


def employee_feed_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    max_deletes: int | None = None,
) -> DataFrame:
    """Run the change feed, then publish the changes polling missed to bring the replica in sync.

    Returns the replica, which now matches the latest extract, plus the deleted employees with null
    data columns. ``repair`` is ``insert``, ``update`` or ``delete`` if an employee's latest message
    came from reconciliation, and null if it came from a poll.
    """
    workspace = Workspace(spark, output_dir)
    extracts = read_extracts(spark, data_dir)
    topic = topic or FolderTopic(workspace.path("topics", "employees"))
    employee_change_feed(spark, data_dir, workspace.root, topic)
    source = _get_latest_employees(
        extracts, list_batch_dates(extracts, "extract_date")[-1:]
    )
    publish_differences(source, topic, EMPLOYEE_KEY, max_deletes)
    replica = mirror_topic(workspace, "employee_replica", topic, source.schema)

    employee_key = (
        F.col("key")
        .cast("string")
        .cast(source.schema[EMPLOYEE_KEY].dataType)
        .alias(EMPLOYEE_KEY)
    )
    messages = topic.read(spark).select(
        employee_key, "offset", header("change").alias("repair")
    )
    latest_messages = latest_per_key(messages, [EMPLOYEE_KEY], ["offset"]).drop(
        "offset"
    )
    return latest_messages.join(replica.select("row.*"), EMPLOYEE_KEY, "left")


def _get_latest_employees(
    extracts: DataFrame, extract_dates: Sequence[date]
) -> DataFrame:
    selected_extracts = extracts.filter(F.col("extract_date").isin(extract_dates))
    return get_latest_records(
        selected_extracts, [EMPLOYEE_KEY], [EMPLOYEE_KEY, *PUBLISHED_COLUMNS]
    )


def _reconcile_replica(replica: DataFrame, source: DataFrame) -> DataFrame:
    replica_records = replica.select(
        f"row.{EMPLOYEE_KEY}", "row", header("poll_no").alias("poll_no")
    )
    source_records = source.select(EMPLOYEE_KEY, F.struct("*").alias("actual"))
    state = (
        F.when(F.isnull("row"), "missing")
        .when(F.isnull("actual"), "gone")
        .when(F.col("row") == F.col("actual"), "current")
        .otherwise("stale")
    )
    return replica_records.join(source_records, EMPLOYEE_KEY, "full").select(
        EMPLOYEE_KEY,
        state.alias("state"),
        F.col("poll_no").cast("int"),
        *(f"row.{name}" for name in PUBLISHED_COLUMNS),
    )
