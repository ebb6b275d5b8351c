"""Jobs that poll the member change log to export net changes and merge weekly batches."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint_with_metrics
from millrace.functions.dates import timestamp_literal
from millrace.operators.latest import latest_with_ties
from millrace.sources.cursor import Cursor
from millrace.sources.json_files import TIMESTAMP_FORMAT_OPTIONS, read_json, write_json
from millrace.sources.parquet import read_table, replace_partitions, list_partitions
from millrace.streaming import capture
from millrace.streaming.changelog import ChangelogTable
from millrace.streaming.weekly_polls import WeeklyChangeTracker
from millrace.workspace import Workspace


def member_changes_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Export each week's net inserts and updates as JSON, newest version first.

    Each week with new or late-arriving changes since the last run is recomputed and its partition
    overwritten. Weeks with nothing to export have no partition. The cursor advances only after the
    write. Pass ``today`` to exclude the incomplete week containing that date.
    """
    workspace = Workspace(spark, output_dir)
    tracker = _weekly_polls(workspace, data_dir, "member_exports", today)
    export_struct = F.struct(
        "after_row.last_name", "after_row.email", "after_row.club_status"
    )
    changes = tracker.changes(*tracker.due).withColumn("after_row", export_struct)
    net_changes = capture.compute_net_changes(
        changes, ["poll_week", "member_id"], "log_pos"
    )

    export_dir = workspace.path("member_exports")
    stale_partitions = set(map(str, tracker.due)) & set(
        list_partitions(spark, export_dir, "poll_week")
    )
    sorted_changes = net_changes.orderBy("poll_week", F.desc("change_version"))
    replace_partitions(
        sorted_changes,
        export_dir,
        "poll_week",
        stale_partitions,
        "json",
        **TIMESTAMP_FORMAT_OPTIONS,
    )
    tracker.save()
    return read_json(spark, export_dir, net_changes.schema).select(net_changes.columns)


def member_changes_since(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: int | None = None,
    tracking_start: datetime = datetime(2024, 3, 20),
) -> DataFrame:
    """Export as JSON the current row of every member inserted or updated after a log position.

    The position is ``version``, falling back to the saved cursor and then to the lowest position
    at or after ``tracking_start``. Rows are written to ``since_FROM_until_TO``, newest version
    first; empty exports are skipped. The cursor advances to ``next_version``, the end of the log,
    only after the write.
    """
    workspace = Workspace(spark, output_dir)
    log_pos = F.col("log_pos")
    cursor = Cursor(spark, workspace.position("member_versions"))
    change_log = read_table(spark, data_dir, "member_changes")
    if version is None and (saved_version := cursor.load()) is not None:
        version = int(saved_version)
    if version is None:
        tracked_changes = change_log.filter(
            F.col("changed_at") >= timestamp_literal(tracking_start)
        )
        (version,) = tracked_changes.agg(F.min(log_pos)).first()
    (next_version,) = change_log.agg(F.max(log_pos)).first()

    changes = change_log.filter((log_pos > version) & (log_pos <= next_version))
    net_changes = checkpoint_with_metrics(
        capture.compute_net_changes(changes, ["member_id"], "log_pos")
    )
    export = net_changes.rows.withColumn(
        "next_version", F.lit(next_version).cast("bigint")
    )
    if net_changes.count:
        export_dir = workspace.path(
            "member_versions", f"since_{version}_until_{next_version}"
        )
        write_json(export.orderBy(F.desc("change_version")), export_dir)
        export = read_json(spark, export_dir, export.schema)
    if None not in (version, next_version):
        cursor.save(str(next_version))
    return export


def member_change_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Merge the change log into a table in weekly batches, each writing only its own changes.

    Within a batch, a member's latest changes, including timestamp ties, replace their existing
    rows. If any of those is a delete, the member is removed. Weeks with late-arriving changes are
    reapplied without reverting later weeks. Pass ``today`` to exclude the incomplete week
    containing that date.
    """
    workspace = Workspace(spark, output_dir)
    tracker = _weekly_polls(workspace, data_dir, "merged_members", today)
    change_struct = F.struct(
        "log_pos",
        F.col("op").alias("change_flag"),
        "after_row.email",
        "after_row.club_status",
    )
    valid_changes = tracker.changes(*tracker.due).filter(
        F.col("op").isin(*capture.OPERATIONS)
    )
    distinct_changes = valid_changes.select(
        "poll_week", "member_id", "changed_at", change_struct.alias("change")
    ).distinct()
    latest_changes = latest_with_ties(
        distinct_changes, ["member_id", "poll_week"], "changed_at"
    )
    changes_by_member = latest_changes.groupBy(
        "poll_week", "member_id", "changed_at"
    ).agg(
        F.count("*").alias("ties"),
        F.collect_list("change").alias("changes"),
        F.bool_or(F.col("change.change_flag") == capture.DELETE_OP).alias("deleted"),
    )
    batches = Workspace(spark).store("batches", changes_by_member, ["poll_week"])

    storage = workspace.table("merged_members")
    schema = batches.drop("poll_week").schema
    table = ChangelogTable(storage, schema, ["member_id"], ["changed_at", "ties"])
    for week in tracker.due:
        batch = batches.filter(F.col("poll_week") == week).drop("poll_week")
        table.merge(batch, f"{week}-{uuid.uuid4().hex}")
    tracker.save()
    members = table.current().select("*", F.inline("changes"))
    return members.select(
        "log_pos", "member_id", "change_flag", "changed_at", "email", "club_status"
    )


def _weekly_polls(
    workspace: Workspace, data_dir: str, job_name: str, today: date | None
) -> WeeklyChangeTracker:
    change_log = read_table(workspace.spark, data_dir, "member_changes")
    cursor = Cursor(workspace.spark, workspace.position(f"{job_name}_weeks"))
    return WeeklyChangeTracker(change_log, "changed_at", "log_pos", cursor, today)
