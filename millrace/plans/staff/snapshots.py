"""SCD Type 2 employee history tables, updated with one snapshot per extract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.history import ByComparison, ByTimestamp, HistoryTable
from millrace.plans.staff.extracts import (
    EMPLOYEE_KEY,
    get_latest_records,
    pending_extracts,
)
from millrace.workspace import Workspace

_VERSION_COLUMNS = [EMPLOYEE_KEY, "valid_from", "valid_to"]


def snapshot_by_timestamp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a new version of an employee whenever their modification timestamp increases."""
    history = HistoryTable(
        Workspace(spark, output_dir).table("employee_history"), [EMPLOYEE_KEY]
    )
    tracked_columns = ["jobtitle", "department", "rate"]
    for run_date, extract in pending_extracts(data_dir, history.storage):
        source = _get_latest_employees(extract, [*tracked_columns, "modifieddate"])
        history.snapshot(source, ByTimestamp("modifieddate"), run_date)
    return history.read().select(*_VERSION_COLUMNS, "scd_id", *tracked_columns)


def snapshot_by_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    department_from: date | None = None,
) -> DataFrame:
    """Create a new version whenever an employee's title or rate differs from the current version.

    The department is also checked from the ``department_from`` extract onward. The snapshot that
    adds this column creates a new version for every employee in it. One-off runs default to the
    latest extract; a persistent history needs an explicit date because the latest extract changes.
    """
    if output_dir is not None and department_from is None:
        raise ValueError("a history in output_dir needs the date department_from")
    history = HistoryTable(
        Workspace(spark, output_dir).table("pay_and_title_history"), [EMPLOYEE_KEY]
    )
    extracts = dict(pending_extracts(data_dir, history.storage))
    has_department = history.storage.exists() and "department" in history.read().columns
    for run_date, extract in extracts.items():
        check_columns = ["jobtitle", "rate"]
        if has_department or run_date >= (department_from or max(extracts)):
            check_columns.append("department")
        history.snapshot(
            _get_latest_employees(extract, check_columns),
            ByComparison(check_columns),
            run_date,
        )
    versions = history.read().drop("scd_id")
    return versions.select(*_VERSION_COLUMNS, *versions.drop(*_VERSION_COLUMNS).columns)


def snapshot_by_source_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = EMPLOYEE_KEY,
    checked: Sequence[str] = ("JobTitle", "Department", "RATE"),
    modified: str = "modifieddate",
) -> DataFrame:
    """Create a version when a checked column changes, valid from the source's modification time.

    ``run_date`` is the date of the extract that created the version.
    """
    history = HistoryTable(
        Workspace(spark, output_dir).table("source_dated_history"), [key]
    )
    value_columns = [name.lower() for name in checked]
    for run_date, extract in pending_extracts(data_dir, history.storage):
        source = get_latest_records(extract, [key], [key, *value_columns, modified])
        history.snapshot(
            source.withColumn("run_date", F.lit(run_date)),
            ByComparison(checked, modified),
            run_date,
        )
    return history.read().select(
        key, "run_date", "valid_from", "valid_to", *value_columns
    )


def snapshot_hard_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track title and department, expiring deleted employees and reinserting any that reappear."""
    storage = Workspace(spark, output_dir).table("employment_history")
    history = HistoryTable(storage, [EMPLOYEE_KEY], close_missing=True)
    check_columns = ["jobtitle", "department"]
    for run_date, extract in pending_extracts(data_dir, storage):
        history.snapshot(
            _get_latest_employees(extract, check_columns),
            ByComparison(check_columns),
            run_date,
        )
    return history.read().select(*_VERSION_COLUMNS, *check_columns)


def _get_latest_employees(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    return get_latest_records(extract, [EMPLOYEE_KEY], [EMPLOYEE_KEY, *columns])
