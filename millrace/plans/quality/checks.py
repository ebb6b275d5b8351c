"""Routine data quality checks for the warehouse."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import create_small_dataframe
from millrace.operators import data_tests
from millrace.operators.audits import (
    find_invalid_intervals,
    compare_tables,
    compare_versions,
    check_freshness,
    recent_changes,
)
from millrace.operators.data_tests import DataTest
from millrace.operators.incremental import list_batch_dates
from millrace.operators.unions import union_tagged
from millrace.sources.parquet import read_table
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FreshnessCheck:
    """Freshness thresholds for a table, optionally filtered by a SQL predicate."""

    table: str
    loaded_at: str
    where: str = "true"
    warn_after: timedelta = timedelta(hours=12)
    error_after: timedelta = timedelta(hours=48)


FRESHNESS_CHECKS = {
    "ratings": FreshnessCheck("ratings", "rated_at"),
    "fax_ratings": FreshnessCheck("ratings", "rated_at", where="channel = 'fax'"),
    "member_changes": FreshnessCheck(
        "member_changes", "changed_at", warn_after=timedelta(hours=1)
    ),
    "business_messages": FreshnessCheck("business_messages", "sent_at"),
}
CHANGE_TIME_COLUMNS = {
    "employee_extracts": "modifieddate",
    "member_changes": "changed_at",
    "ratings": "rated_at",
    "orders": "o_orderdate",
}
RATING_CHANNELS = ["app", "web", "tablet", "kiosk", "phone", "mail"]


def rating_tests(members: DataFrame) -> list[DataTest]:
    """Return the default ratings tests. ``members`` must contain every known ``member_id``."""
    return [
        DataTest("unique_rating_id", data_tests.unique("rating_id")),
        DataTest("not_null_rated_at", data_tests.not_null("rated_at")),
        DataTest("not_null_stars", data_tests.not_null("stars"), severity="warn"),
        DataTest(
            "accepted_channel", data_tests.accepted_values("channel", RATING_CHANNELS)
        ),
        DataTest(
            "member_exists", data_tests.relationship("member_id", members, "member_id")
        ),
        DataTest("stars_in_range", data_tests.in_range("stars", 1, 5), fail_above=100),
        DataTest(
            "web_message_not_empty",
            data_tests.no_rows_matching("message = ''"),
            "channel = 'web'",
        ),
    ]


def data_test_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "ratings",
    tests: Sequence[DataTest] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run data tests on a table, store their failures, and return each test's status.

    If any test fails, log an error for the suite, or raise if ``strict`` is set. All tests run
    first in either case.
    """
    if tests is None:
        tests = rating_tests(read_table(spark, data_dir, "member_changes"))
    failures_dir = Workspace(spark, output_dir).path("test_failures", table)
    results = data_tests.run_tests(
        read_table(spark, data_dir, table), tests, failures_dir
    )
    if strict:
        data_tests.require_passed(results)
    if failed_tests := data_tests.failed(results):
        logger.error("the test suite of %s failed: %s", table, ", ".join(failed_tests))
    return create_small_dataframe(
        spark, results, "test_name string, failures bigint, status string"
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 15, 6),
    sources: Mapping[str, FreshnessCheck] = FRESHNESS_CHECKS,
) -> DataFrame:
    """Report each source's freshness at ``as_of``, based on its latest record."""

    def check_source(check: FreshnessCheck) -> DataFrame:
        df = read_table(spark, data_dir, check.table).filter(check.where)
        return check_freshness(
            df, check.loaded_at, as_of, check.warn_after, check.error_after
        )

    return union_tagged(
        {name: check_source(check) for name, check in sources.items()}, "source_name"
    )


def load_audit(
    spark: SparkSession,
    data_dir: str,
    change_times: Mapping[str, str] = CHANGE_TIME_COLUMNS,
) -> DataFrame:
    """Report each table's row count, latest change time and number of recently changed rows."""
    audits = {
        table: recent_changes(read_table(spark, data_dir, table), time_column)
        for table, time_column in change_times.items()
    }
    return union_tagged(audits, "table_name")


def extract_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive employee extracts using row counts and set differences."""
    extracts = read_table(spark, data_dir, "employee_extracts").drop("row_id")
    comparison = compare_versions(
        extracts, "extract_date", list_batch_dates(extracts, "extract_date")
    )
    return comparison.withColumnsRenamed(
        {"earlier": "earlier_date", "later": "later_date"}
    )


def table_comparison(
    spark: SparkSession, old_dir: str, new_dir: str, table: str
) -> DataFrame:
    """Reconcile a table across two data directories on common columns, e.g. after a migration."""
    return compare_tables(
        read_table(spark, old_dir, table), read_table(spark, new_dir, table)
    )


def history_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member validity intervals that are empty, overlap the next or leave a gap before it.

    Each change closes the version in its ``before_row``, which was valid from its ``update_ts``.
    """
    intervals = read_table(spark, data_dir, "member_changes").select(
        "log_pos",
        "member_id",
        F.col("before_row.update_ts").alias("valid_from"),
        F.col("changed_at").alias("valid_to"),
    )
    distinct_intervals = intervals.filter(F.isnotnull("valid_from")).distinct()
    return find_invalid_intervals(
        distinct_intervals, ["member_id"], "valid_from", "valid_to", "log_pos"
    )
