"""Post-load table audits: freshness, recent changes, version reconciliation and validity ranges."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import date_diff, timestamp_literal, month_key
from millrace.operators.ordering import with_lead
from millrace.operators.unions import union_common


def check_freshness(
    df: DataFrame,
    loaded_at_col: str,
    as_of: datetime,
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return one row with the latest load time, its age and a status (``error`` if empty)."""
    age = F.col("age_seconds")
    status = (
        F.when(age.isNull() | (age > error_after.total_seconds()), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return (
        df.agg(F.max(loaded_at_col).alias("max_loaded_at"))
        .withColumn(
            "age_seconds",
            date_diff("max_loaded_at", timestamp_literal(as_of), "microsecond") / 1e6,
        )
        .withColumn("status", status)
    )


def recent_changes(df: DataFrame, modified_col: str) -> DataFrame:
    """Return one row with the row count, last modified time and counts of recently changed rows.

    Changes are counted at the last modified time and within its week and month. Weeks run from
    Sunday to Saturday and are truncated at year boundaries.
    """
    last_modified = df.agg(F.max(modified_col)).scalar()
    timestamps = df.select(
        F.col(modified_col).alias("time"), last_modified.alias("last")
    )
    daily_counts = timestamps.groupBy(F.to_date("time").alias("day"), "last").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("time") == F.col("last")).alias("at_last"),
    )
    in_week = (date_diff("day", "last", "week") == 0) & (
        F.year("day") == F.year("last")
    )
    in_month = month_key("day") == month_key("last")
    return daily_counts.agg(
        F.sum("rows").alias("row_count"),
        F.max("last").alias("last_modified"),
        F.sum("at_last").alias("rows_at_last"),
        F.sum(F.when(in_week, F.col("rows"))).alias("rows_in_week"),
        F.sum(F.when(in_month, F.col("rows"))).alias("rows_in_month"),
    ).fillna(0)


def compare_versions(
    df: DataFrame, version_col: str, versions: Sequence[object]
) -> DataFrame:
    """Reconcile consecutive ``versions`` of a table on every column except ``version_col``.

    Row counts include duplicates; the other metrics count distinct rows using null-safe equality.
    All versions share one shuffle, so a row that appears in several of them is shuffled once.
    """
    compare_cols = [column for column in df.columns if column != version_col]
    version_counts = [
        F.count_if(F.col(version_col) == F.lit(version)) for version in versions
    ]
    distinct = df.groupBy(*compare_cols).agg(
        F.array(*version_counts).cast("array<bigint>").alias("_copies")
    )

    def compare_pair(index: int, earlier: object, later: object) -> Column:
        before = F.col("_copies")[index]
        after = F.col("_copies")[index + 1]
        return F.struct(
            F.lit(earlier).cast(df.schema[version_col].dataType).alias("earlier"),
            F.lit(later).cast(df.schema[version_col].dataType).alias("later"),
            F.coalesce(F.sum(before - after), F.lit(0)).alias("row_count_difference"),
            F.count_if((before > 0) & (after == 0)).alias("only_earlier"),
            F.count_if((before == 0) & (after > 0)).alias("only_later"),
            F.count_if((before > 0) & (after > 0)).alias("in_both"),
            F.count_if((before > 0) != (after > 0)).alias("num_mismatched"),
        )

    comparisons = [compare_pair(i, *pair) for i, pair in enumerate(pairwise(versions))]
    if not comparisons:
        return (
            distinct.agg(compare_pair(0, None, None).alias("none"))
            .select("none.*")
            .limit(0)
        )
    return distinct.agg(F.array(*comparisons).alias("pairs")).select(F.inline("pairs"))


def compare_tables(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Reconcile two tables on their common columns and return a one-row summary."""
    combined = union_common({"earlier": earlier, "later": later}, "_side")
    return compare_versions(combined, "_side", ["earlier", "later"]).drop(
        "earlier", "later"
    )


def find_invalid_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_breaker: str,
) -> DataFrame:
    """Return intervals that are ``empty``, ``overlap`` their key's next one or leave a ``gap``.

    ``problem`` holds the first issue that applies, and ``next_from`` the next interval's start.
    """
    problem = (
        F.when(F.col(start_col) >= F.col(end_col), "empty")
        .when(F.col(end_col) > F.col("next_from"), "overlap")
        .when(F.isnull(end_col) & F.isnotnull("next_from"), "overlap")
        .when(F.col(end_col) < F.col("next_from"), "gap")
    )
    with_next_start = with_lead(
        intervals, keys, [start_col, tie_breaker], start_col, "next_from"
    )
    return with_next_start.withColumn("problem", problem).dropna(subset=["problem"])
