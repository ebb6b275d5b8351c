"""Filter conditions on untransformed columns, to allow predicate pushdown."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import all_of, any_of
from millrace.functions.dates import timestamp_literal


def complete(columns: Sequence[str]) -> Column:
    """Check that all the columns are non-null."""
    return all_of(F.col(column).isNotNull() for column in columns)


def involves_entity(entity: object, role_cols: Sequence[str]) -> Column:
    """Check whether any role column, such as home team or away team, equals ``entity``."""
    return any_of(F.col(column) == F.lit(entity) for column in role_cols)


def within_period(time_cols: Sequence[str], start: Column, end: Column) -> Column:
    """Check that all ``time_cols`` fall in the half-open interval ``[start, end)``."""
    return all_of(
        (F.col(column) >= start) & (F.col(column) < end) for column in time_cols
    )


def within_lookback(time_col: str, as_of: date, days: int) -> Column:
    """Check that ``time_col`` is at or after midnight ``days`` days before ``as_of``."""
    return F.col(time_col) >= timestamp_literal(as_of - timedelta(days=days))
