"""Declared data tests: a rule picks what is wrong in a table, and a test gives the verdict."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.execution import run_concurrently
from millrace.operators.joins import distinct_keys

logger = logging.getLogger(__name__)

Rule = Callable[[DataFrame], DataFrame]


def unique(column: str) -> Rule:
    """The non-null values that occur more than once, with their counts."""
    return lambda rows: _count_by_value(
        rows.filter(F.isnotnull(column)), column
    ).filter("row_count > 1")


def not_null(column: str) -> Rule:
    """The rows where the column is null."""
    return lambda rows: rows.filter(F.isnull(column))


def accepted_values(column: str, values: Sequence[object]) -> Rule:
    """The non-null values outside the list, with their counts."""
    return lambda rows: _count_by_value(
        rows.filter(~F.col(column).isin(*values)), column
    )


def relationship(column: str, parents: DataFrame, key: str) -> Rule:
    """The rows whose non-null value is the ``key`` of no row in ``parents``."""
    known = distinct_keys(parents, [key]).toDF(column)
    return lambda rows: rows.filter(F.isnotnull(column)).join(
        known, column, "left_anti"
    )


def in_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> Rule:
    """The rows whose value lies outside the bounds. A missing bound is open, and null passes."""

    def outside(rows: DataFrame) -> DataFrame:
        value = F.col(column)
        beyond = (value < low) | (value > high)
        return rows.filter(beyond if inclusive else beyond | value.isin(low, high))

    return outside


def no_rows_matching(condition: str = "true") -> Rule:
    """The rows that meet an SQL condition. Without one, the table has to be empty."""
    return lambda rows: rows.filter(condition)


@dataclass(frozen=True)
class DataTest:
    """A rule, the rows it applies to, and how many failures are tolerated.

    ``measure`` is the SQL aggregate that counts the failures in what the rule picked. Above
    ``fail_above`` the test fails, unless its severity is ``warn``; above ``warn_above`` it warns.
    """

    name: str
    rule: Rule
    where: str = "true"
    severity: str = "error"
    warn_above: int = 0
    fail_above: int = 0
    measure: str = "count(*)"

    def __post_init__(self):
        if self.severity not in ("error", "warn"):
            raise ValueError(f"severity is 'error' or 'warn', not {self.severity!r}")

    def verdict(self, failures: int) -> str:
        """``pass``, ``warn`` or ``fail``."""
        if self.severity == "error" and failures > self.fail_above:
            return "fail"
        return "warn" if failures > self.warn_above else "pass"


class DataTestResult(NamedTuple):
    """A test's verdict. The status is ``error``, with no count, if it could not be run."""

    name: str
    failures: int | None
    status: str


class DataTestError(RuntimeError):
    """At least one data test failed or could not be run."""


def run_tests(
    rows: DataFrame, tests: Sequence[DataTest], failures_dir: str | None = None
) -> list[DataTestResult]:
    """Run every test, whatever becomes of the others.

    With ``failures_dir``, what each test picked replaces the Parquet folder of its name there.
    """

    def run(test: DataTest) -> DataTestResult:
        try:
            failures = _count_failures(test, rows, failures_dir)
        except (PySparkException, Py4JJavaError):
            logger.exception("data test %s could not be run", test.name)
            return DataTestResult(test.name, None, "error")
        return DataTestResult(test.name, failures, test.verdict(failures))

    if len({test.name for test in tests}) < len(tests):
        raise ValueError("test names must differ from each other")
    return run_concurrently(rows.sparkSession, run, tests)


def failed(outcomes: Sequence[DataTestResult]) -> list[str]:
    """The names of the tests that make the whole run a failure."""
    return [outcome.name for outcome in outcomes if outcome.status in ("fail", "error")]


def require_passed(outcomes: Sequence[DataTestResult]) -> None:
    """Raise unless every test passed or only warned."""
    if names := failed(outcomes):
        raise DataTestError(f"data tests failed: {', '.join(names)}")


def _count_failures(test: DataTest, rows: DataFrame, failures_dir: str | None) -> int:
    picked = test.rule(rows.filter(test.where))
    failures = F.coalesce(F.expr(test.measure).cast("bigint"), F.lit(0)).alias(
        "failures"
    )
    if failures_dir is None:
        return picked.agg(failures).first().failures
    counted = Observation()
    picked.observe(counted, failures).write.parquet(
        f"{failures_dir}/{test.name}", mode="overwrite"
    )
    return counted.get["failures"]


def _count_by_value(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).agg(F.count("*").alias("row_count"))
