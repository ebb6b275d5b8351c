"""Test helpers for inspecting results, output files and query plans."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def read_records(path: str | Path) -> list[dict]:
    """Read the rows of a Parquet file or directory without Spark."""
    return pq.read_table(path, partitioning=None).to_pylist()


def list_data_files(directory: str | Path, pattern: str = "part-*") -> set[Path]:
    """Recursively list the data files in a directory, given as a path or ``file:`` URI."""
    return set(Path(str(directory).removeprefix("file:")).rglob(pattern))


def column(rows: DataFrame, value: Column | str) -> list:
    """Collect a column or expression into a list, preserving row order."""
    return [result for (result,) in rows.select(value).collect()]


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return rows.repartition(2).filter(F.raise_error(F.rand().cast("string")).isNull())


@contextmanager
def outage(
    owner: type, method: str, after: int = 1, raised: type[Exception] = OSError
) -> Iterator[None]:
    """Inject a failure once ``after`` calls to ``method`` complete; expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == after:
            raise OSError("made-up outage")
        return result

    with mock.patch.object(owner, method, call_then_fail), pytest.raises(
        raised, match="made-up"
    ):
        yield


def get_query_plan(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to nested tuples and sort them deterministically by value."""
    if isinstance(table, DataFrame):
        table = table.collect()
    elif isinstance(table, pa.Table):
        table = table.to_pylist()
    return sorted(map(_normalize_value, table), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatch = next(
        (pair for pair in zip(actual, expected) if not _approx_equal(*pair)), None
    )
    assert mismatch is None, f"got {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    result = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(result) == _columns(
        expected
    ), f"{_columns(result)} != {_columns(expected)}"
    assert expected.num_rows, "an empty result shows nothing"
    assert_rows_equal(result, expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    with duckdb.connect() as connection:
        return list(
            zip(table.column_names, map(str, connection.from_arrow(table).types))
        )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding errors do not reorder rows."""
    non_floats = [None if isinstance(value, float) else value for value in row]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return repr(non_floats), floats


def _approx_equal(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8)
    return False
