"""Helpers for staged employee extracts. An extract may contain multiple rows per employee."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.incremental import iter_pending_batches
from millrace.operators.latest import latest_per_key
from millrace.sources.parquet import read_table
from millrace.sources.versioned import VersionedTable

TABLE = "employee_extracts"
EMPLOYEE_KEY = "businessentityid"


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged employee extracts."""
    return read_table(spark, data_dir, TABLE)


def pending_extracts(
    data_dir: str, target: VersionedTable, full_refresh: bool = False
) -> Iterator[tuple[date, DataFrame]]:
    """Yield the date and rows of each extract not yet loaded into ``target``, oldest first."""
    last_loaded = None if full_refresh else target.label
    return iter_pending_batches(
        read_extracts(target.spark, data_dir), "extract_date", last_loaded
    )


def get_latest_records(
    extract: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the last modified record per key; the highest ``row_id`` breaks ties."""
    order_by = ["modifieddate", "row_id"]
    projected = extract.select(*dict.fromkeys([*columns, *order_by]))
    return latest_per_key(projected, keys, order_by).select(*columns)
