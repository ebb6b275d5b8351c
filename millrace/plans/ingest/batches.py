"""Merge incoming batches into a target table by key."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.incremental import IncrementalTable
from millrace.sources.parquet import read_table
from millrace.workspace import Workspace


def batch_merge(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    run_date: date,
    keys: Sequence[str],
    strategy: str = "upsert",
    is_delete: str = "change_flag = 'D'",
    on_schema_change: str = "ignore",
) -> DataFrame:
    """Merge one incoming batch into its target table and return the updated table.

    ``strategy`` is ``insert_missing``, ``upsert``, ``delete_insert`` or ``apply_changes``. The last
    works like ``delete_insert``, but deletes the keys of rows matching the SQL predicate
    ``is_delete``. All strategies are idempotent: replaying a batch leaves the table unchanged.
    """
    target = IncrementalTable(
        Workspace(spark, output_dir).table(table), on_schema_change
    )
    strategies = {
        "insert_missing": target.append_missing,
        "upsert": target.upsert,
        "delete_insert": target.delete_insert,
        "apply_changes": partial(target.apply_changes, is_delete=F.expr(is_delete)),
    }
    if strategy not in strategies:
        raise ValueError(f"{strategy!r} is not one of {', '.join(strategies)}")
    strategies[strategy](read_table(spark, data_dir, table), keys, run=run_date)
    return target.read()
