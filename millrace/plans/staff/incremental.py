"""Incrementally loaded staff tables, one per load strategy.

Each job processes only the extracts not yet loaded into its table, so it is safe to stop and rerun.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import run_concurrently
from millrace.operators.incremental import IncrementalTable
from millrace.operators.merges import SCHEMA_POLICIES, SchemaChangeError
from millrace.operators.unions import union_superset
from millrace.plans.staff.extracts import (
    EMPLOYEE_KEY,
    get_latest_records,
    pending_extracts,
)
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)


def incremental_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Append each employee's rows from the first extract they appear in.

    Existing rows are never updated. ``full_refresh`` rebuilds the table from the oldest extract.
    """
    table = IncrementalTable(Workspace(spark, output_dir).table("first_seen"))
    for index, (run_date, extract) in enumerate(
        pending_extracts(data_dir, table.storage, full_refresh)
    ):
        source = extract.select(
            "row_id", EMPLOYEE_KEY, "extract_date", "jobtitle", "rate"
        )
        if full_refresh and index == 0:
            table.full_refresh(source, run_date)
        else:
            table.append_missing(source, [EMPLOYEE_KEY], run_date)
    return table.read()


def incremental_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one row per login, updating only the job title and rate on a match.

    Null logins never match, so those rows are inserted again with every extract.
    """
    table = IncrementalTable(Workspace(spark, output_dir).table("logins"))
    columns = ["row_id", "loginid", "extract_date", "vacationhours", "jobtitle", "rate"]
    for run_date, extract in pending_extracts(data_dir, table.storage):
        latest_per_login = get_latest_records(
            extract.filter(F.isnotnull("loginid")), ["loginid"], columns
        )
        source = latest_per_login.unionByName(
            extract.filter(F.isnull("loginid")).select(columns)
        )
        table.upsert(source, ["loginid"], update=["jobtitle", "rate"], run=run_date)
    return table.read()


def incremental_delete_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace all rows per employee and rate change date from the latest extract with that key.

    Null rate change dates never match, so those rows accumulate.
    """
    table = IncrementalTable(Workspace(spark, output_dir).table("pay_rows"))
    keys = [EMPLOYEE_KEY, "ratechangedate"]
    for run_date, extract in pending_extracts(data_dir, table.storage):
        table.delete_insert(
            extract.select("row_id", *keys, "extract_date", "rate"), keys, run_date
        )
    return table.read()


def incremental_insert_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 60
) -> DataFrame:
    """Overwrite rows modified in each extract's lookback window of ``days``, keeping older rows."""
    table = IncrementalTable(Workspace(spark, output_dir).table("recent_changes"))
    for run_date, extract in pending_extracts(data_dir, table.storage):
        source = extract.select(
            "row_id", EMPLOYEE_KEY, "extract_date", "modifieddate", "jobtitle"
        )
        table.overwrite_since(
            source, "modifieddate", run_date - timedelta(days=days), run_date
        )
    return table.read()


def compare_schema_policies(
    batches: Sequence[DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Append batches with different schemas to one table per schema policy and union the results.

    ``target_columns`` lists each table's final columns; missing columns are filled with null.
    Rejected batches are logged with the mismatched columns.
    """
    workspace = Workspace(batches[0].sparkSession, output_dir)

    def load_with_policy(policy: str) -> DataFrame:
        table = IncrementalTable(workspace.table(policy), on_schema_change=policy)
        table.full_refresh(batches[0])
        for batch in batches[1:]:
            try:
                table.append(batch)
            except SchemaChangeError as error:
                logger.warning("policy %s refused a delivery; %s", policy, error)
        df = table.read()
        target_columns = F.lit(",".join(sorted(df.columns))).alias("target_columns")
        return df.select(F.lit(policy).alias("policy"), target_columns, "*")

    return union_superset(
        run_concurrently(workspace.spark, load_with_policy, SCHEMA_POLICIES)
    )
