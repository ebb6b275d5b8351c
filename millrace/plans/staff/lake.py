"""Lakehouse loads for the staff tables, from staging to the curated layer and monthly marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint_with_metrics, create_small_dataframe
from millrace.operators.lakehouse import Lakehouse, LoadSpec
from millrace.operators.ordering import add_sequence_key
from millrace.plans.staff.extracts import EMPLOYEE_KEY, TABLE
from millrace.sources.parquet import read_table, table_path
from millrace.workspace import Workspace

EMPLOYEES = LoadSpec(
    keys=[EMPLOYEE_KEY], modified="modifieddate", tie_breakers=["row_id"]
)
PAY_HISTORY = LoadSpec(
    keys=[EMPLOYEE_KEY, "ratechangedate"],
    modified="modifiedutcdate",
    tie_breakers=["row_id"],
    columns=[EMPLOYEE_KEY, "ratechangedate", "rate", "modifiedutcdate", "row_id"],
    renames={"modifieddate": "modifiedutcdate"},
)
DEPARTMENT_HISTORY = LoadSpec(
    keys=[EMPLOYEE_KEY, "department"],
    modified="modifieddate",
    tie_breakers=["row_id"],
    columns=[EMPLOYEE_KEY, "department", "groupname", "modifieddate", "row_id"],
)
_DEPARTMENT_SCHEMA = (
    "department string, groupname string, modifieddate timestamp_ntz, extract_date date"
)


def lakehouse_load(
    spark: SparkSession,
    staging_path: str,
    lake_dir: str,
    run_date: date,
    keys: Sequence[str],
    modified_column: str = "modifieddate",
    tie_breakers: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Load any staged table into its lake directory for one run date and return load metrics.

    Schedule this job daily. The table-specific jobs run the same load for every pending
    extract.
    """
    spec = LoadSpec(keys, modified_column, tie_breakers)
    report = Lakehouse(spark, lake_dir, spec).load(staging_path, run_date)
    report_schema = (
        "run_date date, staged_rows bigint, distinct_keys bigint, set_aside bigint"
    )
    return create_small_dataframe(spark, [report], report_schema)


def employee_lakehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new extracts into the curated employee table and its mart; return the curated table.

    After the initial load, only employees modified in the two days before an extract are loaded.
    ``curated_date`` is the date of the load that last wrote a row.
    """
    lake = _load_pending_extracts(
        Workspace(spark, output_dir), data_dir, "employees", EMPLOYEES
    )
    return lake.current().select(
        EMPLOYEE_KEY,
        "row_id",
        "loginid",
        "jobtitle",
        "organizationlevel",
        "vacationhours",
        "sickleavehours",
        "currentflag",
        "modifieddate",
        "curated_date",
    )


def employee_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Run the employee loads and expose the monthly mart as the ``employee_mart`` table.

    Old months are frozen, so an employee can appear in both a frozen month and a later one.
    """
    workspace = Workspace(spark, output_dir, schema)
    lake = _load_pending_extracts(workspace, data_dir, "employees", EMPLOYEES)
    return lake.serve_mart(f"{workspace.schema}.employee_mart").select(
        "month_key",
        EMPLOYEE_KEY,
        "row_id",
        "jobtitle",
        "vacationhours",
        "modifieddate",
        "curated_date",
    )


def pay_history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pay history, with one record per employee and rate change date."""
    lake = _load_pending_extracts(
        Workspace(spark, output_dir), data_dir, "pay_history", PAY_HISTORY
    )
    return lake.current().drop("row_id")


def department_history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the department history, with one record per employee and past or current department."""
    workspace = Workspace(spark, output_dir)
    lake = _load_pending_extracts(
        workspace, data_dir, "department_history", DEPARTMENT_HISTORY
    )
    return lake.current().drop("row_id")


def department_dimension_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the department dimension and its mart, with consecutive surrogate keys in name order.

    The dimension has one row per distinct department name and group across all extracts.
    """
    staged = read_table(spark, data_dir, TABLE, _DEPARTMENT_SCHEMA)
    natural_keys = ["department", "groupname"]
    departments = checkpoint_with_metrics(
        staged.groupBy(natural_keys).agg(
            F.max("modifieddate").alias("modifieddate"),
            F.max("extract_date").alias("last_seen"),
        ),
        run_date=F.max("last_seen"),
    )
    run_date = departments.figures["run_date"]
    with_ids = add_sequence_key(
        departments.rows.filter(F.isnotnull("department")), natural_keys, "departmentid"
    )
    dimension = with_ids.select(
        "departmentid",
        *natural_keys,
        "modifieddate",
        F.lit(run_date).cast("date").alias("curated_date"),
    )
    lake_dir = Workspace(spark, output_dir).path("departments")
    lake = Lakehouse(spark, lake_dir, LoadSpec(natural_keys, "modifieddate"))
    lake.curated.replace(dimension)
    if run_date is not None:
        lake.refresh_mart(run_date)
    return lake.current()


def _load_pending_extracts(
    workspace: Workspace, data_dir: str, name: str, spec: LoadSpec
) -> Lakehouse:
    lake = Lakehouse(workspace.spark, workspace.path(name), spec)
    lake.catch_up(table_path(data_dir, TABLE))
    return lake
