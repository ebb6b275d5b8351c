"""Model DAG for the staff warehouse, including incremental and snapshot models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.data_tests import DataTest, unique
from millrace.operators.history import ByComparison
from millrace.operators.models import Model, build_and_test_models, require_tests_passed
from millrace.operators.unions import union_superset
from millrace.operators.upkeep import Incremental, RunConfig, Snapshot
from millrace.plans.staff.extracts import (
    EMPLOYEE_KEY,
    get_latest_records,
    pending_extracts,
)
from millrace.workspace import Workspace


def _staged(extract: DataFrame) -> DataFrame:
    columns = [EMPLOYEE_KEY, "extract_date", "modifieddate", "department"]
    return get_latest_records(extract, [EMPLOYEE_KEY], columns)


def _headcounts(staged: DataFrame) -> DataFrame:
    return staged.groupBy("extract_date", "department").agg(
        F.count("*").alias("headcount")
    )


def _staffing(
    employees: DataFrame, postings: DataFrame, headcounts: DataFrame
) -> DataFrame:
    metric_inputs = [
        employees.select("department", F.lit(True).alias("on_file")),
        postings.select("department", F.isnull("valid_to").alias("open")),
        headcounts.select("department", "headcount"),
    ]
    by_department = union_superset(metric_inputs).groupBy("department")
    return by_department.agg(
        F.count("on_file").alias("employees_on_file"),
        F.count_if("open").alias("open_postings"),
        F.count_if(~F.col("open")).alias("ended_postings"),
        F.max("headcount").alias("peak_headcount"),
    )


STAFF_MODELS = (
    Model("staged", _staged, ["extract"]),
    Model(
        "employees",
        lambda staged: staged,
        ["staged"],
        upkeep=Incremental([EMPLOYEE_KEY], newer="modifieddate"),
        tests=[DataTest("one_row", unique(EMPLOYEE_KEY))],
    ),
    Model(
        "postings",
        lambda staged: staged.select(EMPLOYEE_KEY, "department"),
        ["staged"],
        upkeep=Snapshot(
            [EMPLOYEE_KEY], ByComparison(["department"]), close_missing=True
        ),
        tests=[DataTest("one_open", unique(EMPLOYEE_KEY), where="valid_to IS NULL")],
    ),
    Model("headcounts", _headcounts, ["staged"], upkeep=Incremental()),
    Model("staffing", _staffing, ["employees", "postings", "headcounts"]),
)


def staff_model_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[Model] = STAFF_MODELS,
    report_model: str = "staffing",
) -> DataFrame:
    """Build the staff models once per new extract: a merged table, a history, a log and a report.

    Each run exposes its extract as the ``extract`` source. ``report_model`` is downstream of all
    other models, so the next call retries any run that was interrupted or failed a test. The default
    report has each department's employees on file, open and ended postings, and peak headcount.
    """
    workspace = Workspace(spark, output_dir)
    report_table = workspace.table(report_model)
    for run_date, extract in pending_extracts(data_dir, report_table):
        sources = {"extract": extract}
        label = run_date.isoformat()
        require_tests_passed(
            build_and_test_models(
                workspace, sources, models, label=label, run=RunConfig(run_date)
            )
        )
    return report_table.read()
