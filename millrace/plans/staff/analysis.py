"""Employee data preparation and modelling: missing values, pay rate regression and UDFs."""

import re
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.predicates import complete
from millrace.operators.incremental import list_batch_dates
from millrace.operators.missing import DropMissing, FillMissing, impute_medians
from millrace.operators.models import Model, build_models
from millrace.operators.regression import fit_linear, in_training_set, prediction_errors
from millrace.operators.unions import union_tagged
from millrace.operators.user_functions import GroupFunction, ValueFunction
from millrace.plans.staff.extracts import EMPLOYEE_KEY, read_extracts
from millrace.workspace import Workspace

_DAYS_PER_YEAR = 365.25
_ANALYSIS_COLUMNS = ["jobtitle", "organizationlevel", "vacationhours", "rate"]

CLEANUP_RULES = {
    "complete": DropMissing(_ANALYSIS_COLUMNS),
    "two_values": DropMissing(_ANALYSIS_COLUMNS, at_least=2),
    "titled": DropMissing(["jobtitle"]),
    "filled": FillMissing({"jobtitle": "Unassigned"}),
}


def _initials(title: str | None) -> str | None:
    if title is None:
        return None
    return "".join(word[0] for word in re.findall("[A-Za-z]+", title)).upper()


def _hours_below_max(colleagues: pa.Table) -> pa.ChunkedArray:
    hours = colleagues["vacationhours"]
    return pc.subtract_checked(pc.max(hours), hours)


USER_FUNCTIONS = (
    ValueFunction("title_initials", "string", _initials, column="jobtitle"),
    GroupFunction(
        "hours_below_top",
        "int",
        _hours_below_max,
        keys=["extract_date", "department"],
        inputs=["vacationhours"],
        fold_repeats=True,
    ),
)


def missing_value_cleanup(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Callable[[DataFrame], DataFrame]] = CLEANUP_RULES,
) -> DataFrame:
    """Apply each missing-value rule to the full table and union the results, tagged by rule."""
    extracts = read_extracts(spark, data_dir).select("row_id", *_ANALYSIS_COLUMNS)
    return union_tagged(
        {name: rule(extracts) for name, rule in rules.items()}, "rule_name"
    )


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing levels, vacation hours and rates with each column's exact median."""
    columns = ["organizationlevel", "vacationhours", "rate"]
    extracts = read_extracts(spark, data_dir).select("row_id", *columns)
    return impute_medians(extracts, columns).drop(*columns)


def pay_rate_regression(
    spark: SparkSession, data_dir: str, training_share: float = 0.75
) -> DataFrame:
    """Regress pay rate on age and experience, score complete rows, and report test MAE and MSE."""
    features = {
        "age": F.datediff("extract_date", "birthdate") / _DAYS_PER_YEAR,
        "experience": F.datediff("extract_date", "hiredate") / _DAYS_PER_YEAR,
    }
    is_train = in_training_set("row_id", training_share)
    df = (
        read_extracts(spark, data_dir)
        .filter(complete(["birthdate", "hiredate", "rate"]))
        .withColumns(
            {**features, "split_name": F.when(is_train, "train").otherwise("test")}
        )
        .select("row_id", *features, "rate", "split_name")
    )
    model = fit_linear(df.filter(is_train), list(features), "rate")
    scored = df.withColumn(
        "prediction", model.predict() if model else F.lit(None).cast("double")
    )
    mae, mse = prediction_errors(scored.filter(~is_train), "prediction", "rate").first()
    return scored.withColumns(
        {"test_mae": F.lit(mae).cast("double"), "test_mse": F.lit(mse).cast("double")}
    )


def user_function_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    functions: Sequence[ValueFunction | GroupFunction] = USER_FUNCTIONS,
) -> DataFrame:
    """Apply the given Python UDFs and publish the results as the ``employee_features`` table.

    The default UDFs compute job title initials and how far each row's vacation hours are below
    the maximum for its department in the same extract.
    """

    def build_features(df: DataFrame) -> DataFrame:
        for function in functions:
            df = function(df)
        return df.select("row_id", *(function.name for function in functions))

    model = Model("employee_features", build_features, ["extracts"])
    sources = {"extracts": read_extracts(spark, data_dir)}
    return build_models(Workspace(spark, output_dir, schema), sources, [model])[
        model.name
    ]


def employee_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify employees as ``joined``, ``left`` or ``stayed`` between the last two extracts."""
    extracts = read_extracts(spark, data_dir)
    previous_ids, current_ids = (
        extracts.filter(F.col("extract_date") == F.lit(extract_date)).select(
            EMPLOYEE_KEY
        )
        for extract_date in [None, None, *list_batch_dates(extracts, "extract_date")][
            -2:
        ]
    )
    roster_changes = {
        "joined": current_ids.subtract(previous_ids),
        "left": previous_ids.subtract(current_ids),
        "stayed": current_ids.intersect(previous_ids),
    }
    return union_tagged(roster_changes, "movement")
