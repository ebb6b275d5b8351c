"""Exploratory analysis of payments: profiling, distributions and feature selection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.collinearity import (
    compute_correlations,
    flag_correlated,
    select_features_by_vif,
)
from millrace.operators.distributions import histogram
from millrace.operators.profiling import approximate_profile, describe, profile
from millrace.plans.payments.fields import (
    CALENDAR_COLUMNS,
    NUMERIC_COLUMNS,
    with_calendar,
)
from millrace.sources.parquet import read_table

FEATURES = [*NUMERIC_COLUMNS, *CALENDAR_COLUMNS]


def payments_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values, nulls and duplicates for each column and for entire rows (``*``)."""
    return profile(read_table(spark, data_dir, "payments"))


def payments_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics per numeric column, for all payments and for fraud only."""
    return describe(read_table(spark, data_dir, "payments"), NUMERIC_COLUMNS, _scopes())


def payments_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sender and recipient counts and amount quartiles per payment type in one pass."""
    account_cols = {"senders": "nameorig", "recipients": "namedest"}
    payments = read_table(spark, data_dir, "payments")
    return approximate_profile(payments, ["txn_type"], account_cols, "amount")


def payment_amount_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of amounts, for all payments and for fraud only."""
    return histogram(read_table(spark, data_dir, "payments"), "amount", bins, _scopes())


def payments_correlation(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Compute pairwise correlations and flag features highly correlated with an earlier one."""
    payments = with_calendar(read_table(spark, data_dir, "payments"))
    return flag_correlated(compute_correlations(payments, FEATURES), threshold)


def payments_vif_selection(
    spark: SparkSession, data_dir: str, max_vif: float = 10
) -> DataFrame:
    """Iteratively drop collinear features until no variance inflation factor exceeds the limit."""
    payments = with_calendar(read_table(spark, data_dir, "payments"))
    return select_features_by_vif(payments, FEATURES, max_vif)


def _scopes() -> dict[str, Column]:
    return {"all": F.lit(True), "fraud": F.col("isfraud") == 1}
