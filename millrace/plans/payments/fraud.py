"""Fraud analysis by class, amount, payment type, time and account.

Fraud rates are always computed over labelled payments, those with a non-null ``isfraud``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import sum_money
from millrace.operators.distributions import assign_quantile_bands
from millrace.operators.ordering import top_k
from millrace.operators.rates import class_share, positive_pct, count_positives
from millrace.operators.shaping import explode_groupings
from millrace.operators.unions import union_tagged
from millrace.plans.payments.fields import CALENDAR_COLUMNS, with_calendar
from millrace.sources.parquet import read_table

AMOUNT_BANDS = ["Low", "Mid", "High", "Very High"]
DIMENSIONS = ["txn_type", "nameorig", "namedest", *CALENDAR_COLUMNS]


def fraud_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud and non-fraud shares of payment count and total amount."""
    return class_share(read_table(spark, data_dir, "payments"), "isfraud", "amount")


def payment_amount_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, amount statistics and fraud rate for each amount quartile."""
    binned_payments = assign_quantile_bands(
        read_table(spark, data_dir, "payments"), "amount", AMOUNT_BANDS
    )
    return (
        binned_payments.filter(F.isnotnull("band"))
        .groupBy("band")
        .agg(
            F.count("*").alias("row_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            sum_money("amount").alias("total_amount"),
            count_positives("isfraud").alias("frauds"),
            positive_pct("isfraud").alias("fraud_pct"),
        )
    )


def fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates separately by payment type, sender, recipient and calendar column."""
    payments = with_calendar(read_table(spark, data_dir, "payments"))
    dimension_cols = {name: F.col(name).cast("string") for name in DIMENSIONS}
    return (
        explode_groupings(payments, dimension_cols, "dimension", "group_value")
        .filter(F.isnotnull("group_value"))
        .groupBy("dimension", "group_value")
        .agg(
            F.count("isfraud").alias("labelled"),
            count_positives("isfraud").alias("frauds"),
            positive_pct("isfraud", unlabelled=0.0).alias("fraud_pct"),
        )
    )


def top_payment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 5 senders and 10 recipients by count, and top 10 recipients by fraud rate."""
    payments = read_table(spark, data_dir, "payments")
    senders = _aggregate_by_account(payments, "nameorig")
    recipients = _aggregate_by_account(payments, "namedest")
    order_by_count = [F.desc("row_count"), F.asc("account")]
    rankings = {
        "busy_senders": top_k(senders, order_by_count, 5),
        "busy_recipients": top_k(recipients, order_by_count, 10),
        "risky_recipients": top_k(
            recipients, [F.desc("fraud_pct"), *order_by_count], 10
        ),
    }
    return union_tagged(rankings, "ranking")


def _aggregate_by_account(payments: DataFrame, account_col: str) -> DataFrame:
    return (
        payments.filter(F.isnotnull(account_col))
        .groupBy(F.col(account_col).alias("account"))
        .agg(
            F.count("*").alias("row_count"),
            positive_pct("isfraud", unlabelled=0.0).alias("fraud_pct"),
        )
    )
