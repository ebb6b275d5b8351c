"""Class distributions and positive rates for labelled data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import checkpoint
from millrace.functions.numbers import percent, sum_money


def count_positives(label_col: str) -> Column:
    """Return an aggregate expression that counts rows labelled 1."""
    return F.count_if(F.col(label_col) == 1)


def positive_pct(label_col: str, unlabelled: float | None = None) -> Column:
    """Return the percentage of non-null labels equal to 1, or ``unlabelled`` if no row has a label."""
    return F.coalesce(
        percent(count_positives(label_col), F.count(label_col)), F.lit(unlabelled)
    )


def class_share(df: DataFrame, label_col: str, amount_col: str) -> DataFrame:
    """Compute each class's percentage of labelled rows and of the total amount across all rows."""
    total_amount = F.coalesce(sum_money(amount_col), F.lit(0)).alias("total_amount")
    totals_df = checkpoint(
        df.groupBy(label_col).agg(F.count("*").alias("row_count"), total_amount)
    )
    labelled_df = totals_df.dropna(subset=[label_col])
    return labelled_df.select(
        label_col,
        "row_count",
        percent("row_count", labelled_df.agg(F.sum("row_count")).scalar()).alias(
            "row_pct"
        ),
        "total_amount",
        percent("total_amount", totals_df.agg(F.sum("total_amount")).scalar()).alias(
            "amount_pct"
        ),
    )
