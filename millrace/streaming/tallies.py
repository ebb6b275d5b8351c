"""Running counts for live dashboards, and exact medians computed from those counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.versioned import VersionedTable


def window_start(time_column: str, duration: str) -> Column:
    """Return the start of a timestamp's tumbling window, for a duration such as ``"2 hours"``."""
    return F.window(time_column, duration)["start"]


def update_counts(table: VersionedTable, batch_df: DataFrame, label: str) -> None:
    """Add a micro-batch to a table of row counts (``tally``) per combination of column values.

    The counts and the label are committed together, so a replayed batch is not double-counted. Late
    rows simply increment the count of their original window.
    """
    if table.holds(label):
        return
    increments_df = batch_df.withColumn("tally", F.lit(1).cast("bigint"))
    combined_df = (
        increments_df.unionByName(table.read()) if table.exists() else increments_df
    )
    table.replace(
        combined_df.groupBy(*batch_df.columns).agg(F.sum("tally").alias("tally")), label
    )


def median_from_counts(
    counts_df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's ``total`` count and exact ``median`` from a small frequency table."""
    window = Window.partitionBy(*group_by)
    running_count = F.sum("tally").over(window.orderBy(value_column))
    ranked_df = counts_df.withColumn(
        "_excess", 2 * running_count - F.sum("tally").over(window)
    )
    lower = F.min(F.when(F.col("_excess") >= 0, F.col(value_column).cast("double")))
    upper = F.min(F.when(F.col("_excess") > 0, F.col(value_column).cast("double")))
    return ranked_df.groupBy(*group_by).agg(
        F.sum("tally").alias("total"), ((lower + upper) / 2).alias("median")
    )
