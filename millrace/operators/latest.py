"""Select the latest or top-ranked rows for each key.

Rows are reduced map-side first, so even a key covering a third of the table shuffles only a few
rows per task. For ranking functions, Spark does this with a window group limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import named


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the greatest ``order_by``. Nulls sort lowest."""
    value_columns = [named(name) for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_latest"
    )
    latest_df = df.groupBy(*keys).agg(latest_row).select(*keys, "_latest.*")
    return latest_df.select(*map(named, df.columns))


def latest_with_ties(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return all rows tied for the greatest ``order_by`` value within each key."""
    recency_rank = F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(F.desc(order_by))
    )
    return (
        df.withColumn("_recency", recency_rank).filter("_recency = 1").drop("_recency")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
