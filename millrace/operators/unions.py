"""Union DataFrames by column name, preserving duplicate rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_superset(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames on all of their columns, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames that have the same columns, prepending the source name as ``tag_col``."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def union_common(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames on their common columns, appending the source name as ``tag_col``.

    Column order follows the first DataFrame.
    """
    first_df, *other_dfs = dfs.values()
    common_cols = [
        name for name in first_df.columns if all(name in df.columns for df in other_dfs)
    ]
    return union_all(
        df.select(*common_cols, F.lit(name).alias(tag_col)) for name, df in dfs.items()
    )
