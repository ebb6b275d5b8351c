"""Reshaping DataFrames: renaming columns, conforming to a schema and converting to long format."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.columns import named


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def conform_to_schema(
    df: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Cast existing columns to ``schema``, add missing columns as null and drop extra columns.

    A value that cannot be cast fails the job, or becomes null if ``lenient`` is set.
    """
    if df.schema.toNullable() == schema.toNullable():
        return df
    existing_cols = {name.lower() for name in df.columns}
    columns = []
    for field in schema.toNullable():
        value = (
            named(field.name) if field.name.lower() in existing_cols else F.lit(None)
        )
        cast_fn = value.try_cast if lenient else value.cast
        columns.append(cast_fn(field.dataType).alias(field.name))
    return df.select(columns)


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however many filters reference it.

    Predicate pushdown inlines a regular column's expression into each filter, but not a generator's.
    """
    return df.withColumn(output_col, F.explode_outer(F.array(expr)))


def explode_groupings(
    df: DataFrame, groupings: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Emit each row once per grouping, with its name in ``name_col`` and value in ``value_col``.

    Grouping the result by those two columns computes several breakdowns in one scan and one shuffle.
    All grouping expressions must have the same data type.
    """
    structs = [
        F.struct(F.lit(name).alias(name_col), expr.alias(value_col))
        for name, expr in groupings.items()
    ]
    return df.select("*", F.inline(F.array(*structs)))


def explode_matching_conditions(
    df: DataFrame, conditions: Mapping[str, Column], name_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``name_col``.

    This allows overlapping subsets or multiple rules to be evaluated in a single scan.
    """
    matches = F.array(
        *(F.when(condition, F.lit(name)) for name, condition in conditions.items())
    )
    return df.withColumn(name_col, F.explode(matches)).filter(F.isnotnull(name_col))
