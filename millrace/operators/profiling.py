"""Data profiling: column statistics and numeric distributions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from millrace.execution import create_small_dataframe
from millrace.functions.columns import named
from millrace.functions.numbers import percent, real_number
from millrace.operators.latest import top_per_key
from millrace.operators.quantiles import QUARTILES, exact_summary
from millrace.operators.shaping import explode_matching_conditions
from millrace.operators.unions import union_all

WHOLE_ROW = "*"

# 2**15 HyperLogLog registers keep the standard error of a distinct count near 0.6%.
_SKETCH_BITS = 15
# Approximate quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact distinct, null and duplicate counts per column, with columns numbered from 1.

    Values are grouped in their native type, and all columns of a type share one scan and shuffle.
    NaN counts as null. ``max_length`` is the length of a string column's longest value.
    """
    count_dfs = []
    for counts_df in _value_counts(df):
        is_string = counts_df.schema["value"].dataType == StringType()
        length = F.length("value") if is_string else F.lit(None).cast("int")
        count_dfs.append(
            counts_df.select("column_no", F.isnull("value"), length, "count")
        )
    column_metadata = [
        (column_no, *column) for column_no, column in enumerate(df.dtypes, start=1)
    ]
    return _summarize_value_counts(count_dfs, column_metadata)


def profile_rows(df: DataFrame) -> DataFrame:
    """Compute ``profile_columns`` statistics, treating each row as one non-null value named ``*``."""
    grouped_df = df.groupBy(*map(_value, df.schema)).agg(F.count("*").alias("_copies"))
    counts_df = grouped_df.select(
        F.lit(0), F.lit(False), F.lit(None).cast("int"), "_copies"
    )
    return _summarize_value_counts([counts_df], [(0, WHOLE_ROW, None)])


def profile(df: DataFrame, samples: int = 5) -> DataFrame:
    """Profile each column and whole rows: distinct, null and duplicate counts, type and samples."""
    stats_df = profile_columns(df).unionByName(profile_rows(df))
    sample_values = F.when(F.col("column_no") > 0, F.coalesce("examples", F.array()))
    return stats_df.join(
        _most_frequent_values(df, samples), "column_no", "left"
    ).select(
        "column_name",
        "distinct_values",
        "null_count",
        "null_pct",
        "rows_in_repeats",
        "surplus_rows",
        "data_type",
        sample_values.alias("sample_values"),
    )


def describe(
    df: DataFrame, columns: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per scope and numeric column.

    A scope is a named row filter. Null and NaN are ignored independently for each column.
    """
    scoped_df = explode_matching_conditions(df, scopes, "scope")
    keys = ["scope", "at"]
    numeric_cols = [real_number(column) for column in columns]
    values_df = scoped_df.select(
        "scope", F.posexplode(F.array(*numeric_cols)).alias("at", "value")
    )
    column_metadata = [
        (scope, index, name) for scope in scopes for index, name in enumerate(columns)
    ]
    stat_cols = ["value_count", "mean", "stddev", "min_value", *QUARTILES, "max_value"]
    return (
        create_small_dataframe(
            df.sparkSession, column_metadata, "scope string, at int, column_name string"
        )
        .join(exact_summary(values_df, "value", keys), keys, "left")
        .fillna({"value_count": 0})
        .select("scope", "column_name", *stat_cols)
    )


def approximate_profile(
    df: DataFrame, keys: Sequence[str], distinct_cols: Mapping[str, str], value_col: str
) -> DataFrame:
    """Estimate distinct counts and quartiles per group in one pass, using fixed-size sketches.

    ``distinct_cols`` maps output names to the columns whose distinct non-null values are counted.
    """

    def estimate_distinct(column: str) -> Column:
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    quartiles = F.percentile_approx(
        real_number(value_col), list(QUARTILES.values()), _RANK_ACCURACY
    )
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(
            estimate_distinct(column).alias(name)
            for name, column in distinct_cols.items()
        ),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def _value_counts(df: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per data type, with a ``count`` per ``column_no`` and ``value``."""
    structs_by_type = defaultdict(list)
    for column_no, field in enumerate(df.schema, start=1):
        value_struct = F.struct(
            F.lit(column_no).alias("column_no"), _value(field).alias("value")
        )
        structs_by_type[field.dataType].append(value_struct)
    unpivoted_dfs = (
        df.select(F.inline(F.array(*structs))) for structs in structs_by_type.values()
    )
    return [
        values_df.groupBy("column_no", "value").count() for values_df in unpivoted_dfs
    ]


def _summarize_value_counts(
    count_dfs: Sequence[DataFrame], column_metadata: Sequence[tuple]
) -> DataFrame:
    """Aggregate value counts into statistics for each (number, name, type) in ``column_metadata``."""
    counts_df = union_all(
        df.toDF("column_no", "is_null", "length", "copies") for df in count_dfs
    )
    frequency = F.col("copies")
    null_count = F.sum(F.when(F.col("is_null"), frequency).otherwise(0))
    count_exprs = {
        "distinct_values": F.count_if(~F.col("is_null")),
        "null_count": null_count,
        "rows_in_repeats": F.sum(F.when(frequency > 1, frequency)),
        "surplus_rows": F.sum(frequency - 1),
    }
    stats_df = counts_df.groupBy("column_no").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        percent(null_count, F.sum(frequency)).alias("null_pct"),
        F.max("length").alias("max_length"),
    )
    metadata_df = create_small_dataframe(
        counts_df.sparkSession,
        column_metadata,
        "column_no int, column_name string, data_type string",
    )
    return metadata_df.join(stats_df, "column_no", "left").fillna(0, list(count_exprs))


def _most_frequent_values(df: DataFrame, samples: int) -> DataFrame:
    """Return each column's most frequent values as strings, reusing the value-count shuffle."""
    order_by = [F.isnull("value"), F.desc("count"), F.col("value")]
    top_values_df = union_all(
        top_per_key(counts_df, ["column_no"], order_by, samples).selectExpr(
            "column_no", "string(value)"
        )
        for counts_df in _value_counts(df)
    )
    return top_values_df.groupBy("column_no").agg(
        F.sort_array(F.collect_list("value")).alias("examples")
    )


def _value(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(value), value)
    return value
