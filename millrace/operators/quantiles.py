"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module refines a
histogram instead: the first pass counts values in narrow bins and keeps the few that contain a
target rank, and later passes split only those until each holds a single value. This takes two
scans for millions of rows and three for trillions, and only counts are shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from millrace.execution import MeasuredCheckpoint, checkpoint, checkpoint_with_metrics
from millrace.functions.columns import any_of
from millrace.functions.numbers import real_number
from millrace.operators.joins import join_null_safe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# First-pass bins are logarithmic, so the data's scale need not be known; each spans about 0.4%.
_BINS_PER_LOG_UNIT = 256
_SPLITS = 100_000


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    interpolate: bool = True,
    splits: int = _SPLITS,
) -> DataFrame:
    """Return one row per group that has values, with a double column for each named probability.

    A quantile is the linearly interpolated value at position ``p * (n - 1)`` of the sorted values,
    or the lower observed value if ``interpolate`` is false. Null and NaN are ignored.
    Each refinement pass splits a bin into at most ``splits`` sub-bins.
    """
    values_df = _assign_bins(df, value_col, keys)
    bins_df = values_df.groupBy(*keys, "_cell").agg(*_range_aggregates())
    return _select_quantiles(
        values_df, bins_df, keys, probabilities, interpolate, splits
    )


def exact_summary(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, ``value_count``, ``mean``, sample ``stddev``, ``min_value`` and ``max_value``.

    The moments need no extra scan: the first pass computes them per bin, and the total variance is
    the within-bin plus the between-bin variance. Groups without values are omitted.
    """
    values_df = _assign_bins(df, value_col, keys)
    window = Window.partitionBy(*keys)
    bin_moments = F.sum("_value").alias("_sum"), F.var_pop("_value").alias("_variance")
    bins_df = checkpoint(
        values_df.groupBy(*keys, "_cell").agg(*_range_aggregates(), *bin_moments)
    )
    mean = F.sum("_sum").over(window) / F.sum("_rows").over(window)
    sum_of_squares = F.sum(F.expr("_rows * (_variance + pow(_sum / _rows - _mean, 2))"))
    grouped = bins_df.withColumn("_mean", mean).groupBy(*keys)
    moments_df = grouped.agg(
        F.sum("_rows").alias("value_count"),
        F.max("_mean").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("_rows") - 1)).alias("stddev"),
        F.min("_low").alias("min_value"),
        F.max("_high").alias("max_value"),
    )
    return join_null_safe(
        moments_df,
        _select_quantiles(values_df, bins_df, keys, QUARTILES, True, _SPLITS),
        keys,
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    interpolate: bool = True,
) -> dict[str, Row]:
    """Compute ungrouped quantiles of several columns in shared scans; null for an all-null column."""
    values_df = df.select(
        F.posexplode(F.array(*map(real_number, columns))).alias("at", "value")
    )
    quantiles_df = exact_quantiles(
        values_df, "value", ["at"], probabilities, interpolate
    )
    quantiles = {
        columns[index]: row
        for index, row in quantiles_df.select("at", F.struct(*probabilities)).collect()
    }
    return {
        column: quantiles.get(column, Row(**dict.fromkeys(probabilities)))
        for column in columns
    }


def _assign_bins(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    values_df = df.select(*keys, real_number(value_col).alias("_value")).dropna(
        subset=["_value"]
    )
    return values_df.withColumn("_cell", _cell(F.col("_value")))


def _select_quantiles(
    values_df: DataFrame,
    bins_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    interpolate: bool,
    splits: int,
) -> DataFrame:
    """Iteratively refine the histogram ``bins_df`` to find the quantiles of ``values_df``."""
    positions = {name: (F.col("_total") - 1) * p for name, p in probabilities.items()}
    has_target_rank = any_of(
        _contains_rank(F.floor(pos)) | _contains_rank(F.ceil(pos))
        for pos in positions.values()
    )

    target_bins_df = _rank_bins(
        bins_df.select(*keys, "_cell", "_low", "_high", "_rows"), keys
    ).filter(has_target_rank)
    while True:
        unresolved_count = F.when(F.col("_low") < F.col("_high"), F.col("_rows"))
        bins_checkpoint = checkpoint_with_metrics(
            target_bins_df, largest=F.max(unresolved_count)
        )
        target_bins_df = bins_checkpoint.rows
        max_unresolved_count = bins_checkpoint.figures["largest"]
        if max_unresolved_count is not None:
            target_bins_df = _split_ranges(
                values_df, keys, bins_checkpoint, splits
            ).filter(has_target_rank)
        if max_unresolved_count is None or max_unresolved_count <= splits:
            break
    return target_bins_df.groupBy(*keys).agg(
        *(_quantile(pos, interpolate).alias(name) for name, pos in positions.items())
    )


def _cell(value: Column) -> Column:
    """Return a bin ID based on the value's sign and log magnitude. Zero has its own bin."""
    magnitude = F.coalesce(F.rint(F.log(F.abs(value)) * _BINS_PER_LOG_UNIT), F.lit(0))
    return F.when(F.abs(value) == math.inf, value).otherwise(
        3 * magnitude + F.signum(value)
    )


def _rank_bins(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each initial bin's starting rank (``_before``) and its group's value count (``_total``)."""
    window = Window.partitionBy(*keys)
    start_rank = F.sum("_rows").over(window.orderBy("_low")) - F.col("_rows")
    return bins_df.withColumns(
        {"_before": start_rank, "_total": F.sum("_rows").over(window)}
    )


def _split_ranges(
    values_df: DataFrame,
    keys: Sequence[str],
    bins_checkpoint: MeasuredCheckpoint,
    splits: int,
) -> DataFrame:
    """Split each multi-value bin into equal-width sub-bins, or one per value if it has few rows."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    unresolved_df = bins_checkpoint.for_join().filter(low < high)
    matched_df = join_null_safe(values_df, unresolved_df, [*keys, "_cell"]).filter(
        value.between(low, high)
    )
    equal_width_bin = F.rint((value - low) / (high - low) * splits)
    sub_bin = (
        F.when(F.col("_rows") <= splits, value)
        .otherwise(equal_width_bin)
        .alias("_piece")
    )
    sub_bins_df = matched_df.groupBy(*keys, "_cell", "_total", "_before", sub_bin).agg(
        *_range_aggregates()
    )

    window = Window.partitionBy(*keys, "_before").orderBy("_low")
    start_rank = F.col("_before") + F.sum("_rows").over(window) - F.col("_rows")
    refined_df = sub_bins_df.withColumn("_before", start_rank).drop("_piece")
    return bins_checkpoint.rows.filter(low == high).unionByName(refined_df)


def _range_aggregates() -> list[Column]:
    low = F.min("_value").alias("_low")
    high = F.max("_value").alias("_high")
    return [low, high, F.count("*").alias("_rows")]


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))


def _quantile(position: Column, interpolate: bool) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    if not interpolate:
        return lower
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
