"""Statistics for distribution charts: quantile bands, histograms, density curves and box plots."""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from millrace.execution import checkpoint_with_metrics, create_small_dataframe
from millrace.functions.numbers import (
    floor_divide,
    real_number,
    rounded_ratio,
    to_cents,
)
from millrace.operators.joins import join_null_safe
from millrace.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from millrace.operators.shaping import explode_matching_conditions

_MIN_DENSITY = 1e-30


def assign_quantile_bands(
    df: DataFrame, value_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add a ``band`` label by binning on equally spaced exact quantiles of all values.

    A value equal to a cut point falls in the lower band. The first band starts at 0, so negative
    values get no band, although they are included when computing the quantiles.
    """
    probabilities = {f"cut_{i}": i / len(labels) for i in range(1, len(labels))}
    cut_points = column_quantiles(df, [value_col], probabilities)[value_col]
    value = real_number(value_col)
    band_cases = [
        F.when(value <= cut_point, label)
        for cut_point, label in zip(cut_points, labels)
    ]
    return df.withColumn(
        "band", F.when(value >= 0, F.coalesce(*band_cases, F.lit(labels[-1])))
    )


def histogram(
    df: DataFrame, amount_col: str, bins: int, scopes: Mapping[str, Column]
) -> DataFrame:
    """Count rows in equal-width bins between each scope's min and max, including empty bins.

    Amounts are rounded to cents and binned with exact arithmetic, so a value on a bin edge
    always falls in the upper bin. The last bin also includes the maximum.
    """
    scoped = explode_matching_conditions(df, scopes, "scope").select(
        "scope", to_cents(amount_col).alias("x")
    )
    low, width = F.col("low"), F.col("width")
    range_aggs = [F.min("x").alias("low"), (F.max("x") - F.min("x")).alias("width")]
    ranges = checkpoint_with_metrics(scoped.groupBy("scope").agg(*range_aggs).dropna())

    position = floor_divide((F.col("x") - low) * bins, F.greatest(width, F.lit(1)))
    bin_no = (
        F.when(position == bins, bins - 1)
        .otherwise(position)
        .cast("int")
        .alias("bin_no")
    )
    with_ranges = scoped.join(ranges.for_join(), "scope")
    counts = with_ranges.groupBy("scope", bin_no).agg(F.count("*").alias("row_count"))

    all_bins = ranges.rows.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    scaled_edge = low.cast("decimal(20)") * bins + F.col("bin_no") * width
    edge = rounded_ratio(scaled_edge, F.lit(bins * 100), DecimalType(22, 4))
    filled = all_bins.join(counts, ["scope", "bin_no"], "left").fillna({"row_count": 0})
    return filled.select("scope", "bin_no", edge.alias("lower_edge"), "row_count")


def kernel_density(
    df: DataFrame, value_col: str, num_points: int = 200, margin: float = 3
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on an evenly spaced grid.

    The grid extends ``margin`` bandwidths beyond the min and max. Each distinct value is weighted
    by its count and evaluated only at the grid points it can affect in double precision. The
    result is empty if the column has fewer than two distinct values.
    """
    spark = df.sparkSession
    values = df.select(real_number(value_col).alias("x")).dropna()
    count, stddev, min_value, max_value = values.agg(
        F.count("x"), F.stddev_samp("x"), F.min("x"), F.max("x")
    ).first()
    if min_value == max_value:
        return create_small_dataframe(
            spark, [], "point_no int, grid_value double, density double"
        )

    bandwidth = stddev * count**-0.2
    start = min_value - margin * bandwidth
    step = (max_value + margin * bandwidth - start) / (num_points - 1)
    kernel_peak = 1 / (bandwidth * math.sqrt(math.tau))
    tolerance = _MIN_DENSITY * sys.float_info.epsilon
    cutoff_radius = bandwidth * math.sqrt(2 * math.log(max(kernel_peak / tolerance, 1)))

    x = F.col("x")
    grid_value = start + F.col("point_no") * step
    first_point = F.greatest(F.floor((x - cutoff_radius - start) / step), F.lit(0))
    last_point = F.least(
        F.ceil((x + cutoff_radius - start) / step), F.lit(num_points - 1)
    )
    distance = (grid_value - x) / bandwidth
    kernel_sum = F.sum(F.col("count") * F.exp(-0.5 * distance * distance))
    nearby_points = (
        values.groupBy("x")
        .count()
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
    )
    curve = nearby_points.groupBy("point_no").agg(
        (kernel_sum * (kernel_peak / count)).alias("density")
    )

    grid = spark.range(num_points, numPartitions=1).toDF("point_no")
    return grid.join(
        curve.filter(F.col("density") >= _MIN_DENSITY), "point_no", "left"
    ).select(
        F.col("point_no").cast("int"),
        grid_value.alias("grid_value"),
        F.coalesce("density", F.lit(0.0)).alias("density"),
    )


def box_plot_stats(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count per group.

    Whiskers end at the furthest values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    values = df.select(*group_cols, value_col).filter(
        real_number(value_col).isNotNull()
    )
    quartiles = checkpoint_with_metrics(exact_quantiles(values, value_col, group_cols))
    fence_offset = iqr_multiplier * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(value_col).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    with_quartiles = join_null_safe(values, quartiles.for_join(), group_cols)
    return with_quartiles.groupBy(*group_cols, *QUARTILES).agg(
        F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
        F.count_if(~is_inlier).alias("outliers"),
    )
