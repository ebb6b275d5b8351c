"""Outlier detection by interquartile range (IQR) or standard deviations from the mean.

Bounds are a few scalars per column. They are computed up front and applied as literals, so no
join is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import real_number
from millrace.operators.quantiles import column_quantiles


@dataclass(frozen=True)
class Bounds:
    """A column's outlier bounds and underlying statistics; ``None`` if there are too few values."""

    column: str
    statistics: Mapping[str, float | None]
    lower: float | None = None
    upper: float | None = None

    def exceeded(self) -> Column:
        """Return a predicate for values strictly outside the bounds."""
        value = real_number(self.column)
        return (value < self.lower) | (value > self.upper)

    def kept(self, two_sided: bool = False) -> Column:
        """Return the trimming predicate: ``value < upper``, and ``value > lower`` if ``two_sided``."""
        value = real_number(self.column)
        return (value < self.upper) & (
            (value > self.lower) if two_sided else F.lit(True)
        )


def iqr_bounds(
    df: DataFrame, columns: Sequence[str], multiplier: float = 1.5
) -> list[Bounds]:
    """Compute per-column Tukey fences, ``multiplier`` IQRs beyond the exact quartiles."""

    def build_bounds(column: str, q1: float | None, q3: float | None) -> Bounds:
        if q1 is None:
            return Bounds(column, dict.fromkeys(["q1", "q3", "iqr"]))
        iqr = q3 - q1
        return Bounds(
            column,
            {"q1": q1, "q3": q3, "iqr": iqr},
            q1 - multiplier * iqr,
            q3 + multiplier * iqr,
        )

    quartiles = column_quantiles(df, columns, {"q1": 0.25, "q3": 0.75})
    return [build_bounds(column, *quartiles[column]) for column in columns]


def sigma_bounds(
    df: DataFrame, columns: Sequence[str], sigmas: float = 3
) -> list[Bounds]:
    """Compute per-column bounds, ``sigmas`` sample standard deviations from the mean."""

    def build_bounds(column: str, mean: float | None, stddev: float | None) -> Bounds:
        statistics = {"mean": mean, "stddev": stddev}
        if stddev is None:
            return Bounds(column, statistics)
        return Bounds(
            column, statistics, mean - sigmas * stddev, mean + sigmas * stddev
        )

    values = map(real_number, columns)
    moments = df.agg(
        *(F.struct(F.avg(value), F.stddev_samp(value)) for value in values)
    ).first()
    return [build_bounds(column, *stats) for column, stats in zip(columns, moments)]


def count_outliers(df: DataFrame, column_bounds: Sequence[Bounds]) -> DataFrame:
    """Return one row per ``measure`` with its statistics, bounds and outlier count."""

    def build_summary(bounds: Bounds) -> Column:
        stats = {
            **bounds.statistics,
            "lower_bound": bounds.lower,
            "upper_bound": bounds.upper,
        }
        return F.struct(
            F.lit(bounds.column).alias("measure"),
            *(F.lit(value).cast("double").alias(name) for name, value in stats.items()),
            F.count_if(bounds.exceeded()).alias("outliers"),
        )

    return df.agg(F.array(*map(build_summary, column_bounds)).alias("all")).select(
        F.inline("all")
    )
