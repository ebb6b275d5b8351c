"""Business metrics, declared once and evaluated per period or over a trailing window."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.dates import period_start
from millrace.operators.shaping import explode_groupings

_AGGREGATES = {
    "count": F.count,
    "count_distinct": F.count_distinct,
    "sum": lambda value: F.coalesce(F.sum(value), F.lit(0)),
    "average": F.avg,
    "min": F.min,
    "max": F.max,
}
# Functions that roll up daily aggregates, for the methods that support re-aggregation.
_ROLLUP_AGGREGATES = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Metric:
    """An aggregate of a SQL expression, with an optional SQL filter condition."""

    name: str
    method: str
    expression: str = "1"
    where: str = "true"

    def __post_init__(self):
        if self.method not in _AGGREGATES:
            raise ValueError(f"{self.method!r} is not one of {', '.join(_AGGREGATES)}")

    def aggregate(self) -> Column:
        """Return the metric as an aliased aggregate expression. A sum over no rows is 0."""
        value = F.when(F.expr(self.where), F.expr(self.expression))
        return _AGGREGATES[self.method](value).alias(self.name)


@dataclass(frozen=True)
class DerivedMetric:
    """A SQL expression over previously declared metrics."""

    name: str
    expression: str


MetricDefinitions = Sequence[Metric | DerivedMetric]


def evaluate_by_period(
    df: DataFrame,
    metrics: MetricDefinitions,
    time_col: str,
    grains: Sequence[str],
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics for each ``grain``, ``period_start`` and dimension combination in the data."""
    periods = {grain: period_start(time_col, grain) for grain in grains}
    exploded_df = explode_groupings(df, periods, "grain", "period_start")
    grouped = exploded_df.groupBy("grain", "period_start", *dimensions)
    return _add_derived_metrics(
        grouped.agg(*(metric.aggregate() for metric in _get_base_metrics(metrics))),
        metrics,
    )


def evaluate_trailing(
    df: DataFrame,
    metrics: MetricDefinitions,
    time_col: str,
    days: int,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics over the ``days`` calendar days ending on each ``metric_date`` in the data.

    The window runs over daily aggregates, so even a heavily skewed dimension value contributes
    only one row per day.
    """
    base_metrics = _get_base_metrics(metrics)
    if unsupported := [
        metric.name
        for metric in base_metrics
        if metric.method not in _ROLLUP_AGGREGATES
    ]:
        raise ValueError(
            f"{unsupported} cannot be combined from daily figures; derive them instead"
        )
    by_day = df.groupBy(*dimensions, F.to_date(time_col).alias("metric_date"))
    daily_df = by_day.agg(*(metric.aggregate() for metric in base_metrics))
    date_window = Window.partitionBy(*dimensions).orderBy(F.unix_date("metric_date"))
    trailing_window = date_window.rangeBetween(1 - days, 0)
    rollups = {
        m.name: _ROLLUP_AGGREGATES[m.method](m.name).over(trailing_window)
        for m in base_metrics
    }
    return _add_derived_metrics(daily_df.withColumns(rollups), metrics)


def _get_base_metrics(metrics: MetricDefinitions) -> list[Metric]:
    return [metric for metric in metrics if isinstance(metric, Metric)]


def _add_derived_metrics(df: DataFrame, metrics: MetricDefinitions) -> DataFrame:
    for metric in metrics:
        if isinstance(metric, DerivedMetric):
            df = df.withColumn(metric.name, F.expr(metric.expression))
    return df
