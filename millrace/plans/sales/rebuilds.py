"""A DAG of order count models in which each run rebuilds only the models affected by a change."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import run_concurrently, create_small_dataframe
from millrace.operators.dependencies import ModelSelection
from millrace.operators.joins import Lookup, denormalize
from millrace.operators.models import (
    Model,
    build_and_test_models,
    resolve_dependencies,
    read_sources,
    require_tests_passed,
)
from millrace.operators.staleness import build_stale
from millrace.operators.unions import union_superset
from millrace.workspace import Workspace

_COUNT_COLUMN = "order_count"
_REPORT_SCHEMA = "model_name string, build_level int, last_run int, row_count bigint, order_total bigint"
_REFRESH_SCHEMA = (
    "model_name string, status string, row_count bigint, failures bigint, action string"
)


def _join_customer_segments(sales: DataFrame, clients: DataFrame) -> DataFrame:
    segments = clients.select("c_custkey", "c_mktsegment")
    return denormalize(sales, Lookup(segments, {"o_custkey": "c_custkey"}, "inner"))


def _count_by_segment(matched: DataFrame) -> DataFrame:
    return matched.groupBy("c_mktsegment").agg(F.count("*").alias(_COUNT_COLUMN))


def _count_by_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.to_date("o_orderdate").alias("day")).agg(
        F.count("*").alias(_COUNT_COLUMN)
    )


def _count_by_month(days: DataFrame) -> DataFrame:
    grouped = days.groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
    return grouped.agg(F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN))


ORDER_MODELS = (
    Model(
        "all_totals", lambda *totals: union_superset(totals), ["by_segment", "by_month"]
    ),
    Model("by_month", _count_by_month, ["days"]),
    Model("by_segment", _count_by_segment, ["matched"]),
    Model("clients", lambda customer: customer, ["customer"]),
    Model("days", _count_by_day, ["sales"]),
    Model("matched", _join_customer_segments, ["sales", "clients"], stored=False),
    Model("sales", lambda orders: orders, ["orders"]),
)


def downstream_model_rebuild(
    spark: SparkSession,
    sources: str | Mapping[str, DataFrame],
    output_dir: str,
    changed: Sequence[str] = (),
    exclude: Sequence[str] = (),
    depth: int | None = None,
    upstream: bool = False,
    models: Sequence[Model] = ORDER_MODELS,
) -> DataFrame:
    """Rebuild the ``changed`` models and their downstream models, or all models if none are given.

    ``sources`` is a data directory or a mapping of table names to DataFrames. ``depth`` limits the
    downstream traversal, and ``upstream`` also selects the dependencies of the changed models.
    Models in ``exclude``, like other unselected models, keep their existing tables, which
    downstream models then read. A failed data test fails the run after all unblocked models are
    built.

    Returns one row per materialized model: its DAG level, the run that last wrote it, its row count
    and the sum of its ``order_count`` column, if present.
    """
    workspace = Workspace(spark, output_dir)
    if isinstance(sources, str):
        sources = read_sources(spark, sources, models)
    levels = resolve_dependencies(models, sources).level
    tables = {
        model.name: workspace.table(model.name) for model in models if model.stored
    }
    run_id = max((int(table.label or 0) for table in tables.values()), default=0) + 1
    selection = ModelSelection(
        changed, downstream=True, upstream=upstream, depth=depth, exclude=exclude
    )
    require_tests_passed(
        build_and_test_models(workspace, sources, models, selection, str(run_id))
    )

    def summarize_model(name: str) -> tuple:
        if not tables[name].exists():
            return name, levels[name], None, None, None
        df = tables[name].read()
        order_total = (
            F.sum(_COUNT_COLUMN) if _COUNT_COLUMN in df.columns else F.lit(None)
        )
        metrics = df.agg(F.count("*"), order_total).first()
        return name, levels[name], int(tables[name].label or 0), *metrics

    return create_small_dataframe(
        spark, run_concurrently(spark, summarize_model, tables), _REPORT_SCHEMA
    )


def stale_model_rebuild(
    spark: SparkSession,
    sources: str | Mapping[str, DataFrame],
    output_dir: str,
    versions: Mapping[str, str] | None = None,
    models: Sequence[Model] = ORDER_MODELS,
) -> DataFrame:
    """Detect changed sources and rebuild only the models whose input data has changed.

    ``sources`` is a data directory or a mapping of table names to DataFrames. Each source is
    scanned once, unless ``versions`` supplies a version string that changes with its data. A failed
    data test fails the run, and the next run retries that model and the models it blocked.

    Returns each model's test status, row count and ``action``: ``kept`` (not rebuilt),
    ``changed`` (rebuilt with different rows) or ``same`` (rebuilt with identical rows).
    """
    if isinstance(sources, str):
        sources = read_sources(spark, sources, models)
    refreshes = build_stale(Workspace(spark, output_dir), sources, models, versions)
    require_tests_passed([refresh.outcome for refresh in refreshes])
    return create_small_dataframe(
        spark, [(*outcome, action) for action, outcome in refreshes], _REFRESH_SCHEMA
    )
