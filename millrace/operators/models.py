"""Models: Python functions that transform input tables into a table, built in dependency order.

Models may be listed in any order. The DAG is built level by level, and models in the same level
run concurrently. Invalid declarations are rejected before anything is written.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.execution import run_concurrently
from millrace.operators.data_tests import (
    DataTest,
    DataTestError,
    failed,
    require_passed,
    run_tests,
)
from millrace.operators.dependencies import (
    DependencyGraph,
    DependencyError,
    ModelSelection,
)
from millrace.operators.upkeep import RunConfig, Materialization
from millrace.sources.catalog import publish_view, serve_table
from millrace.sources.folders import Folder
from millrace.sources.parquet import read_table, table_path
from millrace.workspace import Workspace


@dataclass(frozen=True)
class Model:
    """A transformation whose ``build`` receives the sources or models named in ``inputs``, in order.

    A model that is not ``stored`` is inlined into each model that reads it. A stored model
    overwrites its table, unless ``upkeep`` sets a materialization that maintains it across runs.
    Increment ``revision`` when the code or tests change, so that ``build_stale`` rebuilds it.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    stored: bool = True
    tests: Sequence[DataTest] = ()
    upkeep: Materialization | None = None
    revision: int = 1

    def __post_init__(self):
        if self.upkeep and not self.stored:
            raise ValueError(
                f"{self.name} is not stored, so it has no table to keep up"
            )


class BuildOutcome(NamedTuple):
    """A model's build result, with status ``pass``, ``warn``, ``fail`` or ``skipped``.

    Skipped models have no counts, and models that are not stored have no row count.
    """

    model_name: str
    status: str
    row_count: int | None = None
    failures: int | None = None


def resolve_dependencies(
    models: Sequence[Model], sources: Collection[str]
) -> DependencyGraph:
    """Build the dependency graph from the models and the source table names."""
    return DependencyGraph([(model.name, model.inputs) for model in models], sources)


def read_sources(
    spark: SparkSession, data_dir: str, models: Sequence[Model]
) -> dict[str, DataFrame]:
    """Read the models' source tables from ``data_dir``, skipping any that do not exist."""
    required = {name for model in models for name in model.inputs} - {
        model.name for model in models
    }
    existing = [
        name
        for name in required
        if Folder(spark, table_path(data_dir, name)).holds(".")
    ]
    return {name: read_table(spark, data_dir, name) for name in existing}


def build_models(
    workspace: Workspace, sources: Mapping[str, DataFrame], models: Sequence[Model]
) -> dict[str, DataFrame]:
    """Build or rebuild the models, publish them, and return the published DataFrames by name.

    Stored models become tables in the workspace's schema, and the rest become session views. Each
    table is staged and tested before its catalog entry is switched over. If the write or a test
    fails, the build stops and readers continue to see the previous table.
    """
    levels = resolve_dependencies(models, sources).by_level()
    models_by_name = _index_by_name(models)
    validate_run_date(workspace, models, None)
    dataframes = dict(sources)
    schema = workspace.schema

    def publish_model(name: str) -> DataFrame:
        model = models_by_name[name]
        df = model.build(*(dataframes[parent] for parent in model.inputs))
        if not model.stored:
            require_passed(run_tests(df, model.tests))
            return publish_view(df, name)
        table = workspace.table(name)
        table.replace(df)
        require_passed(run_tests(table.read(), model.tests))
        return serve_table(table, f"{schema}.{name}")

    for names in levels:
        dataframes.update(
            zip(names, run_concurrently(workspace.spark, publish_model, names))
        )
    return {name: dataframes[name] for name in models_by_name}


def build_and_test_models(
    workspace: Workspace,
    sources: Mapping[str, DataFrame],
    models: Sequence[Model],
    selection: ModelSelection = ModelSelection(),
    label: str | None = None,
    run: RunConfig | None = None,
) -> list[BuildOutcome]:
    """Write and test the selected models under ``label``, skipping those downstream of a failure.

    A model that fails its tests is still stored for inspection. Downstream models are neither
    computed nor written, so they keep their previous tables. Warnings do not block anything.
    Unselected tables are read from storage, and must exist if a selected model depends on them.

    Models with an ``upkeep`` materialization require ``run`` and are labelled with its date. The
    date may equal that of their last run, which reruns it, but cannot be earlier.
    """
    graph = resolve_dependencies(models, sources)
    models_by_name = _index_by_name(models)
    selected = graph.selected(selection)
    inlined = {model.name for model in models if not model.stored}
    required = sorted(graph.read_by(selected, through=inlined) - inlined)
    if missing := ", ".join(
        name for name in required if not workspace.table(name).exists()
    ):
        raise DependencyError(f"needed, but neither stored nor selected: {missing}")
    validate_run_date(
        workspace, [models_by_name[name] for name in sorted(selected)], run
    )

    def compute_model(model: Model) -> DataFrame:
        return model.build(*map(get_dataframe, model.inputs))

    @cache
    def get_dataframe(name: str) -> DataFrame:
        if name not in models_by_name:
            return sources[name]
        return (
            compute_model(models_by_name[name])
            if name in inlined
            else workspace.table(name).read()
        )

    def build_model(name: str) -> BuildOutcome:
        if name in blocked:
            return BuildOutcome(name, "skipped")
        model = models_by_name[name]
        if model.upkeep:
            model.upkeep.store(compute_model(model), workspace.table(name), run)
        elif model.stored:
            workspace.table(name).replace(compute_model(model), label)
        return _run_model_tests(model, get_dataframe(name))

    blocked, outcomes = set(), []
    for names in graph.by_level():
        blocked |= {
            name for name in names if blocked.intersection(models_by_name[name].inputs)
        }
        level_outcomes = run_concurrently(
            workspace.spark, build_model, [name for name in names if name in selected]
        )
        blocked |= {
            outcome.model_name for outcome in level_outcomes if outcome.status == "fail"
        }
        outcomes += level_outcomes
    return outcomes


def require_tests_passed(outcomes: Sequence[BuildOutcome]) -> None:
    """Raise ``DataTestError`` if any model failed its tests."""
    if failed_models := ", ".join(
        outcome.model_name for outcome in outcomes if outcome.status == "fail"
    ):
        raise DataTestError(f"data tests failed on {failed_models}")


def validate_run_date(
    workspace: Workspace, models: Sequence[Model], run: RunConfig | None
) -> None:
    """Raise if a model sets ``upkeep`` and the run date is missing or earlier than its last run."""
    for model in (model for model in models if model.upkeep):
        if run is None:
            raise DependencyError(
                f"{model.name} is kept from run to run, and needs a run date"
            )
        if (
            last_run_date := workspace.table(model.name).label or ""
        ) > run.day.isoformat():
            raise DependencyError(
                f"{model.name} is at {last_run_date}, and cannot go back to {run.day}"
            )


def _index_by_name(models: Sequence[Model]) -> dict[str, Model]:
    return {model.name: model for model in models}


def _run_model_tests(model: Model, df: DataFrame) -> BuildOutcome:
    results = run_tests(df, model.tests)
    has_warnings = any(result.status == "warn" for result in results)
    status = "fail" if failed(results) else "warn" if has_warnings else "pass"
    row_count = df.count() if model.stored else None
    return BuildOutcome(
        model.name, status, row_count, sum(result.failures or 0 for result in results)
    )
