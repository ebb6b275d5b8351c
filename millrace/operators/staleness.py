"""Detect stale models automatically and rebuild only those.

Each model stores a record of its last successful build: a hash of its revision and inputs, and a
fingerprint of its output rows. The model is rebuilt when that hash changes. If the rebuild produces
the same rows, downstream models are not rebuilt.

A build is recorded only after the model's tests pass, so a failed or interrupted run can be retried
and resumes with the remaining models.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import run_concurrently
from millrace.operators.dependencies import ModelSelection
from millrace.operators.models import (
    BuildOutcome,
    Model,
    build_and_test_models,
    resolve_dependencies,
    validate_run_date,
)
from millrace.operators.upkeep import RunConfig
from millrace.sources.cursor import Cursor
from millrace.sources.json_files import TIMESTAMP_FORMAT_OPTIONS
from millrace.workspace import Workspace


class RefreshResult(NamedTuple):
    """The action taken for a model, and the ``outcome`` of the build that produced its table.

    ``action`` is ``kept`` (not rebuilt), ``changed`` or ``same`` (rebuilt with different or
    identical rows), ``failed`` (tests failed), or ``held_back`` (skipped after an upstream failure).
    """

    action: str
    outcome: BuildOutcome


def fingerprint(rows: DataFrame) -> str:
    """Hash the schema and all rows, including duplicates, independently of row order.

    Requires a single scan, in which each task sums two 64-bit hashes of its rows.
    """
    row_json = F.to_json(F.struct("*"), TIMESTAMP_FORMAT_OPTIONS | {"timeZone": "UTC"})
    hashes = [F.xxhash64(F.lit(seed), "text").cast("decimal(20)") for seed in range(2)]
    totals = (
        rows.select(row_json.alias("text"))
        .agg(F.count("*"), *map(F.sum, hashes))
        .first()
    )
    return _digest(rows.dtypes, *map(str, totals))


def build_stale(
    workspace: Workspace,
    sources: Mapping[str, DataFrame],
    models: Sequence[Model],
    versions: Mapping[str, str] | None = None,
    run: RunConfig | None = None,
) -> list[RefreshResult]:
    """Build and test models whose inputs, ``revision`` or table changed since the recorded build.

    Each source is scanned to compute its fingerprint, unless ``versions`` provides a version string
    that changes whenever its rows do, such as its last delivery date. Models must depend only on
    their inputs: one that uses the current time is not rebuilt as time passes. A full refresh
    rebuilds every model. An append-only model loads one version of its input per run date; further
    changes on that date are deferred to the next run date.
    """
    graph = resolve_dependencies(models, sources)
    models_by_name = {model.name: model for model in models}
    validate_run_date(workspace, models, run)
    source_names = {
        name for model in models for name in model.inputs
    } - models_by_name.keys()
    fingerprints = {
        name: version
        for name, version in (versions or {}).items()
        if name in source_names
    }
    unversioned = sorted(source_names - fingerprints.keys())
    fingerprints.update(
        zip(
            unversioned,
            run_concurrently(
                workspace.spark, fingerprint, map(sources.get, unversioned)
            ),
        )
    )

    results, full_refresh = {}, run is not None and run.full_refresh
    for level in graph.by_level():
        ready = [
            name
            for name in level
            if fingerprints.keys() >= set(models_by_name[name].inputs)
        ]
        records = {
            name: _BuildRecord(workspace, models_by_name[name], fingerprints)
            for name in ready
        }
        stale = [
            name for name in ready if full_refresh or not records[name].is_current()
        ]
        for name in (name for name in stale if models_by_name[name].upkeep):
            records[name].begin(run.day)
        for name in level:
            results[name] = RefreshResult("held_back", BuildOutcome(name, "skipped"))
        for name in records.keys() - set(stale):
            results[name] = RefreshResult("kept", records[name].outcome)
        if stale:
            outcomes = build_and_test_models(
                workspace, sources, models, ModelSelection(stale), run=run
            )
            builds = [(records[outcome.model_name], outcome) for outcome in outcomes]
            build_results = run_concurrently(
                workspace.spark, lambda build: _BuildRecord.renew(*build), builds
            )
            results |= {result.outcome.model_name: result for result in build_results}
        succeeded = [name for name in ready if results[name].action != "failed"]
        fingerprints |= {name: records[name].content for name in succeeded}
    return list(results.values())


class _BuildRecord:
    """A model's last successful build, compared with the current ``fingerprints`` of its inputs."""

    def __init__(
        self, workspace: Workspace, model: Model, fingerprints: Mapping[str, str]
    ):
        self._cursor = Cursor(
            workspace.spark, workspace.position(f"models/{model.name}")
        )
        self._table = workspace.table(model.name) if model.stored else None
        self._recipe = _digest(
            model.revision, [(name, fingerprints[name]) for name in model.inputs]
        )
        self._saved = json.loads(self._cursor.load() or "{}")
        self._found = self._state()

    @property
    def content(self) -> str:
        """The table's fingerprint, or the hash of the revision and inputs if not materialized."""
        return self._saved["content"]

    @property
    def outcome(self) -> BuildOutcome:
        """The outcome of the recorded build and its tests."""
        return BuildOutcome(*self._saved["outcome"])

    def is_current(self) -> bool:
        """Return whether the revision, inputs and table are unchanged since the recorded build."""
        return self._saved.get("state") == self._found

    def begin(self, run_date: date) -> None:
        """Record a run date's first inputs, to distinguish a retry from a build with new inputs."""
        if self._saved.get("begun_on") != run_date.isoformat():
            self._save(begun_on=run_date.isoformat(), begun_with=self._recipe)

    def renew(self, outcome: BuildOutcome) -> RefreshResult:
        """Record a completed build, unless it failed, and return the refresh result."""
        if outcome.status == "fail":
            return RefreshResult("failed", outcome)
        content_hash = fingerprint(self._table.read()) if self._table else self._recipe
        action = "same" if content_hash == self._saved.get("content") else "changed"
        state = self._state()
        if (
            state == self._found
            and self._saved.get("begun_with", self._recipe) != self._recipe
        ):
            # The table was already loaded for this run date, so the model stays stale.
            state = self._saved.get("state")
        self._save(state=state, content=content_hash, outcome=outcome)
        return RefreshResult(action, outcome)

    def _save(self, **fields: object) -> None:
        self._saved |= fields
        self._cursor.save(json.dumps(self._saved))

    def _state(self) -> str:
        return _digest(self._recipe, self._table.parts if self._table else None)


def _digest(*values: object) -> str:
    return hashlib.sha256(json.dumps(values).encode()).hexdigest()
