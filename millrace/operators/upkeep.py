"""Incremental and snapshot materializations, which update a model's table instead of replacing it.

Both are idempotent for a given run date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.operators.history import HistoryTable, Strategy
from millrace.operators.incremental import IncrementalTable
from millrace.operators.merges import filter_newer_than_target
from millrace.sources.versioned import VersionedTable


class RunConfig(NamedTuple):
    """The run date of a build. ``full_refresh`` rebuilds incremental tables from scratch."""

    day: date
    full_refresh: bool = False


@dataclass(frozen=True)
class Incremental:
    """Upsert the model's rows by ``keys`` (delete+insert), or append them if there are no keys.

    If ``newer`` names a column, only rows above the target's high-water mark for it are loaded.
    ``on_schema_change`` is a policy supported by ``merges.evolve_schema``.
    """

    keys: Sequence[str] = ()
    newer: str | None = None
    on_schema_change: str = "ignore"

    def store(self, df: DataFrame, storage: VersionedTable, run: RunConfig) -> None:
        """Merge the rows into the table. The first run performs a full load."""
        table = IncrementalTable(storage, self.on_schema_change)
        if run.full_refresh or not table.loaded:
            table.full_refresh(df, run.day)
            return
        if self.newer is not None:
            df = filter_newer_than_target(df, table.read(), self.newer)
        if self.keys:
            table.delete_insert(df, self.keys, run.day)
        else:
            table.append(df, run.day)


@dataclass(frozen=True)
class Snapshot:
    """Materialize the model as a ``HistoryTable``. The model must produce one row per key."""

    keys: Sequence[str]
    strategy: Strategy
    close_missing: bool = False

    def store(self, df: DataFrame, storage: VersionedTable, run: RunConfig) -> None:
        """Record the changes. A full refresh preserves the history, since it cannot be rebuilt."""
        HistoryTable(storage, self.keys, self.close_missing).snapshot(
            df, self.strategy, run.day
        )


Materialization = Incremental | Snapshot
