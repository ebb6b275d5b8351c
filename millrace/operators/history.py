"""Type 2 slowly changing dimensions (SCD2): one row per key version, with a validity interval."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_of, any_of, is_true
from millrace.functions.dates import format_seconds, timestamp_literal
from millrace.functions.strings import hash_key
from millrace.operators.merges import evolve_schema
from millrace.operators.shaping import conform_to_schema
from millrace.sources.versioned import VersionedTable

_OPEN_PARTITION = "open"


@dataclass(frozen=True)
class ByTimestamp:
    """Open a new version at the source's modification time whenever that time advances."""

    modified: str

    def opens_at(self, as_of: Column) -> Column:
        """Return the ``valid_from`` expression for a new version."""
        return F.col(self.modified)

    def changed(
        self, old: Column, new: Column, target_columns: Sequence[str]
    ) -> Column:
        """Return whether the source row ``new`` supersedes the open version ``old``."""
        return old["valid_from"] < new["valid_from"]


@dataclass(frozen=True)
class ByComparison:
    """Open a new version whenever a checked column changes. Column names are case-insensitive.

    The version starts at the time in the ``modified`` column, or at the run time if none is set.
    Checking a column that is not yet in the history creates a new version for every source row.
    """

    checked: Sequence[str]
    modified: str | None = None

    def opens_at(self, as_of: Column) -> Column:
        """Return the ``valid_from`` expression for a new version."""
        return as_of if self.modified is None else F.col(self.modified)

    def changed(
        self, old: Column, new: Column, target_columns: Sequence[str]
    ) -> Column:
        """Return whether the source row ``new`` supersedes the open version ``old``."""
        if not set(map(str.lower, self.checked)) <= set(map(str.lower, target_columns)):
            return F.lit(True)
        return any_of(~old[name].eqNullSafe(new[name]) for name in self.checked)


Strategy = ByTimestamp | ByComparison


def merge_scd2(
    open_versions: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    strategy: Strategy,
    as_of: date | datetime,
    close_missing: bool = False,
) -> DataFrame:
    """Return the previously open versions, closing those that ended, plus any new versions.

    The source must have one row per key, so a single one-to-one join is enough. With
    ``close_missing``, a key absent from the source is closed at ``as_of`` and gets a new version if
    it reappears. ``scd_id`` identifies a version by its key and ``valid_from``.
    """
    run_time = timestamp_literal(as_of) if isinstance(as_of, datetime) else F.lit(as_of)
    incoming_df = source.withColumn("valid_from", strategy.opens_at(run_time))
    time_type = incoming_df.schema["valid_from"].dataType
    incoming_df = incoming_df.withColumn("valid_to", F.lit(None).cast(time_type))
    existing_df = (
        incoming_df.limit(0) if open_versions is None else open_versions.drop("scd_id")
    )
    schema = evolve_schema(existing_df.schema, incoming_df.schema, "append_new_columns")

    old, new = F.col("old"), F.col("new")
    old_df = conform_to_schema(existing_df, schema).select(F.struct("*").alias("old"))
    new_df = conform_to_schema(incoming_df, schema).select(F.struct("*").alias("new"))
    joined_df = old_df.join(
        new_df, all_of(old[key].eqNullSafe(new[key]) for key in keys), "full"
    )

    is_new_version = new.isNotNull() & (
        old.isNull() | is_true(strategy.changed(old, new, existing_df.columns))
    )
    is_deleted = new.isNull() & F.lit(close_missing)
    valid_to = F.when(is_new_version, new["valid_from"]).when(
        is_deleted, run_time.cast(time_type)
    )
    versions = F.array(old.withField("valid_to", valid_to), F.when(is_new_version, new))
    return (
        joined_df.select(F.explode(versions).alias("version"))
        .filter(F.isnotnull("version"))
        .select("version.*")
        .withColumn("scd_id", hash_key(*keys, format_seconds("valid_from")))
    )


class HistoryTable:
    """A persisted SCD2 table.

    Closed versions are immutable, so snapshots write them once and never re-read them. The cost of
    a snapshot depends on the number of open versions, not on the size of the history.
    """

    def __init__(
        self, storage: VersionedTable, keys: Sequence[str], close_missing: bool = False
    ):
        self.storage = storage
        self._keys = keys
        self._close_missing = close_missing

    def read(self) -> DataFrame:
        """Return all versions. Open versions have a null ``valid_to``."""
        return self.storage.read()

    def snapshot(
        self, source: DataFrame, strategy: Strategy, as_of: date | datetime
    ) -> None:
        """Compare the source (one row per key) with the open versions and record the changes."""
        open_versions = (
            self.storage.read([_OPEN_PARTITION]) if self.storage.exists() else None
        )
        merged_df = merge_scd2(
            open_versions, source, self._keys, strategy, as_of, self._close_missing
        )
        partition_expr = F.when(F.isnull("valid_to"), _OPEN_PARTITION).otherwise(
            f"closed-{uuid.uuid4().hex}"
        )
        partitioned_df = merged_df.withColumn("_part", partition_expr)
        self.storage.replace_parts(
            partitioned_df, "_part", [_OPEN_PARTITION], as_of.isoformat()
        )
