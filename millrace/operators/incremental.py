"""Incremental loads into a persisted table.

The initial load creates the table. Every load is atomic and writes only what its strategy requires:
appends add files, a time-range overwrite rewrites the affected months, and a keyed merge rewrites
either the whole table or the affected ID ranges.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.dates import timestamp_literal, period_start
from millrace.functions.numbers import floor_divide
from millrace.operators import merges
from millrace.operators.shaping import conform_to_schema
from millrace.sources.versioned import VersionedTable

Merge = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_SENTINEL_DATE = date(1900, 1, 1)
_MONTH_PREFIX = "month-"
_UNDATED_PARTITION = "undated"


def is_after_watermark(date_column: ColumnOrName, watermark: str | None) -> Column:
    """Return whether the date is after the ISO date ``watermark``, or non-null if there is none."""
    date_column = as_column(date_column)
    return (
        date_column.isNotNull()
        if watermark is None
        else date_column > date.fromisoformat(watermark)
    )


def list_batch_dates(
    df: DataFrame, date_column: ColumnOrName, after: str | None = None
) -> list[date]:
    """Return the sorted distinct dates in ``date_column`` later than the ISO date ``after``."""
    dates_df = (
        df.filter(is_after_watermark(date_column, after)).select(date_column).distinct()
    )
    return sorted(batch_date for (batch_date,) in dates_df.collect())


def iter_pending_batches(
    df: DataFrame, date_column: ColumnOrName, watermark: str | None
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each batch date after the ISO date ``watermark`` with its rows, oldest first.

    If there is no watermark and no batch, yield one empty batch with a sentinel date so that the
    target table is still created.
    """
    pending_dates = list_batch_dates(df, date_column, after=watermark)
    if not pending_dates and watermark is None:
        pending_dates = [_SENTINEL_DATE]
    for batch_date in pending_dates:
        yield batch_date, df.filter(as_column(date_column) == batch_date)


class IncrementalTable:
    """Incremental load strategies for a single table.

    ``run`` is the load date. It is committed with the data so that an interrupted sequence of loads
    can resume. ``on_schema_change`` is a ``merges.evolve_schema`` policy.

    With ``ids_per_part``, keyed merges range-partition the table on the first key column, which
    must be an integer, and rewrite only the affected partitions. This helps when changes are
    clustered, for example on recent IDs. Changes spread over all IDs affect every partition, in
    which case a full rewrite without the partitioning shuffle is cheaper.
    """

    def __init__(
        self,
        storage: VersionedTable,
        on_schema_change: str = "ignore",
        ids_per_part: int | None = None,
    ):
        self.storage = storage
        self._on_schema_change = on_schema_change
        self._ids_per_part = ids_per_part

    @property
    def loaded(self) -> bool:
        """Whether a batch other than the empty sentinel batch has been loaded."""
        return self.storage.exists() and self.storage.label != _label(_SENTINEL_DATE)

    def read(self) -> DataFrame:
        """Return the table as of the last completed load."""
        return self.storage.read()

    def full_refresh(self, source: DataFrame, run: date | None = None) -> None:
        """Replace the table's data and schema with those of the source."""
        self.storage.replace(source, _label(run))

    def append(self, source: DataFrame, run: date | None = None) -> None:
        """Insert all source rows, unless this run has already been committed."""
        if run is not None and self.storage.holds(_label(run)):
            return
        target, source = self._aligned(source)
        if self._stored_files_fit(source):
            self.storage.append(source, _label(run))
        else:
            self.storage.replace(target.unionByName(source), _label(run))

    def append_missing(
        self, source: DataFrame, keys: Sequence[str], run: date | None = None
    ) -> None:
        """Insert the source rows whose key is not yet in the table."""
        target, _ = self._aligned(source)
        self.append(merges.without_keys_of(source, target, keys), run)

    def append_newer(
        self, source: DataFrame, time_column: str, run: date | None = None
    ) -> None:
        """Insert the source rows that are newer than every existing row."""
        target, _ = self._aligned(source)
        self.append(merges.filter_newer_than_target(source, target, time_column), run)

    def upsert(
        self,
        source: DataFrame,
        keys: Sequence[str],
        update: Sequence[str] | None = None,
        run: date | None = None,
    ) -> None:
        """Update matched rows and insert unmatched rows. Duplicate source keys fail the load."""
        self._merge(source, keys, partial(merges.upsert, update=update), run)

    def delete_insert(
        self, source: DataFrame, keys: Sequence[str], run: date | None = None
    ) -> None:
        """Delete existing rows whose key is in the source, then insert all source rows."""
        self._merge(source, keys, merges.delete_insert, run)

    def apply_changes(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        is_delete: Column,
        run: date | None = None,
    ) -> None:
        """Replace the rows of each changed key, or remove them if any of its changes is a delete.

        An empty change set leaves an existing table untouched.
        """
        if self.storage.exists() and changes.isEmpty():
            return
        self._merge(
            changes, keys, partial(merges.apply_changes, is_delete=is_delete), run
        )

    def overwrite_since(
        self,
        source: DataFrame,
        time_column: str,
        start_date: date,
        run: date | None = None,
    ) -> None:
        """Overwrite rows on or after ``start_date``. The initial load takes all source rows.

        The table is partitioned by month, and earlier months are not read.
        """
        target, output_df = self._aligned(source)
        retained_partitions = [
            partition
            for partition in self.storage.parts
            if _ends_before(partition, start_date)
        ]
        if self.loaded:
            target, retained_partitions = self._outside(retained_partitions, target)
            output_df = merges.insert_overwrite(
                target, output_df, F.col(time_column) >= timestamp_literal(start_date)
            )
        month_partition = F.concat(
            F.lit(_MONTH_PREFIX), period_start(time_column, "month").cast("string")
        )
        self._store_in_parts(
            output_df,
            F.coalesce(month_partition, F.lit(_UNDATED_PARTITION)),
            retained_partitions,
            run,
        )

    def _merge(
        self, source: DataFrame, keys: Sequence[str], merge_fn: Merge, run: date | None
    ) -> None:
        target, source = self._aligned(source)
        if self._ids_per_part is None:
            self.storage.replace(merge_fn(target, source, keys), _label(run))
            return
        prefix = f"ids-{self._ids_per_part}-"
        id_range = floor_divide(F.coalesce(keys[0], F.lit(0)), self._ids_per_part)
        partition_expr = F.concat(F.lit(prefix), id_range.cast("string"))
        affected_partitions = {
            name for (name,) in source.select(partition_expr).distinct().collect()
        }
        range_partitions = {
            name for name in self.storage.parts if name.startswith(prefix)
        }
        # Rows written under a different partitioning scheme may belong to any ID range.
        unaffected_partitions = (
            range_partitions - affected_partitions
            if range_partitions == set(self.storage.parts)
            else []
        )
        target, retained_partitions = self._outside(unaffected_partitions, target)
        self._store_in_parts(
            merge_fn(target, source, keys), partition_expr, retained_partitions, run
        )

    def _outside(
        self, partitions: Iterable[str], target: DataFrame
    ) -> tuple[DataFrame, set[str]]:
        """Return the rows to rewrite and the partitions to retain.

        ``partitions`` are retained only if their files are compatible with the target schema.
        """
        retained_partitions = set(partitions)
        if not retained_partitions or not self._stored_files_fit(target):
            return target, set()
        return (
            conform_to_schema(
                self.storage.read(self.storage.parts.keys() - retained_partitions),
                target.schema,
            ),
            retained_partitions,
        )

    def _store_in_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        retained_partitions: Iterable[str],
        run: date | None,
    ) -> None:
        rebalanced_df = df.withColumn("_part", partition_expr).hint(
            "rebalance", "_part"
        )
        self.storage.replace_parts(
            rebalanced_df,
            "_part",
            self.storage.parts.keys() - retained_partitions,
            _label(run),
        )

    def _aligned(self, source: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the target and source, both conformed to the evolved table schema."""
        target = self.storage.read() if self.storage.exists() else source.limit(0)
        schema = merges.evolve_schema(
            target.schema, source.schema, self._on_schema_change
        )
        return conform_to_schema(target, schema), conform_to_schema(source, schema)

    def _stored_files_fit(self, df: DataFrame) -> bool:
        """Return whether the existing files are compatible with the schema of ``df``.

        Added columns are read as null, but dropped or retyped columns require a rewrite.
        """
        return not self.storage.exists() or set(self.storage.read([]).dtypes) <= set(
            df.dtypes
        )


def _ends_before(partition: str, start_date: date) -> bool:
    """Return whether a partition is known to have no rows on or after ``start_date``."""
    return partition == _UNDATED_PARTITION or (
        partition.startswith(_MONTH_PREFIX)
        and partition < f"{_MONTH_PREFIX}{start_date:%Y-%m}"
    )


def _label(run: date | None) -> str | None:
    return None if run is None else run.isoformat()
