"""A merge-on-read table that holds the latest row for each key of a change stream."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.latest import latest_per_key
from millrace.operators.unions import union_all
from millrace.sources.buckets import BucketSpec
from millrace.sources.folders import Folder
from millrace.sources.parquet import read_parquet
from millrace.sources.versioned import VersionedTable


class ChangelogTable:
    """A table that keeps the latest change per key by ``order_by``, regardless of arrival order.

    Changes must have the given ``schema``, non-null keys and, for ``current``, a boolean ``deleted``
    column. Deletes are kept as tombstones, so a late-arriving older change cannot restore the key.

    Each batch writes only its net changes as a delta part. Deltas are compacted into the base part
    every ``compaction_interval`` batches, to avoid rewriting the table for each small batch. The
    compacted base is bucketed by key, so neither reads nor later compactions shuffle it. Set
    ``in_order`` if each batch is guaranteed to sort after all earlier ones: deltas then always
    supersede the base, which is scanned once instead of twice.
    """

    def __init__(
        self,
        storage: VersionedTable,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
        compaction_interval: int = 16,
        in_order: bool = False,
    ):
        self.storage = storage
        self._schema = schema
        self._keys = list(keys)
        self._order_by = order_by
        self._fold_every = compaction_interval
        self._in_order = in_order

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Upsert one batch of changes. Replaying a batch is idempotent."""
        self.storage.append(
            latest_per_key(changes_df, self._keys, self._order_by), label
        )
        if len(part_paths := list(self.storage.parts.values())) > self._fold_every:
            bucket_spec = self.buckets(part_paths)
            compacted_df = union_all(
                map(bucket_spec.arrange, self._winners(part_paths))
            )
            self.storage.replace(compacted_df, self.storage.label, bucket_spec)

    def latest(self, without: Collection[str] = ()) -> DataFrame:
        """Return the latest change per key, including deletes. Parts in ``without`` are skipped."""
        # List the parts only once, because the streaming writer may compact the table concurrently.
        part_paths = [
            path for name, path in self.storage.parts.items() if name not in without
        ]
        return union_all(self._winners(part_paths)) if part_paths else self._read([])

    def current(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        return self.latest().filter(~F.col("deleted")).drop("deleted")

    def buckets(self, part_paths: Collection[str]) -> BucketSpec:
        """Return the bucket spec for a base part with the combined size of the given parts."""
        total_bytes = sum(
            Folder(self.storage.spark, path).size() for path in part_paths
        )
        return BucketSpec.for_size(self._keys, total_bytes)

    def _read(self, part_paths: Sequence[str]) -> DataFrame:
        return read_parquet(self.storage.spark, *part_paths, schema=self._schema)

    def _winners(self, part_paths: Sequence[str]) -> list[DataFrame]:
        """Return the unchanged rows of the base (first) part and the latest row per changed key."""
        base_df = self.buckets(part_paths).read(
            self.storage.spark, part_paths[0], self._schema
        )
        if len(part_paths) == 1:
            return [base_df]
        candidates_df = self._read(part_paths[1:])
        changed_keys_df = candidates_df.select(self._keys)
        if not self._in_order:
            candidates_df = candidates_df.unionByName(
                base_df.join(changed_keys_df, self._keys, "left_semi")
            )
        unchanged_df = base_df.join(changed_keys_df, self._keys, "left_anti").select(
            base_df.columns
        )
        return [unchanged_df, latest_per_key(candidates_df, self._keys, self._order_by)]
