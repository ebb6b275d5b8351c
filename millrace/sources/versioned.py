"""A versioned Parquet table that can be safely overwritten by a query that reads from it.

Spark cannot overwrite files that it is reading, and a failed overwrite leaves a partial table.
Each write therefore goes to a new version directory and commits a manifest listing the directories
that make up the table. Readers use the latest manifest; a failed write never creates one.

A single writer is assumed. It deletes only the expired directories that it created;
``unused_folders`` lists those left by earlier runs.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.buckets import BucketSpec
from millrace.sources.folders import Folder
from millrace.sources.parquet import read_parquet, write_parquet

_MANIFEST_FILE = "_contents.json"
_PARTITION_COLUMN = "table_part"


@dataclass(frozen=True)
class _Manifest:
    schema: dict
    parts: dict[str, str]
    label: str | None


class VersionedTable:
    """A table made of named parts that can be added or replaced independently.

    A write may have a ``label``, such as a run date or micro-batch ID. It is committed atomically
    with the data, so a retry can detect that the write already succeeded. The last
    ``keep_versions`` versions remain readable for in-flight queries.
    """

    def __init__(self, spark: SparkSession, path: str, keep_versions: int = 10):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._keep_versions = keep_versions

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._contents() is not None

    @property
    def label(self) -> str | None:
        """The label of the latest commit."""
        manifest = self._contents()
        return manifest.label if manifest else None

    @property
    def parts(self) -> dict[str, str]:
        """A mapping of part names to locations, oldest first."""
        return {
            name: f"{self._folder.uri}/{path}" for name, path in self._parts().items()
        }

    @property
    def schema(self) -> StructType:
        """The table schema as of the latest commit."""
        return StructType.fromJson(self._written().schema)

    def holds(self, label: str) -> bool:
        """Return whether ``label`` matches the latest commit or an appended part."""
        manifest = self._contents()
        return manifest is not None and (
            label == manifest.label or label in manifest.parts
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``parts``. Unknown parts are ignored."""
        manifest = self._written()
        part_names = (
            manifest.parts if parts is None else manifest.parts.keys() & set(parts)
        )
        paths = sorted(
            f"{self._folder.uri}/{manifest.parts[name]}" for name in part_names
        )
        return read_parquet(
            self.spark, *paths, schema=StructType.fromJson(manifest.schema)
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else read_parquet(self.spark, schema=schema)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        """Overwrite the table. With ``bucket_spec``, ``rows`` should be partitioned to match it."""
        self._write(
            rows,
            label,
            kept={},
            save=bucket_spec.write if bucket_spec else write_parquet,
        )

    def replace_if(self, rows: DataFrame, check: Callable[[DataFrame], None]) -> None:
        """Overwrite the table with ``rows``, unless ``check`` raises on the staged data."""
        self._write(rows, None, kept={}, check=check)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` as a part named ``label``, unless the table already has that label.

        The table adopts the schema of ``rows``; new columns are null for existing rows.
        """
        if label is None or not self.holds(label):
            self._write(rows, label, kept=self._parts())

    def replace_parts(
        self,
        rows: DataFrame,
        partition_col: str,
        dropping: Iterable[str],
        label: str | None = None,
    ) -> None:
        """Drop the parts in ``dropping`` and overwrite the parts present in ``rows``.

        ``partition_col`` holds each row's part name and is not stored. Its values must be numbers,
        dates or simple strings that need no path escaping.
        """
        dropped_parts = set(dropping)
        retained_parts = {
            name: path
            for name, path in self._parts().items()
            if name not in dropped_parts
        }
        self._write(rows, label, retained_parts, partition_col)

    def unused_folders(self) -> list[str]:
        """List directories that no retained version references, for a retention job to delete."""
        in_use = self._folders_in_use()
        return [
            f"{self._folder.uri}/{name}"
            for name in self._versions()
            if name not in in_use
        ]

    def _write(
        self,
        rows: DataFrame,
        label: str | None,
        kept: dict[str, str],
        partition_col: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        save: Callable[[DataFrame, str], None] = write_parquet,
    ) -> None:
        version = f"{max(map(int, self._versions()), default=0) + 1:08d}"
        data_path = f"{self._folder.make(version)}/rows"
        if partition_col is None:
            save(rows, data_path)
            new_parts = {label or version: f"{version}/rows"}
        else:
            rows.withColumnRenamed(partition_col, _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(data_path)
            new_parts = {
                name.removeprefix(f"{_PARTITION_COLUMN}="): f"{version}/rows/{name}"
                for name in self._folder.names(f"{version}/rows")
                if name.startswith(f"{_PARTITION_COLUMN}=")
            }
        schema = StructType(
            [field for field in rows.schema if field.name != partition_col]
        )
        if check is not None:
            check(read_parquet(self.spark, data_path, schema=schema))
        manifest = _Manifest(schema.jsonValue(), kept | new_parts, label)
        self._folder.write_text(
            f"{version}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        if int(version) > self._keep_versions:
            self._folder.discard_own(keep=self._folders_in_use())

    def _versions(self) -> list[str]:
        return [name for name in self._folder.names() if name.isdigit()]

    def _recent(self, count: int) -> dict[str, _Manifest]:
        """Return the latest ``count`` committed manifests keyed by version, newest first."""
        manifests = {}
        for version in reversed(self._versions()):
            manifest_path = f"{version}/{_MANIFEST_FILE}"
            if len(manifests) == count:
                break
            if self._folder.holds(manifest_path):
                manifests[version] = _Manifest(
                    **json.loads(self._folder.read_text(manifest_path))
                )
        return manifests

    def _contents(self) -> _Manifest | None:
        return next(iter(self._recent(1).values()), None)

    def _written(self) -> _Manifest:
        if (manifest := self._contents()) is None:
            raise FileNotFoundError(f"no table has been written at {self._folder.uri}")
        return manifest

    def _parts(self) -> dict[str, str]:
        manifest = self._contents()
        return manifest.parts if manifest else {}

    def _folders_in_use(self) -> set[str]:
        manifests = self._recent(self._keep_versions)
        paths = [
            path for manifest in manifests.values() for path in manifest.parts.values()
        ]
        return set(manifests) | {path.partition("/")[0] for path in paths}
