"""Incremental mirror of a directory tree into a table, reading only new or modified files.

File contents are append-only, with one partition per run. A narrow index maps each path to the run
that stores its current content, so change detection compares two listings without reading content.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.execution import CheckpointScope
from millrace.sources.blobs import list_files_with_mtime, name_matches_glob, read_files
from millrace.sources.versioned import VersionedTable
from millrace.streaming.changelog import ChangelogTable

_CONTENTS_SCHEMA = "path string, content binary, content_sha256 string, run_no int"
_INDEX_SCHEMA = """
    path string, change string, run_no int, size bigint, modified_ns bigint,
    content_sha256 string"""


class FileMirror:
    """A directory mirror stored in the ``contents`` and ``index`` tables under ``base_path``.

    A file counts as changed if its size or modification time differs in either direction, so files
    restored from a backup are also re-read. Superseded contents remain in their run's partition.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._contents = VersionedTable(spark, f"{base_path}/contents")
        self._columns = StructType.fromDDL(_INDEX_SCHEMA)
        index_storage = VersionedTable(spark, f"{base_path}/index")
        self._index = ChangelogTable(
            index_storage, self._columns, ["path"], ["run_no"], in_order=True
        )

    def sync(self, root: str, pattern: str = "*") -> int:
        """Sync files under ``root`` whose names match the glob and return the number of changes.

        The index is committed last and atomically, so readers never see a partial run. An
        interrupted run is safe to retry, and a run with no changes writes nothing. A missing root
        raises an error instead of being treated as an empty directory.
        """
        listing_df = list_files_with_mtime(self._spark, root).filter(
            name_matches_glob(pattern)
        )
        with CheckpointScope(self._spark) as scope:
            changes = scope.keep(_diff_listings(listing_df, self._present()))
            if changes.count:
                self._store(changes.rows, root, int(self._contents.label or 0) + 1)
        return changes.count

    def index(self) -> DataFrame:
        """Return every ``path`` seen, with its latest ``change`` and that change's ``run_no``.

        ``change`` is ``added``, ``changed`` or ``removed``. Removed files have a null size,
        modification time and digest.
        """
        return self._index.latest()

    def files(self) -> DataFrame:
        """Return the ``path`` and ``content`` of each file as of the last run."""
        contents_df = self._contents.read_or_empty(_CONTENTS_SCHEMA)
        return contents_df.join(self._present(), ["path", "run_no"], "semi").select(
            "path", "content"
        )

    def _present(self) -> DataFrame:
        return self.index().filter(F.col("change") != "removed")

    def _store(self, changes_df: DataFrame, root: str, run_no: int) -> None:
        label = str(run_no)
        run_column = {"run_no": F.lit(run_no)}
        contents_df = read_files(changes_df.filter(F.col("change") != "removed"), root)
        digest_column = {"content_sha256": F.sha2("content", 256)}
        self._contents.append(
            contents_df.withColumns(digest_column | run_column), label
        )
        digests_df = self._contents.read([label]).select("path", "content_sha256")
        entries_df = changes_df.join(digests_df, "path", "left").withColumns(run_column)
        self._index.merge(entries_df.select(self._columns.names), label)


def _diff_listings(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the paths that differ between listings, with their ``change`` and current metadata."""
    metadata = F.struct("size", "modified_ns")
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("size"), "removed")
        .when(metadata != F.col("before"), "changed")
    )
    joined_df = current_df.join(
        previous_df.select("path", metadata.alias("before")), "path", "full"
    )
    return (
        joined_df.withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .drop("before")
    )
