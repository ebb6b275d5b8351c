"""Read directories of binary files, such as images, as DataFrames.

Spark's built-in file sources hold the whole listing on the driver, which limits them to a few
million files. Here the executors list and read the files, and the listing is a regular DataFrame.
Access goes through ``pyarrow.fs``, so files can be on a shared mount, HDFS or an object store.
"""

import math
import os
import re
from collections.abc import Iterator
from fnmatch import translate
from itertools import count, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.execution import Checkpoints, create_small_dataframe
from millrace.functions.strings import file_name
from millrace.operators.ordering import add_sequence_key
from millrace.sources.folders import Folder, resolve_filesystem

# Directories have a null size and modification time.
_ENTRIES_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
_CONTENTS_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})
_FOLDERS_PER_TASK = 256
_ENTRIES_PER_BATCH = 10_000
_BATCH_BYTES = 16 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 2**10


def list_files(spark: SparkSession, root: str, depth: int | None = None) -> DataFrame:
    """List each file's ``path`` (relative to ``root``) and ``size`` without opening it."""
    return list_files_with_mtime(spark, root, depth).drop("modified_ns")


def list_files_with_mtime(
    spark: SparkSession, root: str, depth: int | None = None
) -> DataFrame:
    """List each file's relative ``path``, ``size`` and modification time (``modified_ns``).

    The tree is traversed breadth-first, repartitioning the directories at each level so that large
    subtrees are spread across tasks. ``depth`` limits the traversal depth.
    Entries starting with a dot or an underscore are skipped, along with their descendants.
    """
    root = Folder(spark, root).uri
    parallelism = spark.sparkContext.defaultParallelism
    levels = Checkpoints(spark)
    folders = create_small_dataframe(spark, [("",)], "path string")
    for current_depth in count():
        level = levels.add(
            _list_entries(folders, root), folders=F.count_if(F.isnull("size"))
        )
        if not (num_folders := level.figures["folders"]) or current_depth == depth:
            return levels.all().rows.where(F.isnotnull("size"))
        num_partitions = max(
            min(num_folders, parallelism), math.ceil(num_folders / _FOLDERS_PER_TASK)
        )
        folders = (
            level.rows.where(F.isnull("size"))
            .select("path")
            .repartition(num_partitions)
        )


def read_files(files: DataFrame, root: str, task_bytes: int = 128 * 2**20) -> DataFrame:
    """Read the listed files as ``path`` and raw ``content``, about ``task_bytes`` per task.

    Files are assigned round-robin by descending size, so task loads differ by at most one file.
    Each task buffers only a few megabytes, or one larger file, at a time.
    """
    spark = files.sparkSession
    root = Folder(spark, root).uri
    ranked = add_sequence_key(
        files.select("path", "size"), [F.desc("size"), "path"], "rank"
    )
    (total_cost_bytes,) = ranked.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_cost_bytes or 0) / task_bytes),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        rows, buffered_bytes = [], 0
        for path in _iter_paths(batches):
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                rows.append({"path": path, "content": stream.read()})
            buffered_bytes += len(rows[-1]["content"]) + len(path)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)

    partitioned = ranked.repartitionById(
        num_partitions, (F.col("rank") % num_partitions).cast("int")
    )
    return partitioned.select("path").mapInArrow(
        read_partition, from_arrow_schema(_CONTENTS_SCHEMA)
    )


def read_blobs(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read non-empty files in ``folder`` that match the glob as ``file_name`` and raw ``content``."""
    files = list_files(spark, folder, depth=0).where(
        (F.col("size") > 0) & name_matches_glob(pattern)
    )
    return read_files(files, folder).withColumnRenamed("path", "file_name")


def list_labelled_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files in a ``split/label/file`` layout, deriving labels from their paths.

    ``split_name`` and ``category`` are the first two ``path`` components. Files may be nested in
    subdirectories of a label; files above the label directories are excluded.
    """
    parts = F.split("path", "/")
    files = list_files(spark, root).where(F.size(parts) > 2)
    return files.withColumns({"split_name": parts[0], "category": parts[1]})


def name_matches_glob(pattern: str) -> Column:
    """Match the file name in ``path`` against a glob (``*``, ``?``, ``[a-z]``, ``{png,jpg}``)."""
    alternatives = "|".join(map(translate, _expand_braces(pattern)))
    return file_name("path").rlike(rf"\A(?:{alternatives})")


def _expand_braces(pattern: str) -> Iterator[str]:
    if match := re.search(r"\{([^{}]*)\}", pattern):
        for alternative in match[1].split(","):
            yield from _expand_braces(
                pattern[: match.start()] + alternative + pattern[match.end() :]
            )
    else:
        yield pattern


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_entries(folders: DataFrame, root: str) -> DataFrame:
    """List the non-hidden files and directories directly under each of ``folders``."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        entries = (
            {
                "path": f"{folder}/{name}".removeprefix("/"),
                "size": size,
                "modified_ns": mtime_ns,
            }
            for folder in _iter_paths(batches)
            for name, size, mtime_ns in _scan_folder(
                filesystem, f"{base_path}/{folder}".removesuffix("/")
            )
            if not name.startswith((".", "_"))
        )
        while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _ENTRIES_SCHEMA)

    return folders.mapInArrow(list_partition, from_arrow_schema(_ENTRIES_SCHEMA))


def _scan_folder(
    filesystem: FileSystem, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield each entry's name, size and mtime. Local listings are streamed; others load in full."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_dir():
                    yield entry.name, None, None
                elif entry.is_file():
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns
    else:
        for entry in filesystem.get_file_info(FileSelector(folder)):
            if entry.type == FileType.Directory:
                yield entry.base_name, None, None
            elif entry.is_file:
                yield entry.base_name, entry.size, entry.mtime_ns
