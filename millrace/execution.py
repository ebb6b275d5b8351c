"""Checkpointing to shared storage, size-aware broadcasts, and concurrent Spark actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any, Self, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.columns import named
from millrace.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = 16 * 2**20

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Keyed by (session, config key). Each entry stores the original value under None, followed by the
# override from each active ``configured`` block.
_CONF_OVERRIDES: dict[tuple[str, str], dict[object, str | None]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would lose
    data with the first lost executor, so there the setting is required.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    folder = Folder(spark, f"{get_checkpoint_dir(spark)}/millrace-{uuid.uuid4().hex}")
    folder.create_until_exit()
    return folder.uri


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, without Parquet encoding or compression."""
    varlen_fields = [
        field
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    field_sizes = (
        F.coalesce(_estimate_field_bytes(field), F.lit(0)) for field in varlen_fields
    )
    return sum(field_sizes, F.lit(8 * len(rows.columns)).cast("bigint"))


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``size`` is at most ``BROADCAST_BYTES``."""
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame with its row count, byte size and metrics observed on write."""

    rows: DataFrame
    count: int
    size: int
    figures: dict[str, Any]

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.rows, self.size)

    def for_large_join(self) -> DataFrame:
        """Hint a join against a large table: broadcast if small enough, otherwise sort-merge.

        Without a hint, Spark broadcasts a side with small files regardless of its in-memory size.
        """
        return (
            self.for_join() if self.size <= BROADCAST_BYTES else self.rows.hint("merge")
        )


class Checkpoints:
    """Checkpoints for the steps of an iterative job, all with the same schema."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_dir(spark)
        self._steps: dict[str, MeasuredCheckpoint] = {}

    def add(self, rows: DataFrame, **metrics: Column) -> MeasuredCheckpoint:
        """Checkpoint ``rows`` and compute the aggregates in ``metrics`` in the same pass."""
        path = f"{self._folder}/{len(self._steps)}"
        self._steps[path] = _write_measured_checkpoint(rows, path, metrics)
        return self._steps[path]

    def all(self) -> MeasuredCheckpoint:
        """Return the union of all steps so far, read in a single scan."""
        steps = list(self._steps.values())
        df = self._spark.read.schema(steps[0].rows.schema).parquet(*self._steps)
        return MeasuredCheckpoint(
            df, sum(s.count for s in steps), sum(s.size for s in steps), {}
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory so that they survive executor loss.

    Unlike ``DataFrame.checkpoint``, this writes Parquet, so downstream steps get column pruning
    and joins are planned from the actual size instead of an estimate.
    """
    return _written(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> MeasuredCheckpoint:
    """Checkpoint ``rows``, recording the row count, byte size and aggregates in ``metrics``."""
    return Checkpoints(rows.sparkSession).add(rows, **metrics)


class CheckpointScope:
    """Context manager for temporary checkpoints that are deleted on exit.

    A result that outlives the block must not read from them: give it its own ``checkpoint``.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, create_scratch_dir(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard_own(keep=set())

    def keep(self, rows: DataFrame, **metrics: Column) -> MeasuredCheckpoint:
        """Checkpoint ``rows``, computing the row count, size and ``metrics`` in the same pass."""
        return _write_measured_checkpoint(
            rows, f"{self._folder.make(uuid.uuid4().hex)}/rows", metrics
        )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the block.

    Overrides are visible to other threads using the session, so they must only affect performance
    and resource usage. Blocks may overlap in any order: a setting is restored when the last block
    that overrides it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    block_token = object()
    try:
        with _CONF_OVERRIDES_LOCK:
            for key, value in settings.items():
                original = {None: spark.conf.get(key, None)}
                _CONF_OVERRIDES.setdefault((session_id, key), original)[
                    block_token
                ] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            for key in settings:
                _remove_conf_override(spark, session_id, key, block_token)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action in the block completes.

    Spark otherwise keeps them until the plan is garbage collected, so a chain of checkpoints
    would use disk space for all its steps at once.
    """
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; Spark recomputes any lost partitions."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY) if on_disk else rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of config or summary rows that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run one independent Spark action per item concurrently to keep executors busy.

    Results are returned in the order of ``items``. The first failure is raised after all actions
    have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _remove_conf_override(
    spark: SparkSession, session: str, key: str, block: object
) -> None:
    overrides = _CONF_OVERRIDES.get((session, key), {})
    if overrides.pop(block, None) is None:
        return
    if len(overrides) == 1:
        del _CONF_OVERRIDES[session, key]
    if (latest_value := next(reversed(overrides.values()))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest_value)


def _estimate_field_bytes(field: StructField) -> Column:
    column, dtype = named(field.name), field.dataType
    if isinstance(dtype, ArrayType) and not isinstance(
        dtype.elementType, _VARIABLE_WIDTH_TYPES
    ):
        return F.array_size(column).cast("bigint") * 8
    return F.octet_length(column.cast("string"))


def _write_measured_checkpoint(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> MeasuredCheckpoint:
    observation = Observation()
    metrics = metrics | {
        "_count": F.count("*"),
        "_size": F.sum(estimate_row_bytes(rows)),
    }
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    stored_df = _written(rows.observe(observation, *aggregates), path)
    stats = observation.get
    return MeasuredCheckpoint(
        stored_df, stats.pop("_count"), stats.pop("_size") or 0, stats
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
