"""Load comment threads from raw-zone files that each contain one JSON array."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import cached
from millrace.sources.json_files import read_json_arrays, stream_json_arrays
from millrace.sources.parquet import write_parquet
from millrace.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.sinks import append_batch
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)

THREAD_SCHEMA = "id bigint, total bigint, per_page bigint, current_page bigint, comments array<variant>"
QUARANTINE_COLUMNS = ["path", "element_no", "reason", "raw"]


def comment_threads_load(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the comment threads table with the non-empty threads from raw JSON array files.

    ``raw_dir`` contains one directory per day, with a name ending in the date. Malformed files and
    non-object elements are written to the ``quarantine`` directory with their path and a reason. A
    comment counts as usable if both its id and content are non-null.
    """
    workspace = Workspace(spark, output_dir)
    raw_df = read_json_arrays(spark, raw_dir, THREAD_SCHEMA, quoted_integers=True)
    with cached(_extract_thread_fields(raw_df)) as threads:
        write_parquet(
            _rejected_threads(threads), workspace.path("comment_threads", "quarantine")
        )
        serving_df = workspace.reload(
            "comment_threads/serving", _non_empty_threads(threads)
        )
    logger.info("the table of comment threads now has %d rows", serving_df.count())
    return serving_df


def comment_threads_stream(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    options: Pace = AVAILABLE_NOW,
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Append non-empty comment threads from new JSON array files, processing each file once.

    Produces the same rows as ``comment_threads_load``, but only processes files that arrived since
    the last run, in any daily directory. Invalid elements, malformed files and files larger than
    ``max_file_bytes`` are appended to the ``quarantine`` table. An interrupted run is safe to
    retry because batch writes to both tables are idempotent.
    """
    workspace = Workspace(spark, output_dir)
    serving = workspace.table("streamed_threads/serving")
    quarantine = workspace.table("streamed_threads/quarantine")
    raw_df = stream_json_arrays(
        spark,
        raw_dir,
        THREAD_SCHEMA,
        options.file_limit,
        quoted_integers=True,
        max_file_bytes=max_file_bytes,
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            append_batch(quarantine, _rejected_threads(batch_df), batch_label)
            append_batch(serving, _non_empty_threads(batch_df), batch_label)

    threads = _extract_thread_fields(raw_df)
    run_streams(
        workspace,
        {"streamed_threads": foreach_batch_writer(threads, write_batch)},
        options,
    )
    return serving.read_or_empty(_non_empty_threads(threads).schema)


def _non_empty_threads(threads: DataFrame) -> DataFrame:
    return threads.filter("comment_count > 0").drop(*QUARANTINE_COLUMNS)


def _rejected_threads(threads: DataFrame) -> DataFrame:
    return threads.filter(F.isnotnull("reason")).select(QUARANTINE_COLUMNS)


def _extract_thread_fields(raw_df: DataFrame) -> DataFrame:
    def is_usable(comment: Column) -> Column:
        comment_id, content = (
            F.try_variant_get(comment, json_path, "string")
            for json_path in ("$.id", "$.content")
        )
        return comment_id.isNotNull() & content.isNotNull()

    partition_date = F.regexp_extract("path", r"(\d{4}-\d\d-\d\d)/[^/]*$", 1)
    return raw_df.select(
        partition_date.try_cast("date").alias("ingest_date"),
        F.col("document.id").alias("post_id"),
        *(f"document.{name}" for name in ("total", "per_page", "current_page")),
        F.array_size("document.comments").alias("comment_count"),
        F.array_size(F.filter("document.comments", is_usable)).alias("usable_comments"),
        *QUARANTINE_COLUMNS,
    )
