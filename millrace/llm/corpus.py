"""Shared helpers for corpus operators: input loading, word splitting and exact thresholds."""

import uuid
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import MeasuredCheckpoint
from millrace.functions.columns import named
from millrace.sources.folders import Folder
from millrace.sources.parquet import read_table, table_path

SMALL_TABLE_BYTES = 64 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it across all cores if it is small and has few files.

    Processing text costs far more than reading it, and Spark assigns a whole row group to one task.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < parallelism
    if (
        has_few_files
        and Folder(spark, table_path(data_dir, name)).size() <= SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism)
    return df


def select_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (null as empty) to avoid column name collisions."""
    return docs.select(
        named(key).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by the empty string."""
    return F.coalesce(named(name), F.lit(""))


def words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s"), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return text.rlike(r"\S")


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal threshold to an exact fraction, so that 17/20 meets 0.85 exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def select_texts_with_hash(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Like ``select_texts``, plus a ``text_hash`` to distinguish rows with duplicate or null ids."""
    return select_texts(docs, key, text).withColumn("text_hash", F.xxhash64("text"))


def join_doc_results(
    docs: DataFrame, results: MeasuredCheckpoint, key: str, text: str
) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``doc_id`` and ``text_hash``; unmatched rows get nulls.

    The other columns of ``results`` replace any existing columns of the same name.
    """
    result_columns = [
        name for name in results.rows.columns if name not in ("doc_id", "text_hash")
    ]
    return _join_on_doc_key(docs.drop(*result_columns), results, key, text, "left")


def drop_matched_docs(
    docs: DataFrame, results: MeasuredCheckpoint, key: str, text: str
) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``results`` on ``doc_id`` and ``text_hash``."""
    return _join_on_doc_key(docs, results, key, text, "anti")


def _join_on_doc_key(
    docs: DataFrame, results: MeasuredCheckpoint, key: str, text: str, how: str
) -> DataFrame:
    """Join on id and text hash. Hashing first avoids shuffling text that is not selected later."""
    join_key = f"document_{uuid.uuid4().hex}"
    doc_key = F.struct(
        named(key).alias("doc_id"), F.xxhash64(text_or_empty(text)).alias("text_hash")
    )
    keyed_results = results.for_join().withColumn(
        join_key, F.struct("doc_id", "text_hash")
    )
    return (
        docs.withColumn(join_key, doc_key)
        .join(keyed_results.drop("doc_id", "text_hash"), join_key, how)
        .drop(join_key)
    )
