"""Deduplication of redelivered records, no matter how late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.versioned import VersionedTable


def deduplicate_batch(
    batch_df: DataFrame, target: VersionedTable, key: str
) -> DataFrame:
    """Deduplicate a micro-batch by ``key`` and drop keys that already exist in ``target``.

    A streaming ``dropDuplicates`` either keeps every key in executor state indefinitely or needs a
    watermark that drops late rows. The target table already has the keys, so this anti-joins
    against it instead. Only the batch's key range is read, so with increasing ids old files are
    skipped using their Parquet statistics.
    """
    deduplicated_df = batch_df.dropDuplicates([key])
    if not target.exists():
        return deduplicated_df
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    existing_keys = (
        target.read().select(key).filter(F.col(key).between(min_key, max_key))
    )
    return deduplicated_df.join(existing_keys, key, "left_anti").select(
        batch_df.columns
    )
