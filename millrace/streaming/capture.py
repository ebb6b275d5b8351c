"""Decode, flatten, enrich and route change data capture (CDC) envelopes, and compute net changes.

An envelope has an ``op`` (``r`` snapshot, ``c`` create, ``u`` update, ``d`` delete), the after
image as the struct ``after_row``, and its ``topic``. The functions accept both streaming and batch
DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import from_epoch_micros
from millrace.operators.documents import decode_objects

CREATE_OPS = ("r", "c")
DELETE_OP = "d"
OPERATIONS = (*CREATE_OPS, "u", DELETE_OP)


def unwrap_envelopes(
    envelopes_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and the flattened after image. Drop deletes and null images."""
    has_after_image = (F.col("op") != DELETE_OP) & F.isnotnull("after_row")
    return envelopes_df.filter(has_after_image).select(*passthrough_cols, "after_row.*")


def as_changelog(envelopes_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Flatten like ``unwrap_envelopes``, but keep all rows and flag deletes as ``deleted``."""
    return envelopes_df.select(
        *passthrough_cols, "after_row.*", (F.col("op") == DELETE_OP).alias("deleted")
    )


def add_source_metadata(df: DataFrame, source: str, timestamp_col: str) -> DataFrame:
    """Add the topic, source and capture time as columns, so they are preserved in any sink."""
    return df.withColumns(
        {
            "messagetopic": F.col("topic"),
            "messagesource": F.lit(source),
            "extract_ts": F.col(timestamp_col),
        }
    )


def rewrite_topic_name(pattern: str, replacement: str) -> Column:
    """Rewrite the topic once if it fully matches ``pattern``; ``$1`` is the first capture group."""
    return F.regexp_replace("topic", rf"(?s)\A(?:{pattern})\z", replacement)


def compute_net_changes(
    envelopes_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    with_deletes: bool = False,
) -> DataFrame:
    """Return the net change for each key, as polling-based change tracking would report it.

    ``change_version`` is the position of the key's last change, whose after image supplies the
    trailing columns. ``change_operation`` is ``D`` if the last change is a delete, otherwise ``I``
    if the first is a create or snapshot, otherwise ``U``.
    """
    aggregated_df = envelopes_df.groupBy(*keys).agg(
        F.max(position_col).alias("change_version"),
        F.min_by("op", position_col).alias("first_op"),
        F.max_by(F.struct("op", "after_row"), position_col).alias("last"),
    )
    is_deleted = F.col("last.op") == DELETE_OP
    operation = (
        F.when(is_deleted, "D")
        .when(F.col("first_op").isin(*CREATE_OPS), "I")
        .otherwise("U")
    )
    return (
        aggregated_df if with_deletes else aggregated_df.filter(~is_deleted)
    ).select(
        *keys, "change_version", operation.alias("change_operation"), "last.after_row.*"
    )


def decode_envelopes(
    messages_df: DataFrame, key_col: str, row_schema: str
) -> DataFrame:
    """Parse each message, adding its ``outcome``, integer ``key_col`` and envelope columns.

    A valid value is a JSON object with the row images ``before`` and ``after``, ``op``, ``ts_ms``
    and ``source.pos``, and has the outcome ``change``. The outcome is ``tombstone`` for a null value
    and ``quarantined`` for a value that is not a JSON object; both have null envelope columns.
    """
    image_type = f"struct<{row_schema}>"
    schema = f"before {image_type}, after {image_type}, op string, ts_ms bigint, source struct<pos: bigint>"
    decoded_df = decode_objects(
        messages_df.withColumn("value", F.col("value").cast("string")), "value", schema
    )
    outcome = F.when(F.isnull("value"), "tombstone").when(
        F.isnull("document"), "quarantined"
    )
    envelope_cols = {
        key_col: F.col("key").cast("string").try_cast("bigint"),
        "outcome": outcome.otherwise("change"),
        "log_pos": F.col("document.source.pos"),
        "op": F.col("document.op"),
        "changed_at": from_epoch_micros(F.try_multiply("document.ts_ms", F.lit(1000))),
        "before_row": F.col("document.before"),
        "after_row": F.col("document.after"),
    }
    return decoded_df.withColumns(envelope_cols).drop("document")
