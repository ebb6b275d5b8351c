"""Change data capture by diffing a table against the current state of its topic.

Polling relies on a cursor column to detect new rows, so it misses deletes and backdated changes. A
diff finds them all, at the cost of a full scan of both the table and the topic. Run it periodically
to reconcile frequent polls, or on its own if the table has no cursor column.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import CheckpointScope
from millrace.operators.latest import latest_per_key
from millrace.streaming.topics import Topic, to_messages

_PRODUCER_ID = "comparison"
_CHANGE_TYPES = ("insert", "update", "delete")


class ChangeCounts(NamedTuple):
    """The number of keys published by a diff, per change type."""

    inserted: int
    updated: int
    deleted: int


class ComparisonError(ValueError):
    """Raised when the source fails validation, before anything is published."""


def publish_differences(
    source: DataFrame, topic: Topic, key: str, max_deletes: int | None = None
) -> ChangeCounts:
    """Publish only the changes needed for each key's latest message to match the source.

    Messages use the same format as polled messages, with a ``change`` header of ``insert``,
    ``update`` or ``delete`` (a tombstone). Rows with a null key are skipped and identical rows are
    deduplicated. Raises ``ComparisonError`` if a key has conflicting rows or if there are more than
    ``max_deletes`` deletes. The limit stops a partially loaded source from emptying its replicas.

    The topic is the only state, so the call is safe to retry after a failure at any point. No other
    producer may write to the topic concurrently.
    """
    spark = source.sparkSession
    published = topic.read(spark)
    metrics = {
        change: F.count_if(F.col("change") == change)
        for change in (*_CHANGE_TYPES, "conflict")
    }
    with CheckpointScope(spark) as scope:
        changes = scope.keep(
            _compute_changes(to_messages(source, key), published), **metrics
        )
        counts = ChangeCounts(*(changes.figures[change] for change in _CHANGE_TYPES))
        if conflicts := changes.figures["conflict"]:
            raise ComparisonError(
                f"{conflicts} values of {key} stand in rows that differ"
            )
        if max_deletes is not None and counts.deleted > max_deletes:
            raise ComparisonError(
                f"{counts.deleted} keys are gone, but only {max_deletes} may be"
            )
        header = F.struct(
            F.lit("change").alias("key"), F.expr("binary(change) AS value")
        )
        # The topic's message count increases with every send, so it works as a sequence number.
        topic.send(
            changes.rows.withColumn("headers", F.array(header)),
            _PRODUCER_ID,
            published.count(),
        )
    return counts


def _compute_changes(snapshot: DataFrame, published: DataFrame) -> DataFrame:
    """Return the ``key``, new ``value`` and ``change`` type for each key that differs.

    Published values are hashed before the shuffle, and each side is reduced to one row per key
    before the join.
    """
    has_key = F.isnotnull("key")
    digest = F.unhex(F.sha2("value", 256))
    history_df = published.filter(has_key).select(
        "key", "offset", digest.alias("known")
    )
    current_df = latest_per_key(history_df, ["key"], ["offset"]).filter(
        F.isnotnull("known")
    )
    grouped = snapshot.filter(has_key).withColumn("digest", digest).groupBy("key")
    source_df = grouped.agg(
        F.max("value").alias("value"),
        F.max("digest").alias("digest"),
        F.min("digest").alias("low"),
    )
    change = (
        F.when(F.col("digest") != F.col("low"), "conflict")
        .when(F.isnull("known"), "insert")
        .when(F.isnull("digest"), "delete")
        .when(F.col("digest") != F.col("known"), "update")
    )
    diff_df = source_df.join(current_df, "key", "full").select(
        "key", "value", change.alias("change")
    )
    return diff_df.filter(F.isnotnull("change"))
