"""Replication of a topic of keyed JSON rows into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.streaming.changelog import ChangelogTable
from millrace.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.topics import Subscription, parse_message_value
from millrace.workspace import Workspace


def mirror_topic(
    workspace: Workspace,
    name: str,
    topic: Subscription,
    schema: StructType | str,
    options: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge the topic into table ``name`` and return the latest ``row`` and ``headers`` per key.

    Messages with the same key share a partition, so offsets alone determine their order. A
    tombstone (null value) deletes its key, and messages with a null key are skipped. A malformed
    value fails the stream before its batch is written. The stream resumes from its checkpoint.
    """
    messages = topic.subscribe(workspace.spark, options).filter(F.isnotnull("key"))
    row = parse_message_value(schema).alias("row")
    is_deleted = F.isnull("value").alias("deleted")
    changes = messages.select("key", "offset", "headers", row, is_deleted)
    table = ChangelogTable(workspace.table(name), changes.schema, ["key"], ["offset"])
    run_streams(workspace, {name: foreach_batch_writer(changes, table.merge)}, options)
    return table.current()
