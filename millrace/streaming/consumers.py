"""Consumer groups: independent consumers of a topic, each with a committed offset per partition."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.cursor import Cursor
from millrace.sources.folders import Folder
from millrace.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.topics import FolderTopic
from millrace.workspace import Workspace

_GROUPS_DIR = "_groups"


class GroupOffsets(NamedTuple):
    """A group's completed run count and the next offset to read in each partition."""

    runs: int
    offsets: list[int]


@dataclass(frozen=True)
class ConsumerGroup:
    """A named topic consumer that can be passed to any streaming job in place of the topic.

    A new group starts at the ``earliest`` message, or after the ``latest`` message present on first
    use. After that it always resumes from its committed offsets. As in Kafka, offsets are stored
    with the topic, so they survive the loss of the consumer's own directory.
    """

    topic: FolderTopic
    name: str
    starting: str = "earliest"

    def __post_init__(self):
        if self.starting not in ("earliest", "latest"):
            raise ValueError(
                f"a group starts at 'earliest' or 'latest', not {self.starting!r}"
            )
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name):
            raise ValueError(
                f"{self.name!r} is not a plain word, as a group's name has to be"
            )

    def position(self, spark: SparkSession) -> GroupOffsets:
        """Return the committed offsets, initializing and committing them for a new group."""
        if committed := self._cursor(spark).load():
            return GroupOffsets(**json.loads(committed))
        end_offsets = self.topic.end_offsets(spark)
        offsets = end_offsets if self.starting == "latest" else [0] * len(end_offsets)
        return self._save(spark, GroupOffsets(0, offsets))

    def subscribe(
        self, spark: SparkSession, options: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream the topic's messages, starting at the committed offsets."""
        offsets = self.position(spark).offsets
        messages = self.topic.subscribe(spark, options)
        if not any(offsets):
            return messages
        is_unread = F.col("offset") >= F.lit(offsets)[F.col("partition")]
        # The constant lower bound is pushed down, so the scan skips old files by their statistics.
        return messages.filter((F.col("offset") >= min(offsets)) & is_unread)

    def catch_up(
        self,
        workspace: Workspace,
        handler: Callable[[DataFrame, str, int], None],
        options: Pace = AVAILABLE_NOW,
    ) -> GroupOffsets:
        """Consume all available messages, then commit and return the offsets, even if unchanged.

        ``handler`` receives each micro-batch, its label and the 1-based run number. An interrupted
        run resumes from the batch it had reached and keeps its run number.
        """
        spark = workspace.spark
        end_position = GroupOffsets(
            self.position(spark).runs + 1, self.topic.end_offsets(spark)
        )
        writer = foreach_batch_writer(
            self.subscribe(spark, options),
            lambda df, label: handler(df, label, end_position.runs),
        )
        stream_name = f"{self.topic.name}/{self.name}"
        run_streams(workspace, {stream_name: writer}, replace(options, every=None))
        return self._save(spark, end_position)

    def _cursor(self, spark: SparkSession) -> Cursor:
        return Cursor(spark, f"{self.topic.path}/{_GROUPS_DIR}/{self.name}")

    def _save(self, spark: SparkSession, position: GroupOffsets) -> GroupOffsets:
        self._cursor(spark).save(json.dumps(position._asdict()))
        return position


def list_consumer_groups(
    spark: SparkSession, topic: FolderTopic
) -> list[ConsumerGroup]:
    """Return the consumer groups that have committed offsets for the topic."""
    return [
        ConsumerGroup(topic, name)
        for name in Folder(spark, topic.path).names(_GROUPS_DIR)
    ]
