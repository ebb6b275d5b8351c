"""Polling with a lookback window, for rows that are committed out of id order.

A database assigns an id on insert, but the row only becomes visible on commit. A regular poll that
has seen id 10 never fetches an id 9 that commits later. Overlapping polls re-read the id range
covered by the last few polls and exclude the ids that were already fetched.

Each poll first stages its messages as a partition of an outbox table, together with its cursor, and
then sends that partition. A retry after a failure therefore sends identical messages, and the most
recent partitions also record which ids have been seen. This state does not grow as the topic ages.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import CheckpointScope
from millrace.functions.columns import is_true, named
from millrace.sources.cursor import Cursor
from millrace.streaming.topics import Topic, to_messages
from millrace.workspace import Workspace


class PollResult(NamedTuple):
    """A poll's number, row count, and count of late rows that would be missed without overlap."""

    poll_no: int
    rows: int
    late_rows: int


class _StagedPoll(NamedTuple):
    """The latest poll in the outbox. ``cursors`` has the max id before and after each partition."""

    producer: str
    cursors: list[int | None]
    poll_no: int = 0
    rows: int = 0
    late_rows: int = 0


class OverlappingPoller:
    """Publishes each row of a table once, including rows that arrive up to ``overlap`` polls late.

    Ids must be integers. If rows share an id, only those visible to the first poll that finds the
    id are published. Rows with a null id are included in the first poll only. Messages match those
    of ``poll_into_topic``, with an additional ``late`` header. Increasing ``overlap`` to N takes
    full effect after N polls.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        topic: Topic,
        id_column: str,
        overlap: int = 1,
    ):
        if overlap < 0:
            raise ValueError(f"polls overlap by zero or more, not by {overlap}")
        self._topic = topic
        self._id_column = id_column
        self._overlap = overlap
        self._outbox = workspace.table(f"outboxes/{topic.name}/{name}")
        self._sent = Cursor(
            workspace.spark, workspace.position(f"outboxes/{topic.name}/{name}")
        )

    def poll(self, source: DataFrame) -> PollResult:
        """Publish new rows, or complete the previous poll instead if it was interrupted."""
        label = self._outbox.label
        staged = (
            _StagedPoll(**json.loads(label))
            if label
            else _StagedPoll(uuid.uuid4().hex, [None])
        )
        if staged.poll_no == int(self._sent.load() or 0):
            staged = self._stage(source, staged)
        if staged.rows:
            messages = self._outbox.read([str(staged.poll_no)]).drop("row_id")
            self._topic.send(messages, staged.producer, staged.poll_no)
        self._sent.save(str(staged.poll_no))
        return PollResult(staged.poll_no, staged.rows, staged.late_rows)

    def _stage(self, source: DataFrame, previous: _StagedPoll) -> _StagedPoll:
        poll_no = previous.poll_no + 1
        cursors = previous.cursors[-self._overlap - 1 :]
        lookback_polls = {str(poll_no - lag) for lag in range(1, len(cursors))}
        new_df = (
            source
            if poll_no == 1
            else self._unknown(source, cursors[0], lookback_polls)
        )
        is_late = is_true(F.col("row_id") <= F.lit(cursors[-1]))
        late_header = F.struct(
            F.lit("late").alias("key"),
            is_late.cast("string").cast("binary").alias("value"),
        )
        messages = (
            to_messages(new_df, self._id_column, poll_no=poll_no)
            .withColumn("row_id", F.col("key").cast("string").cast("bigint"))
            .withColumn("headers", F.array_append("headers", late_header))
        )
        with CheckpointScope(source.sparkSession) as scope:
            # Get the rows and cursor from one read so they stay consistent if the source changes.
            batch = scope.keep(
                messages, highest=F.max("row_id"), late=F.count_if(is_late)
            )
            max_id = max({cursors[-1], batch.figures["highest"]} - {None}, default=None)
            staged = _StagedPoll(
                previous.producer,
                [*cursors, max_id],
                poll_no,
                batch.count,
                batch.figures["late"],
            )
            self._outbox.replace_parts(
                batch.rows.withColumn("poll_no", F.lit(poll_no)),
                "poll_no",
                dropping=self._outbox.parts.keys() - lookback_polls,
                label=json.dumps(staged._asdict()),
            )
        return staged

    def _unknown(
        self, source: DataFrame, lower_bound: int | None, polls: set[str]
    ) -> DataFrame:
        """Return rows above ``lower_bound`` not fetched by ``polls``. The bound is pushed down."""
        row_id = named(self._id_column)
        recent_df = source.filter(
            row_id.isNotNull() if lower_bound is None else row_id > lower_bound
        )
        seen_ids = (
            self._outbox.read(polls)
            .select(F.col("row_id").alias(self._id_column))
            .distinct()
        )
        return recent_df.join(seen_ids, self._id_column, "anti").select(
            *map(named, source.columns)
        )
