"""Incremental loads from a non-streaming source into a table or topic.

A poll reads the rows whose integer id is above the cursor, or all rows if there is no cursor yet.
The upper bound is fixed first, so rows that arrive during a poll are left for the next one. The
cursor filter is pushed down to both file and database sources.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import is_true
from millrace.functions.predicates import complete
from millrace.sources.cursor import Cursor
from millrace.sources.databases import Database
from millrace.sources.json_files import TIMESTAMP_FORMAT_OPTIONS
from millrace.sources.parquet import read_table
from millrace.sources.versioned import VersionedTable
from millrace.streaming.topics import Topic, to_messages


class PollState(NamedTuple):
    """A poller's saved state. ``until`` is the upper bound of the poll in progress, if any."""

    producer: str
    poll_no: int = 0
    cursor: int | list | None = None
    until: int | list | None = None


def read_source_table(
    spark: SparkSession, source: str | Database, table: str, id_column: str
) -> DataFrame:
    """Read a table from a data directory, or from a database with reads partitioned by id range."""
    if isinstance(source, Database):
        return source.read(spark, table, source.extent(spark, table, id_column))
    return read_table(spark, source, table)


def poll_incrementing(
    source: DataFrame, target: VersionedTable, id_column: str
) -> int | None:
    """Append new source rows to the target table and return the new cursor.

    The cursor is stored as the append's label, so it is never committed ahead of the rows.
    """
    cursor = None if target.label is None else int(target.label)
    mode = _IncrementingMode(source, id_column)
    if (upper_bound := mode.highest(cursor)) is None:
        return cursor
    target.append(mode.between(cursor, upper_bound), str(upper_bound))
    return upper_bound


def poll_into_topic(
    source: DataFrame,
    topic: Topic,
    id_column: str,
    checkpoint: Cursor,
    modified: str | None = None,
) -> PollState:
    """Publish new source rows as JSON messages, keyed by id and with a ``poll_no`` header.

    If ``modified`` names a timestamp or version column that increases on every write, updated rows
    are published too. The cursor is then the latest (modified, id) pair, so rows with the same
    timestamp are not lost if they span two polls. Deletes and changes dated before the cursor are
    never detected.

    A poll saves its number and upper bound, sends, and only then advances the cursor. After a
    failure in between, the next call retries only that send, even if the source has grown, so the
    topic can detect a duplicate. Empty polls also increment the poll number.
    """

    def save_state(state: PollState) -> PollState:
        checkpoint.save(json.dumps(state._asdict()))
        return state

    mode = (
        _TimestampIncrementingMode(source, id_column, modified)
        if modified
        else _IncrementingMode(source, id_column)
    )
    state = _load_poll_state(checkpoint)
    if any(
        not isinstance(bound, mode.mark | None) for bound in (state.cursor, state.until)
    ):
        raise ValueError(
            "a table is polled either by its id or by its modification time, for good"
        )
    if state.until is None:
        state = save_state(
            state._replace(poll_no=state.poll_no + 1, until=mode.highest(state.cursor))
        )
    if state.until is None:
        return state
    new_df = mode.between(state.cursor, state.until)
    topic.send(
        to_messages(new_df, id_column, poll_no=state.poll_no),
        state.producer,
        state.poll_no,
    )
    return save_state(state._replace(cursor=state.until, until=None))


def count_completed_polls(checkpoint: Cursor) -> int:
    """Return the number of ``poll_into_topic`` calls that have completed."""
    state = _load_poll_state(checkpoint)
    return state.poll_no if state.until is None else state.poll_no - 1


def _load_poll_state(checkpoint: Cursor) -> PollState:
    return (
        PollState(**json.loads(saved))
        if (saved := checkpoint.load())
        else PollState(uuid.uuid4().hex)
    )


class _IncrementingMode:
    """Polling mode that uses an incrementing id as the cursor."""

    mark = int

    def __init__(self, source: DataFrame, id_column: str):
        self._source, self._id = source, F.col(id_column)

    def highest(self, cursor: int | None) -> int | None:
        """Return the maximum id after the cursor, or None if there is none."""
        (max_id,) = self._after(cursor).agg(F.max(self._id)).first()
        return None if max_id is None else int(max_id)

    def between(self, cursor: int | None, upper_bound: int) -> DataFrame:
        """Return the rows in ``(cursor, upper_bound]``. The first poll also includes null ids."""
        return self._after(cursor).filter((self._id <= upper_bound) | self._id.isNull())

    def _after(self, cursor: int | None) -> DataFrame:
        return (
            self._source if cursor is None else self._source.filter(self._id > cursor)
        )


class _TimestampIncrementingMode:
    """Polling mode that uses a (modified, id) pair of JSON values as the cursor."""

    mark = list

    def __init__(self, source: DataFrame, id_column: str, modified: str):
        self._source = source
        self._columns = [modified, id_column]

    def highest(self, cursor: list | None) -> list | None:
        """Return the maximum (modified, id) pair after the cursor, or None if there is none."""
        max_expr = F.to_json(F.max(F.struct(*self._columns)), TIMESTAMP_FORMAT_OPTIONS)
        (max_json,) = (
            self._after(cursor).filter(complete(self._columns)).agg(max_expr).first()
        )
        return (
            None
            if max_json is None
            else list(json.loads(max_json, parse_float=str).values())
        )

    def between(self, cursor: list | None, upper_bound: list) -> DataFrame:
        """Return the rows in ``(cursor, upper_bound]``.

        The first poll also includes rows with null cursor columns.
        """
        return self._after(cursor).filter(~is_true(self._beyond(upper_bound)))

    def _after(self, cursor: list | None) -> DataFrame:
        return (
            self._source
            if cursor is None
            else self._source.filter(self._beyond(cursor))
        )

    def _beyond(self, bound: list) -> Column:
        fields = self._source.select(self._columns).schema
        last_time, last_id = (
            F.lit(value).cast(f.dataType) for value, f in zip(bound, fields)
        )
        row_time, row_id = map(F.col, self._columns)
        return (row_time >= last_time) & ((row_time > last_time) | (row_id > last_id))
