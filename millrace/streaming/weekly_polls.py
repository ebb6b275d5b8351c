"""Detection of the weeks in a growing changelog that a job needs to process or reprocess."""

import json
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import any_of
from millrace.functions.dates import timestamp_literal, period_start
from millrace.sources.cursor import Cursor


class WeeklyChangeTracker:
    """Tracks which Monday-to-Sunday weeks of ``time_column`` have changed since the last save.

    A late-arriving change can have any timestamp and log position, so a high-water mark would miss
    it. Instead, the cursor stores a row count and a checksum of ``position_column`` per week, which
    requires a scan of those two columns. If ``today`` is given, its incomplete week is excluded.
    """

    def __init__(
        self,
        log_df: DataFrame,
        time_column: str,
        position_column: str,
        cursor: Cursor,
        today: date | None = None,
    ):
        self._time = F.col(time_column)
        self._cursor = cursor
        self._log = log_df.withColumn("poll_week", period_start(time_column, "week"))
        if today is not None:
            self._log = self._log.filter(
                self._time < timestamp_literal(today - timedelta(today.weekday()))
            )
        digest_expr = F.concat_ws(
            ":", F.count("*"), F.bit_xor(F.xxhash64(position_column))
        )
        digests = (
            self._log.filter(self._time.isNotNull())
            .groupBy("poll_week")
            .agg(digest_expr)
            .collect()
        )
        self._done: dict[str, str] = json.loads(cursor.load() or "{}")
        self._due = {
            week: digest
            for week, digest in sorted(digests)
            if self._done.get(str(week)) != digest
        }

    @property
    def due(self) -> list[date]:
        """The start dates (Mondays) of new or changed weeks, oldest first."""
        return list(self._due)

    def changes(self, *weeks: date) -> DataFrame:
        """Return all changes in these weeks with their ``poll_week``. The filter is pushed down."""
        week_filters = (
            (self._time >= timestamp_literal(week))
            & (self._time < timestamp_literal(week + timedelta(7)))
            for week in weeks
        )
        return self._log.filter(any_of(week_filters))

    def save(self) -> None:
        """Mark the pending weeks as processed. Call this only after their results are written."""
        if self._due:
            processed = {str(week): digest for week, digest in self._due.items()}
            self._cursor.save(json.dumps(self._done | processed))
