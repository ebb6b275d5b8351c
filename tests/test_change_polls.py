"""Tests for incremental polling by modification time and replication from the resulting topics."""

import pytest
from pyspark.sql import functions as F

from millrace.plans import staff
from millrace.plans.expected import load_expected_sql
from millrace.sources.cursor import Cursor
from millrace.streaming.polling import poll_into_topic
from millrace.streaming.topics import FolderTopic, header
from tests.support import assert_matches_sql, assert_rows_equal, outage


@pytest.mark.parametrize(
    ("kind", "earlier", "later"),
    [
        ("timestamp_ntz", "2024-03-10 02:30:00.000001", "2024-03-10 02:30:00.000002"),
        ("timestamp", "2024-11-03 01:30:00-04:00", "2024-11-03 01:30:00-05:00"),
        ("bigint", "9007199254740992", "9007199254740993"),
    ],
)
def test_polling_captures_updates_and_new_rows_at_high_watermark(
    spark, frame, output, kind, earlier, later
):
    topic = FolderTopic(f"{output}/topic")
    cursor = Cursor(spark, f"{output}/position")
    snapshots = [
        [(1, earlier), (2, earlier), (9, None)],
        [(1, later), (2, earlier), (3, earlier), (9, None)],
        [(1, later), (2, earlier), (3, earlier), (4, earlier)],
    ]
    for rows in snapshots:
        source_df = frame("id int, at string", *rows).withColumn(
            "at", F.col("at").cast(kind)
        )
        poll_into_topic(source_df, topic, "id", cursor, modified="at")
    published_df = topic.read(spark).select(
        header("poll_no").cast("int"), F.expr("int(string(key))")
    )
    assert_rows_equal(published_df, [(1, 1), (1, 2), (1, 9), (2, 1), (2, 3)])
    with pytest.raises(ValueError, match="either by its id"):
        poll_into_topic(source_df, topic, "id", cursor)


def test_employee_change_feed_resumes_after_mid_poll_failure(
    spark, small_tables, output
):
    with outage(FolderTopic, "send", after=2):
        staff.employee_change_feed(spark, small_tables, output)
    replica_df = staff.employee_change_feed(spark, small_tables, output)
    assert_matches_sql(
        replica_df, small_tables, load_expected_sql()["employee_change_feed"]
    )
    messages_df = FolderTopic(f"{output}/topics/employees").read(spark)
    assert messages_df.count() == messages_df.select("value").distinct().count()
