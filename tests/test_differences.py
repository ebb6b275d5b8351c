"""Tests for populating and reconciling topics by diffing them against their source table."""

import random

import pytest

from millrace.plans import messaging
from millrace.streaming.differences import ComparisonError, publish_differences
from millrace.streaming.topics import FolderTopic
from tests.support import assert_rows_equal, outage

STOCK_SCHEMA = "id int, units int"


@pytest.fixture
def topic(output) -> FolderTopic:
    return FolderTopic(f"{output}/topics/jdbc_stock")


def test_published_diffs_sync_replica_with_random_snapshots(
    spark, frame, topic, output
):
    rng, previous = random.Random(0), {}
    for size in (30, 30, 0, 20):
        current = {key: rng.choice([None, 1, 2]) for key in rng.sample(range(40), size)}
        updated = sum(
            current[key] != previous[key] for key in current.keys() & previous.keys()
        )
        expected = (
            len(current.keys() - previous.keys()),
            updated,
            len(previous.keys() - current.keys()),
        )
        assert (
            publish_differences(frame(STOCK_SCHEMA, *current.items()), topic, "id")
            == expected
        )
        previous = current
    assert_rows_equal(
        messaging.topic_replica(spark, topic, "stock", STOCK_SCHEMA, output),
        previous.items(),
    )


def test_retry_after_post_send_failure_publishes_no_duplicates(spark, frame, topic):
    source_df = frame("value int, change int", (1, 5), (1, 5), (None, 7))
    with outage(FolderTopic, "send"):
        publish_differences(source_df, topic, "value")
    assert publish_differences(source_df, topic, "value") == (0, 0, 0)
    assert topic.read(spark).count() == 1


def test_conflicting_rows_or_too_many_deletes_publish_nothing(spark, frame, topic):
    assert publish_differences(frame(STOCK_SCHEMA), topic, "id") == (0, 0, 0)
    publish_differences(frame(STOCK_SCHEMA, (1, 5), (2, 5), (3, 5)), topic, "id")
    with pytest.raises(ComparisonError, match="rows that differ"):
        publish_differences(frame(STOCK_SCHEMA, (1, 5), (1, 6), (4, 0)), topic, "id")
    with pytest.raises(ComparisonError, match="2 keys are gone"):
        publish_differences(frame(STOCK_SCHEMA, (1, 6)), topic, "id", max_deletes=1)
    assert topic.read(spark).count() == 3
