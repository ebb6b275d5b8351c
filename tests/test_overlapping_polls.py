"""Tests for polling with a lookback window to capture rows committed out of ID order."""

import random

import pytest
from millrace.sources.versioned import VersionedTable
from millrace.streaming.overlapping import PollResult, OverlappingPoller
from millrace.streaming.topics import FolderTopic, header, parse_message_value
from millrace.workspace import Workspace
from tests.support import assert_rows_equal, outage


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(f"{tmp_path}/stock", partitions=2)


@pytest.fixture
def poll(spark, frame, output, topic):
    """Poll a table of the given IDs, creating a new poller on each call to simulate a restart."""

    def poll_once(*ids, overlap=1) -> PollResult:
        poller = OverlappingPoller(
            Workspace(spark, output), "stock", topic, "id", overlap
        )
        return poller.poll(frame("id long", *zip(ids)))

    return poll_once


def read_published_rows(spark, topic):
    row_id = parse_message_value("id long").id
    poll_no = header("poll_no").cast("int")
    return topic.read(spark).select(row_id, poll_no, header("late").cast("boolean"))


@pytest.mark.parametrize("overlap", [0, 2])
def test_poller_matches_reference_with_random_commit_delays(
    spark, poll, topic, overlap
):
    rng = random.Random(overlap)
    visible_from = {
        row_id: row_id // 40 + rng.choice([1, 1, 2, 3, 4]) for row_id in range(160)
    }
    cursors, expected = [-1] * (overlap + 1), {}
    for poll_no in range(1, 5):
        visible_ids = [
            row_id for row_id in visible_from if visible_from[row_id] <= poll_no
        ]
        new_ids = [
            row_id
            for row_id in set(visible_ids) - set(expected)
            if row_id > cursors[-overlap - 1]
        ]
        expected |= {
            row_id: (row_id, poll_no, row_id <= cursors[-1]) for row_id in new_ids
        }
        late_count = sum(row_id <= cursors[-1] for row_id in new_ids)
        assert poll(*visible_ids, overlap=overlap) == (
            poll_no,
            len(new_ids),
            late_count,
        )
        cursors.append(max(visible_ids))
    assert bool(late_count) == bool(overlap) and len(expected) < len(visible_ids)
    assert_rows_equal(read_published_rows(spark, topic), expected.values())


@pytest.mark.parametrize(
    "step", [(VersionedTable, "replace_parts"), (FolderTopic, "send")]
)
def test_interrupted_poll_resumes_with_original_batch(spark, poll, topic, step):
    with outage(*step):
        poll(1, 3)
    assert poll(1, 2, 3, 4) == (1, 2, 0)
    assert poll(1, 2, 3, 4) == (2, 2, 1)
    expected = [(1, 1, False), (3, 1, False), (2, 2, True), (4, 2, False)]
    assert_rows_equal(read_published_rows(spark, topic), expected)


def test_increased_overlap_does_not_republish_and_outbox_prunes_old_polls(
    spark, poll, output
):
    assert poll(None, 5, 5, overlap=0) == (1, 3, 0)
    assert poll(None, 5, 5, 8, overlap=0) == (2, 1, 0)
    assert poll(None, 4, 5, 5, 7, 8, 8, overlap=3) == (3, 1, 1)
    assert list(VersionedTable(spark, f"{output}/outboxes/stock/stock").parts) == [
        "2",
        "3",
    ]
    with pytest.raises(ValueError, match="overlap"):
        poll(1, overlap=-1)
