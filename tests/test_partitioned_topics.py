"""Tests for topic partitions, offsets, consumer groups and polling producers, using synthetic data."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from millrace.operators.ordering import add_row_number_per_key
from millrace.plans import business, members, messaging, payments
from millrace.plans.expected import load_expected_sql
from millrace.sources.folders import Folder
from millrace.sources.versioned import VersionedTable
from millrace.streaming.consumers import ConsumerGroup
from millrace.streaming.running import Pace
from millrace.streaming.topics import FolderTopic, to_messages
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    outage,
    get_query_plan,
)

PROFILES_SCHEMA = "id long, title string, genre string, founded_year int, contact string, revenue double"
MESSAGES_SCHEMA = """
    msg_offset long, topic string, partition_no int, sent_at timestamp_ntz, business_id long,
    payload string"""


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(f"{tmp_path}/all events", partitions=3)


@pytest.fixture
def events(spark):
    """Generate messages with increasing IDs across five Spark partitions.

    About a third have key 0, and a tenth have a null key.
    """
    key_expr = "CASE WHEN id % 10 = 9 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id % 300 END AS owner"
    return lambda *bounds: to_messages(
        spark.range(*bounds, 1, 5).selectExpr("id", key_expr), "owner"
    )


def assert_contiguous_offsets(records) -> None:
    """Assert each partition's offsets are contiguous from 0 and each non-null key has one partition."""
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for key, partition, offset in records:
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


def consume_topic(
    spark, topic, group, output, starting="earliest", pace=Pace()
) -> list[tuple]:
    consumed_df = messaging.topic_consume(
        spark, topic, group, "id long", output, starting, pace
    )
    return sorted(map(tuple, consumed_df.select("run_no", "id").collect()))


def test_offsets_stay_contiguous_and_ordered_per_key_after_restart(
    spark, topic, events
):
    topic.send(events(0, 700), "app", 1)
    FolderTopic(topic.path, 3).send(events(700, 1_000), "app", 2)
    messages_df = topic.read(spark).selectExpr(
        "string(key)",
        "partition",
        "offset",
        "from_json(string(value), 'id long').id id",
        "topic",
    )
    rows = messages_df.orderBy("offset").collect()
    assert_contiguous_offsets(row[:3] for row in rows)
    for partition_id, end_offset in enumerate(topic.end_offsets(spark)):
        ids = [row.id for row in rows if row.partition == partition_id]
        assert ids == sorted(ids) and len(ids) == end_offset
    key_counts = Counter(partition for _, partition in {row[:2] for row in rows})
    assert len(rows) == 1_000 and min(key_counts.values()) > 0.7 * max(
        key_counts.values()
    )
    assert {(row.partition, row.topic) for row in rows if row.key is None} == {
        (partition_id, "all events") for partition_id in range(3)
    }


def test_sends_are_deduplicated_per_producer(spark, topic, events):
    for producer, sequence_no in [
        ("a", 0),
        ("b", 0),
        ("a", 1),
        ("a", 1),
        ("a", 0),
        ("b", 0),
    ]:
        topic.send(events(0, 4), producer, sequence_no)
    topic.send(events(0, 0), "a", 2)
    assert sum(topic.end_offsets(spark)) == topic.read(spark).count() == 12
    with pytest.raises(ValueError, match="has 3 partitions"):
        FolderTopic(topic.path, 4).send(events(0, 1), "a", 3)


def test_interrupted_send_commits_nothing_and_can_be_retried(spark, topic, events):
    with outage(Folder, "write_text"):
        topic.send(events(0, 10), "app", 1)
    assert topic.read(spark).count() == 0 and not list(Path(topic.path).iterdir())
    topic.send(events(0, 10), "app", 1)
    assert topic.read(spark).count() == 10


def test_second_concurrent_commit_to_same_path_fails(spark, tmp_path):
    folder_a = Folder(spark, str(tmp_path))
    folder_b = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder_a.drafted("1"), folder_b.drafted(
        "1"
    ) as staging_dir:
        folder_b.write_text(f"{staging_dir}/note", "first")
    assert (folder_a.names(), folder_a.names("1")) == (["1"], ["note"])


def test_streamed_messages_are_assigned_partitions_and_offsets(
    spark, small_tables, output
):
    ingested_df = payments.payments_stream_ingest(spark, small_tables, output)
    messages_df = FolderTopic(f"{output}/payments_topic").read(spark)
    assert (
        messages_df.dropna(subset=["topic", "timestamp"]).count() == ingested_df.count()
    )
    assert_contiguous_offsets(
        messages_df.selectExpr("string(key)", "partition", "offset").collect()
    )


def test_groups_honor_starting_offsets_and_resume_independently(
    spark, topic, events, tmp_path, output
):
    topic.send(events(0, 2), "app", 1)
    assert consume_topic(spark, topic, "live", output, "latest") == []
    assert ConsumerGroup(topic, "live").position(spark) == (1, topic.end_offsets(spark))
    topic.send(events(2, 3), "app", 2)
    assert consume_topic(spark, topic, "archive", output) == [(1, 0), (1, 1), (1, 2)]
    assert consume_topic(spark, topic, "live", output, "latest") == [(2, 2)]

    topic.send(events(3, 5), "app", 3)
    assert consume_topic(spark, topic, "live", f"{tmp_path}/elsewhere") == [
        (3, 3),
        (3, 4),
    ]
    lag_df = messaging.consumer_lag(spark, topic).groupBy("consumer_group").sum("lag")
    assert_rows_equal(lag_df, [("archive", 2), ("live", 0)])


def test_group_consumes_exactly_once_after_partial_read_failure(
    spark, topic, events, output
):
    topic.send(events(0, 30), "app", 1)
    with outage(VersionedTable, "append", after=2, raised=StreamingQueryException):
        consume_topic(spark, topic, "archive", output, pace=Pace(files_per_batch=1))
    assert consume_topic(spark, topic, "archive", output) == [(1, i) for i in range(30)]


def test_streaming_job_can_start_from_latest_offset(spark, frame, topic, output):
    def send_cdc_event(member_id: int) -> None:
        envelope = {
            "after": {"email": "a@example.com"},
            "op": "c",
            "source": {"pos": member_id},
        }
        message_df = frame(
            "key string, value string", (str(member_id), json.dumps(envelope))
        )
        topic.send(message_df, "database", member_id)

    source = {"member_changes": ConsumerGroup(topic, "replica", "latest")}
    for member_id, expected in [(1, []), (2, [2])]:
        send_cdc_event(member_id)
        assert (
            column(members.member_table_replica(spark, source, output), "member_id")
            == expected
        )


def test_both_groups_consume_ratings_in_order(spark, rough_tables):
    consumed_df = messaging.topic_consumer_groups(spark, rough_tables)
    expected_sql = load_expected_sql()["consumed_ratings"]
    assert_matches_sql(
        consumed_df.drop("partition_no", "msg_offset"), rough_tables, expected_sql
    )
    group_records = defaultdict(list)
    for row in consumed_df.collect():
        group_records[row.consumer_group].append(
            (row.member_id, row.partition_no, row.msg_offset)
        )
    assert_contiguous_offsets(group_records["archive"])
    assert set(group_records["live"]) < set(group_records["archive"])
    assert {partition for _, partition, _ in group_records["live"]} == {0, 1, 2, 3}


def test_batch_is_published_in_requested_order(spark, frame, topic, tmp_path):
    frame("shop int, day int", (1, 3), (1, 1), (1, 2)).write.parquet(
        f"{tmp_path}/sales.parquet"
    )
    for _ in range(2):
        sent_df = messaging.topic_publish(
            spark, str(tmp_path), "sales", "shop", topic, 1, ["day"]
        )
    days_df = sent_df.selectExpr("offset", "from_json(string(value), 'day int').day")
    assert_rows_equal(days_df, [(0, 1), (1, 2), (2, 3)])


def test_row_numbers_per_key_continue_across_blocks(spark):
    df = spark.range(200).selectExpr("id * 3 AS at", "nullif(id % 4 DIV 2, 1) AS key")
    numbered_df = add_row_number_per_key(df, ["key"], "at", "place", block_size=50)
    assert_rows_equal(
        numbered_df,
        df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY at)"),
    )
    assert "windowspecdefinition(key#" in get_query_plan(
        numbered_df
    ) and ", _block#" in get_query_plan(numbered_df)


def test_polled_profiles_enrich_transactions_across_restarts(
    spark, frame, topic, tmp_path, output
):
    def run_job(profile_ids: list[int], *transactions: tuple[int, int | None]):
        payload = json.dumps({"timestamp": "2022-10-01T00:00:00"})
        messages = [
            (offset, "business_transactions", 0, datetime(2022, 10, 1), key, payload)
            for offset, key in transactions
        ]
        profiles = [(key, f"shop {key}", None, None, None, None) for key in profile_ids]
        frame(PROFILES_SCHEMA, *profiles).write.parquet(
            f"{tmp_path}/shops.parquet", mode="append"
        )
        frame(MESSAGES_SCHEMA, *messages).write.parquet(
            f"{tmp_path}/business_messages.parquet", mode="append"
        )
        data_dir = str(tmp_path)
        result_df = business.polled_profiles_run(
            spark, data_dir, "shops", "id", data_dir, output, topic
        )
        return result_df.select("round_no", "msg_offset", "title")

    with outage(VersionedTable, "append", after=2, raised=StreamingQueryException):
        run_job([1], (0, 1), (1, 2), (2, None))
    assert_rows_equal(run_job([]), [(1, 0, "shop 1")])
    topic.send(frame("key string, value string", ("1", None)), "editor", 1)
    assert_rows_equal(
        run_job([2], (3, 1), (4, 2)), [(1, 0, "shop 1"), (2, 4, "shop 2")]
    )


@pytest.mark.parametrize(
    ("name", "starting"), [("a/b", "latest"), ("_a", "latest"), ("a", "now")]
)
def test_group_rejects_invalid_name_or_starting_offset(topic, name, starting):
    with pytest.raises(ValueError, match="group"):
        ConsumerGroup(topic, name, starting)
