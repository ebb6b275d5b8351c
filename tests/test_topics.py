"""Test streaming jobs on single files, partitioned directories and topics with synthetic data."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from millrace.cli import build_parser
from millrace.plans import business, content, members
from millrace.plans.expected import load_expected_sql
from millrace.sources.parquet import read_table
from millrace.streaming.sinks import ORIGIN_COLUMN, TopicTables
from millrace.streaming.topics import BrokerTopic, FolderTopic
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def topic(frame, tmp_path):
    """Return a function that appends key-value messages to a single-partition file-backed topic."""

    def publish(name: str, *messages: tuple[str, str | None]) -> FolderTopic:
        rows = [
            (key.encode(), value and value.encode(), name, 0, offset)
            for offset, (key, value) in enumerate(messages)
        ]
        schema = "key binary, value binary, topic string, partition int, offset bigint"
        frame(schema, *rows).write.parquet(f"{tmp_path}/{name}", mode="append")
        return FolderTopic(f"{tmp_path}/{name}")

    return publish


def make_envelope(position: int, op: str, **after: str) -> str:
    return json.dumps(
        {"after": after or None, "op": op, "ts_ms": 1_500, "source": {"pos": position}}
    )


@pytest.mark.parametrize(
    ("job", "table", "by"),
    [
        (business.business_transactions_parse, "business_messages", "topic"),
        (members.member_table_replica, "member_changes", "op"),
        (content.keyword_feed_filter, "documents", "lang"),
    ],
)
def test_streaming_jobs_read_partitioned_tables(
    spark, small_tables, tmp_path, job, table, by
):
    read_table(spark, small_tables, table).write.partitionBy(by).parquet(
        f"{tmp_path}/{table}.parquet"
    )
    assert_matches_sql(
        job(spark, str(tmp_path)), small_tables, load_expected_sql()[job.__name__]
    )


def test_business_messages_from_topic_match_table_source(spark, small_tables, tmp_path):
    epoch_seconds = F.expr("sent_at - TIMESTAMP_NTZ'1970-01-01'").cast("decimal(20,6)")
    read_table(spark, small_tables, "business_messages").select(
        F.col("business_id").cast("string").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        "topic",
        F.col("partition_no").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.timestamp_seconds(epoch_seconds).alias("timestamp"),
    ).write.parquet(f"{tmp_path}/topic")
    landed_df = business.topic_file_landing(
        spark, {"business_messages": FolderTopic(f"{tmp_path}/topic")}
    )
    assert_matches_sql(
        landed_df, small_tables, load_expected_sql()["topic_file_landing"]
    )


def test_enrichment_reads_ratings_and_members_from_topics(spark, topic):
    rating = {
        "rating_id": 9,
        "member_id": 1,
        "stars": 4,
        "rated_at": "2024-01-01T00:00:00",
    }
    topics = {
        "member_changes": topic(
            "changes", ("1", make_envelope(1, "c", email="a@example.com"))
        ),
        "ratings": topic("ratings", ("9", json.dumps(rating)), ("9", None)),
    }
    assert_rows_equal(
        members.ratings_enriched(spark, topics).select("stars", "email"),
        [(4, "a@example.com")],
    )


def test_cdc_topic_is_ingested_decoded_and_replicated_across_runs(spark, topic, output):
    # The second message is intentionally truncated.
    cdc_topic = topic(
        "changes", ("1", make_envelope(3, "u", email="new")), ("1", '{"op":"d"')
    )
    members.change_topic_ingest(spark, cdc_topic, output)
    topic(
        "changes",
        ("1", make_envelope(1, "c", email="old")),
        ("2", make_envelope(4, "d")),
        ("2", None),
    )
    change_log_df = members.change_topic_ingest(spark, cdc_topic, output)

    changed_at = datetime(1970, 1, 1, 0, 0, 1, 500_000)
    change_rows = [
        (1, "change", changed_at, "new"),
        (1, "change", changed_at, "old"),
        (2, "change", changed_at, None),
    ]
    non_change_rows = [(1, "quarantined", None, None), (2, "tombstone", None, None)]
    assert_rows_equal(
        change_log_df.select("member_id", "outcome", "changed_at", "email"),
        change_rows + non_change_rows,
    )
    assert spark.read.parquet(f"{output}/raw_messages").count() == 5
    quarantined_df = spark.read.parquet(f"{output}/change_log").filter(
        "outcome = 'quarantined'"
    )
    assert_rows_equal(
        quarantined_df.select("partition", "offset", "value"), [(0, 1, '{"op":"d"')]
    )
    replica_df = members.member_table_replica(
        spark, {"member_changes": cdc_topic}, output
    )
    assert_rows_equal(replica_df.select("member_id", "email"), [(1, "new")])


def test_field_name_case_variants_merge_into_one_column(spark, frame, output):
    name = "thirteenchars"
    case_variants = (
        "".join(
            letter.upper() if mask >> i & 1 else letter for i, letter in enumerate(name)
        )
        for mask in range(5_001)
    )
    messages = [("shop", json.dumps({variant: 1})) for variant in case_variants]
    tables = TopicTables(spark, output)
    tables.append(frame("topic string, payload string", *messages), "batch")
    assert_rows_equal(
        tables.table("shop").read().drop(ORIGIN_COLUMN).groupBy(name).count(),
        [("1", 5_001)],
    )


def test_cli_accepts_directory_or_topic_sources():
    topics_json = json.dumps(
        {"member_changes": {"servers": "broker:9092", "name": "members"}}
    )
    sources = [
        build_parser().parse_args(["member_table_replica", arg]).source
        for arg in ("in", topics_json)
    ]
    assert sources == ["in", {"member_changes": BrokerTopic("broker:9092", "members")}]
