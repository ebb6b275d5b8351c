"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import threading
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans import business, content, members, payments
from millrace.plans.expected import load_expected_sql
from millrace.sources.versioned import VersionedTable
from millrace.streaming import capture
from millrace.streaming.changelog import ChangelogTable
from millrace.streaming.running import Pace
from millrace.streaming.sinks import ORIGIN_COLUMN, TopicTables, append_batch
from tests.support import assert_matches_sql, assert_rows_equal, column, list_data_files

RATING_TABLES = ["ratings", "member_changes"]


def write_input_file(input_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{time.time_ns()}.parquet")


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (payments.payments_stream_ingest, ["payments"]),
        (content.keyword_feed_filter, ["documents"]),
        (members.member_table_replica, ["member_changes"]),
        (members.member_changes_unwrap, ["member_changes"]),
        (members.unhappy_member_alerts, RATING_TABLES),
        (members.ratings_median_by_status, RATING_TABLES),
        (business.business_profiles_table, ["business_messages"]),
        (business.topic_table_sink, ["business_messages"]),
    ],
)
def test_restart_with_late_data_matches_batch_result(
    spark, rough_tables, tmp_path, job, tables
):
    stream_table, *lookup_tables = tables
    for name in lookup_tables:
        write_input_file(
            tmp_path, name, pq.read_table(f"{rough_tables}/{name}.parquet")
        )
    rows = pq.read_table(f"{rough_tables}/{stream_table}.parquet")
    newer_half = rows.slice(len(rows) // 2)
    older_half = rows.slice(0, len(rows) // 2)
    for batch in (newer_half, older_half):
        write_input_file(tmp_path, stream_table, batch)
        result_df = job(spark, str(tmp_path), f"{tmp_path}/output")
    assert_matches_sql(result_df, rough_tables, load_expected_sql()[job.__name__])


@pytest.mark.parametrize("completed_writes", [2, 3, 4])
def test_partially_failed_batch_is_applied_exactly_once(
    spark, small_tables, output, monkeypatch, completed_writes
):
    original_write, writes = VersionedTable._write, []

    def write_then_fail(*args, **kwargs):
        writes.append(original_write(*args, **kwargs))
        if len(writes) == completed_writes:
            raise OSError("made-up outage")

    monkeypatch.setattr(VersionedTable, "_write", write_then_fail)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        members.ratings_top_people(spark, small_tables, output)
    ranking_df = members.ratings_top_people(spark, small_tables, output)
    assert_matches_sql(
        ranking_df, small_tables, load_expected_sql()["ratings_top_people"]
    )


def test_live_join_over_chronological_micro_batches_matches_batch_result(
    spark, rough_tables, tmp_path
):
    messages_pdf = pq.read_table(
        f"{rough_tables}/business_messages.parquet"
    ).to_pandas()
    schema = pq.read_schema(f"{rough_tables}/business_messages.parquet")
    for _, batch_pdf in messages_pdf.groupby(messages_pdf.sent_at.dt.floor("14D")):
        write_input_file(
            tmp_path,
            "business_messages",
            pa.Table.from_pandas(batch_pdf, schema, False),
        )
        time.sleep(0.01)
    joined_df = business.business_transactions_live_join(
        spark, str(tmp_path), pace=Pace(1)
    )
    assert_matches_sql(
        joined_df, rough_tables, load_expected_sql()["business_transactions_live_join"]
    )


def test_running_stream_ingests_new_files(spark, small_tables, tmp_path, output):
    changes = pq.read_table(f"{small_tables}/member_changes.parquet")
    write_input_file(tmp_path, "member_changes", changes.slice(0, 50))
    table = VersionedTable(spark, f"{output}/members")

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 60
        while len(table.parts) < count and time.monotonic() < deadline:
            time.sleep(0.2)

    def add_file_then_stop() -> None:
        wait_for_batches(1)
        write_input_file(tmp_path, "member_changes", changes.slice(50))
        wait_for_batches(2)
        for query in spark.streams.active:
            query.stop()

    threading.Thread(target=add_file_then_stop).start()
    replica_df = members.member_table_replica(
        spark, str(tmp_path), output, Pace(every="1 second")
    )
    assert_matches_sql(
        replica_df, small_tables, load_expected_sql()["member_table_replica"]
    )


def test_late_change_does_not_restore_deleted_key_after_compaction(
    spark, frame, output
):
    schema = "id int, seq int, deleted boolean"
    table = ChangelogTable(
        VersionedTable(spark, output), frame(schema).schema, ["id"], ["seq"], 2
    )
    assert table.current().count() == 0
    steps = [
        ([(1, 1, False), (2, 1, False)], [(1, 1), (2, 1)]),
        ([(1, 5, True)], [(2, 1)]),
        ([(3, 2, False)], [(2, 1), (3, 2)]),
        ([(1, 4, False), (3, 1, True)], [(2, 1), (3, 2)]),
        ([(1, 6, False)], [(1, 6), (2, 1), (3, 2)]),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        table.merge(frame(schema, *changes), f"batch-{batch_id}")
        assert_rows_equal(table.current(), expected)
        assert len(table.storage.parts) <= 2


def test_appended_batches_are_compacted_without_data_loss(spark, frame, output):
    table = VersionedTable(spark, output)
    for batch_id in (0, 1, 2, 3, 3, 4):
        append_batch(
            table, frame("n int", (batch_id,)), f"batch-{batch_id}", merge_every=3
        )
    assert sorted(column(table.read(), "n")) == [0, 1, 2, 3, 4]
    assert len(table.parts) == 3


def test_topic_tables_evolve_schema_without_data_loss(spark, frame, output):
    tables = TopicTables(spark, output)
    schema = "topic string, payload string"
    tables.append(
        frame(schema, ("a/b", "{}"), ("a/b", '{"n": 1, "later": null}')), "first"
    )
    payloads = ['{"N": "one", "later": [1], "x.y": true, "_origin": 0}', "plain text"]
    for _ in range(2):
        tables.append(
            frame(schema, *(("a/b", payload) for payload in payloads)), "second"
        )
    assert tables.topics() == ["a/b"]
    df = tables.table("a/b").read().drop(ORIGIN_COLUMN)
    assert df.columns == ["n", "__origin", "later", "x.y"]
    assert_rows_equal(
        df, [(None,) * 4, ("1", None, None, None), ("one", "0", "[1]", "true")]
    )
    assert_rows_equal(tables.set_aside.read(), [("a/b", "plain text", "invalid")])


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_landed_files_preserve_data_and_respect_row_limit(
    spark, rough_tables, output, file_format
):
    landed_df = business.topic_file_landing(
        spark, rough_tables, output, file_format, 100
    )
    assert_matches_sql(
        landed_df, rough_tables, load_expected_sql()["topic_file_landing"]
    )
    files = list_data_files(
        f"{output}/landed_{file_format}", "topic=*/partition_no=*/part-*"
    )
    header_lines = file_format == "csv"
    assert (
        max(len(file.read_text().splitlines()) for file in files) == 100 + header_lines
    )


def test_topic_names_round_trip_through_partition_paths(spark, small_tables, tmp_path):
    topics = ["", "a/b", "007", "a b+%41", "caf\xe9", "x\x00y"]
    messages = pq.read_table(f"{small_tables}/business_messages.parquet").slice(
        0, len(topics)
    )
    updated_messages = messages.drop_columns("topic").append_column(
        "topic", pa.array(topics)
    )
    write_input_file(tmp_path, "business_messages", updated_messages)
    landed_df = business.topic_file_landing(spark, str(tmp_path))
    assert sorted(column(landed_df, "topic")) == sorted(topics)


def test_invalid_transactions_are_quarantined_with_partition_and_offset(
    spark, rough_tables, output
):
    valid_df = business.business_transactions_parse(spark, rough_tables, output)
    quarantined_df = spark.read.parquet(f"{output}/transactions").where(
        "outcome = 'quarantined'"
    )
    messages_df = spark.read.parquet(f"{rough_tables}/business_messages.parquet")
    position_columns = ["partition_no", "msg_offset"]
    assert_rows_equal(
        valid_df.select(position_columns).union(
            quarantined_df.select(position_columns)
        ),
        messages_df.where("topic = 'business_transactions'").select(position_columns),
    )


def test_cdc_topic_routing_and_net_changes(frame):
    envelopes_df = frame(
        "topic string, id int, at int, op string, after_row struct<name: string>",
        ("db.people", 1, 1, "c", {"name": "a"}),
        ("db.people", 1, 2, "u", {"name": None}),
        ("other.db.people", 2, 3, "d", None),
    )
    routed_topics = column(envelopes_df, capture.rewrite_topic_name(r"db\.(.*)", "$1"))
    assert routed_topics == ["people", "people", "other.db.people"]
    net_changes_df = capture.compute_net_changes(
        envelopes_df, ["id"], "at", with_deletes=True
    )
    assert_rows_equal(net_changes_df, [(1, 2, "I", None), (2, 3, "D", None)])
