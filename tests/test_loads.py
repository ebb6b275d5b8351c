"""Tests for merges, incremental tables, history tables and lakehouse loads."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.operators import merges
from millrace.operators.history import ByComparison, ByTimestamp, HistoryTable
from millrace.operators.incremental import IncrementalTable
from millrace.operators.lakehouse import Lakehouse, LoadSpec
from millrace.operators.shaping import conform_to_schema
from millrace.plans import content, ingest, members, staff
from millrace.plans.expected import load_expected_sql
from millrace.plans.staff.incremental import compare_schema_policies
from millrace.sources.cursor import Cursor
from millrace.sources.parquet import read_table
from millrace.sources.stores import Store
from millrace.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    list_data_files,
    get_query_plan,
    run_sql,
)

PEOPLE_SCHEMA = "id int, name string, age int"
MIDWEEK_WITH_LATE_ROWS = "changed_at < '2024-03-20' AND log_pos % 3 != 0"
JAN, FEB, MAR, APR = (date(2024, month, 15) for month in range(1, 5))


@pytest.fixture
def storage(spark, output):
    return VersionedTable(spark, output)


def test_upsert_updates_selected_columns_and_never_matches_null_keys(frame):
    target_df = frame(PEOPLE_SCHEMA, (1, "a", 10), (2, "b", 20), (None, "c", 30))
    source_df = frame(
        PEOPLE_SCHEMA, (1, None, 11), (3, "d", 40), (None, "e", 50), (None, "e", 50)
    )
    assert_rows_equal(
        merges.upsert(target_df, source_df, ["id"], update=["name"]),
        [
            (1, None, 10),
            (2, "b", 20),
            (None, "c", 30),
            (3, "d", 40),
            *[(None, "e", 50)] * 2,
        ],
    )


def test_upsert_inserts_when_extra_match_condition_fails(frame):
    target_df = frame(PEOPLE_SCHEMA, (1, "a", 10), (2, "b", 20))
    source_df = frame(PEOPLE_SCHEMA, (1, "x", 1), (2, "y", 2))
    merged_df = merges.upsert(
        target_df, source_df, ["id"], also_matching="target.age > 15"
    )
    assert_rows_equal(merged_df, [(1, "a", 10), (1, "x", 1), (2, "y", 2)])


@pytest.mark.parametrize(
    ("strategy", "first"),
    [
        ("insert_missing", [(1, "a", 1)]),
        ("upsert", [(1, "x", 2)]),
        ("delete_insert", [(1, "x", 2)]),
        ("apply_changes", []),
    ],
)
def test_batch_merge_is_idempotent(spark, frame, tmp_path, output, strategy, first):
    def merge_batch(run_date: date, *rows: tuple):
        frame(PEOPLE_SCHEMA, *rows).write.parquet(
            f"{tmp_path}/people.parquet", mode="overwrite"
        )
        return ingest.batch_merge(
            spark,
            str(tmp_path),
            "people",
            output,
            run_date,
            ["id"],
            strategy,
            is_delete="name = 'x'",
        )

    merge_batch(JAN, (1, "a", 1))
    merge_batch(FEB, (1, "x", 2), (2, "y", 3))
    assert_rows_equal(merge_batch(FEB, (1, "x", 2), (2, "y", 3)), [*first, (2, "y", 3)])


def test_conform_to_schema_casts_adds_and_drops_columns(frame):
    df = frame("AGE string, extra int", ("7", 1), ("seven", 2))
    conformed_df = conform_to_schema(df, frame(PEOPLE_SCHEMA).schema, lenient=True)
    assert_rows_equal(conformed_df, [(None, None, 7), (None, None, None)])


@pytest.mark.parametrize("stored", [[], [(1, "a", 1)], [(2, "b", 2)]])
def test_upsert_rejects_duplicate_source_keys(frame, storage, stored):
    table = IncrementalTable(storage)
    if stored:
        table.upsert(frame(PEOPLE_SCHEMA, *stored), ["id"])
    with pytest.raises(Exception, match='more than once: {"id":2}'):
        table.upsert(frame(PEOPLE_SCHEMA, (2, "x", 1), (2, "y", 1)), ["id"])
    assert_rows_equal(storage.read_or_empty(frame(PEOPLE_SCHEMA).schema), stored)


def test_append_missing_is_idempotent_and_preserves_existing_files(
    frame, storage, output
):
    table = IncrementalTable(storage)
    table.append_missing(frame(PEOPLE_SCHEMA, (1, "a", 1)), ["id"])
    initial_files = list_data_files(output)
    for _ in range(2):
        table.append_missing(
            frame(PEOPLE_SCHEMA, (1, "x", 2), (2, "b", 2), (2, "b", 2)), ["id"]
        )
    assert_rows_equal(table.read(), [(1, "a", 1), (2, "b", 2), (2, "b", 2)])
    assert {file.as_uri() for file in initial_files} <= set(table.read().inputFiles())


def test_apply_changes_is_idempotent_and_skips_empty_batches(frame, storage, output):
    table = IncrementalTable(storage)
    is_delete = F.col("name") == "gone"
    table.apply_changes(
        frame(PEOPLE_SCHEMA, (1, "a", 1), (2, "b", 1), (3, "c", 1)), ["id"], is_delete
    )
    changes_df = frame(
        PEOPLE_SCHEMA, (1, "x", 2), (1, "y", 2), (2, "z", 2), (2, "gone", 2)
    )
    for _ in range(2):
        table.apply_changes(changes_df, ["id"], is_delete)
    assert_rows_equal(table.read(), [(1, "x", 2), (1, "y", 2), (3, "c", 1)])
    files = list_data_files(output)
    table.apply_changes(frame(PEOPLE_SCHEMA), ["id"], is_delete)
    assert list_data_files(output) == files


def test_merge_rewrites_only_affected_id_ranges(frame, storage):
    table = IncrementalTable(storage, ids_per_part=10)
    table.full_refresh(
        frame(PEOPLE_SCHEMA, (1, "a", 1), (11, "b", 1), (12, "c", 1), (21, "d", 1))
    )
    table.upsert(frame(PEOPLE_SCHEMA, (31, "e", 1)), ["id"])
    first_partition = storage.parts["ids-10-0"]
    table.apply_changes(
        frame(PEOPLE_SCHEMA, (11, "x", 2), (21, "gone", 2)), ["id"], F.expr("id = 21")
    )
    assert storage.parts["ids-10-0"] == first_partition
    table.append(frame(PEOPLE_SCHEMA, (2, "f", 3)))
    table.delete_insert(frame(PEOPLE_SCHEMA, (31, "y", 3)), ["id"])
    assert sorted(column(table.read(), "name")) == ["a", "c", "f", "x", "y"]


def test_overwrite_since_rewrites_only_affected_month_partitions(frame, storage):
    def make_df(*days):
        return frame(
            "at timestamp_ntz", *((day and datetime(2024, *day),) for day in days)
        )

    table = IncrementalTable(storage)
    table.overwrite_since(make_df((1, 5), (2, 5), (2, 20), (3, 5), None), "at", FEB)
    january_partition = storage.parts["month-2024-01-01"]
    for _ in range(2):
        table.overwrite_since(make_df((1, 6), (2, 15), (4, 1), None), "at", FEB)
    assert_rows_equal(table.read(), make_df((1, 5), (2, 5), (2, 15), (4, 1), None))
    assert storage.parts["month-2024-01-01"] == january_partition


def test_schema_change_policies_handle_added_and_removed_columns(frame, caplog):
    batches = [frame("id int, old int", (1, 10)), frame("id int, new int", (2, 20))]
    assert_rows_equal(
        compare_schema_policies(batches),
        [
            ("ignore", "id,old", 1, 10, None),
            ("ignore", "id,old", 2, None, None),
            ("append_new_columns", "id,new,old", 1, 10, None),
            ("append_new_columns", "id,new,old", 2, None, 20),
            ("sync_all_columns", "id,new", 1, None, None),
            ("sync_all_columns", "id,new", 2, None, 20),
            ("fail", "id,old", 1, 10, None),
        ],
    )
    assert "added: ['new'], removed: ['old']" in caplog.text


def test_sync_all_columns_does_not_restore_dropped_values_and_uses_source_types(
    frame, storage
):
    table = IncrementalTable(storage, on_schema_change="sync_all_columns")
    table.append(frame("id int, x int", (1, 10)))
    table.append(frame("id int", (2,)))
    table.append(frame("id string, x int", ("three", 30)))
    assert_rows_equal(table.read(), [("1", None), ("2", None), ("three", 30)])


def test_timestamp_strategy_ignores_stale_rows(frame, storage):
    history = HistoryTable(storage, ["id"])
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    for name, updated_at in [
        ("a", early),
        ("b", late),
        ("stale", early),
        ("tied", late),
    ]:
        source_df = frame(
            "id int, name string, at timestamp_ntz", (1, name, updated_at)
        )
        history.snapshot(source_df, ByTimestamp("at"), JAN)
    versions_df = history.read().select("name", "valid_from", "valid_to")
    assert_rows_equal(versions_df, [("a", early, late), ("b", late, None)])


def test_snapshot_tracks_deletes_reinserts_and_new_columns(frame, storage):
    history = HistoryTable(storage, ["id"], close_missing=True)
    narrow_df = frame("id int, name string", (1, None))
    wide_df = frame(PEOPLE_SCHEMA, (1, None, None))
    for source_df, day in [
        (narrow_df, JAN),
        (narrow_df.limit(0), FEB),
        (narrow_df, MAR),
        (wide_df, APR),
    ]:
        for _ in range(2):
            history.snapshot(source_df, ByComparison(source_df.columns[1:]), day)
    versions_df = history.read().select("valid_from", "valid_to")
    assert_rows_equal(versions_df, [(JAN, FEB), (MAR, APR), (APR, None)])


def test_lakehouse_load_reports_counts_quarantines_and_recovers(
    spark, frame, tmp_path, monkeypatch
):
    staging_dir = f"{tmp_path}/staging"
    lake_dir = f"{tmp_path}/lake"
    frame(
        "Row_ID int, ID int, Name string, ModifiedDate timestamp_ntz, Extract_Date date",
        (1, 1, "first", datetime(2023, 1, 1), JAN),
        (2, 1, "tie winner", datetime(2023, 1, 1), JAN),
        (3, None, "keyless", datetime(2023, 1, 1), JAN),
        (4, 1, "recent", datetime(2024, 2, 13), FEB),
        (5, 2, "too old", datetime(2024, 2, 12, 23), FEB),
    ).write.parquet(staging_dir)
    for _ in range(2):
        assert_rows_equal(
            staff.lakehouse_load(spark, staging_dir, lake_dir, JAN, ["id"]),
            [(JAN, 3, 1, 1)],
        )
    lake = Lakehouse(spark, lake_dir, LoadSpec(["id"], "modifieddate", ["row_id"]))
    assert_rows_equal(lake.current().select("name"), [("tie winner",)])
    assert_rows_equal(lake.set_aside.read().select("name"), [("keyless",)])

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Lakehouse, "refresh_mart", None)
        lake.load(staging_dir, FEB)
    lake.catch_up(staging_dir)
    mart_df = spark.read.parquet(lake.mart_path)
    assert_rows_equal(mart_df.select("month_key", "name"), [(202402, "recent")])


@pytest.mark.parametrize(
    ("job", "table", "early"),
    [
        (staff.incremental_upsert, "employee_extracts", "extract_date < '2023-11-01'"),
        (
            staff.snapshot_hard_deletes,
            "employee_extracts",
            "extract_date < '2023-11-01'",
        ),
        (staff.incremental_insert_overwrite, "employee_extracts", "false"),
        (content.quote_history_append, "scraped_pages", "batch_date < '2023-06-20'"),
        (
            staff.snapshot_by_source_time,
            "employee_extracts",
            "extract_date < '2023-11-01'",
        ),
        (members.member_changes_export, "member_changes", "changed_at < '2024-03-18'"),
        (members.member_changes_export, "member_changes", MIDWEEK_WITH_LATE_ROWS),
        (members.member_change_merge, "member_changes", MIDWEEK_WITH_LATE_ROWS),
    ],
)
def test_job_resumes_from_existing_output(
    spark, small_tables, tmp_path, output, job, table, early
):
    source_df = read_table(spark, small_tables, table)
    for batch_filter in (F.expr(early), ~F.expr(early), F.lit(False)):
        source_df.filter(batch_filter).write.parquet(
            f"{tmp_path}/{table}.parquet", mode="append"
        )
        result_df = job(spark, str(tmp_path), output)
    assert_matches_sql(result_df, small_tables, load_expected_sql()[job.__name__])


def test_full_refresh_discards_existing_rows(spark, small_tables, rough_tables, output):
    staff.incremental_append(spark, rough_tables, output)
    rebuilt_df = staff.incremental_append(
        spark, small_tables, output, full_refresh=True
    )
    assert_matches_sql(
        rebuilt_df, small_tables, load_expected_sql()["incremental_append"]
    )


def test_quote_feed_receives_each_quote_exactly_once(spark, small_tables, output):
    content.quote_history_append(spark, small_tables, output)
    history_df = content.quote_history_append(spark, small_tables, output)
    assert_rows_equal(
        spark.read.json(f"{output}/quote_feed", history_df.schema), history_df
    )


def test_exports_are_sorted_and_recover_from_failure(
    spark, small_tables, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Cursor, "save", None)
        members.member_changes_export(spark, small_tables, output)
    members.member_changes_export(spark, small_tables, output, today=date(2024, 3, 13))
    processed_weeks = json.loads(
        Cursor(spark, f"{output}/positions/member_exports_weeks").load()
    )
    assert max(processed_weeks) == "2024-03-04"
    exported_df = members.member_changes_export(spark, small_tables, output)
    assert_matches_sql(
        exported_df, small_tables, load_expected_sql()["member_changes_export"]
    )
    for partition_dir in Path(output, "member_exports").glob("poll_week=*"):
        lines = [
            line
            for file in sorted(list_data_files(partition_dir))
            for line in file.open()
        ]
        versions = [json.loads(line)["change_version"] for line in lines]
        assert versions == sorted(versions, reverse=True)


def test_lakehouse_load_writes_only_changes_and_accepts_corrected_extract(
    spark, frame, tmp_path
):
    schema = "id int, name string, modified date, extract_date date"
    staging_dir = f"{tmp_path}/in"
    frame(
        schema, *((n, "old", JAN, JAN) for n in range(50)), (7, "new", FEB, FEB)
    ).write.parquet(staging_dir)
    lake = Lakehouse(spark, str(tmp_path), LoadSpec(["id"], "modified"))
    lake.load(staging_dir, JAN)
    initial_files = list_data_files(tmp_path / "curated")
    lake.load(staging_dir, FEB)
    assert (
        initial_files < list_data_files(tmp_path / "curated")
        and lake.curated.read().count() == 51
    )
    assert_rows_equal(lake.current().groupBy("name").count(), [("new", 1), ("old", 49)])

    frame(schema, (7, "corrected", FEB, FEB)).write.parquet(
        staging_dir, mode="overwrite"
    )
    lake.load(staging_dir, FEB)
    assert_rows_equal(
        lake.current().groupBy("name").count(), [("corrected", 1), ("old", 49)]
    )


def test_catch_up_reports_each_extract_and_current_view_uses_single_join(
    spark, frame, tmp_path
):
    rows = [
        (1, JAN, JAN),
        (1, JAN, JAN),
        (2, JAN, JAN),
        (1, FEB, FEB),
        (None, FEB, FEB),
    ]
    staged_df = frame("id int, modified date, extract_date date", *rows, (1, MAR, MAR))
    staged_df.write.parquet(f"{tmp_path}/in")
    lake = Lakehouse(
        spark, str(tmp_path), LoadSpec(["key"], "modified", renames={"id": "key"})
    )
    assert lake.catch_up(f"{tmp_path}/in") == [
        (JAN, 3, 2, 0),
        (FEB, 2, 1, 1),
        (MAR, 1, 1, 0),
    ]
    assert get_query_plan(lake.current(), "simple").count("Join") == 1
    assert lake.load(f"{tmp_path}/in", APR) == (APR, 0, 0, 0)
    assert_rows_equal(
        lake.current().select("key", "curated_date"), [(1, MAR), (2, JAN)]
    )


def test_upsert_uses_single_join(frame):
    merged_df = merges.upsert(
        frame(PEOPLE_SCHEMA, (1, "a", 1)), frame(PEOPLE_SCHEMA, (1, "b", 2)), ["id"]
    )
    assert get_query_plan(merged_df, "simple").count("Join") == 1


def test_check_strategy_ignores_column_case_and_supports_source_dates(frame, storage):
    history = HistoryTable(storage, ["id"])
    for name, modified in [("a", FEB), ("a", MAR), ("b", JAN), ("b", JAN)]:
        source_df = frame("id int, name string, modified date", (1, name, modified))
        history.snapshot(source_df, ByComparison(["NAME"], "Modified"), APR)
    versions_df = history.read().select("name", "valid_from", "valid_to")
    assert_rows_equal(versions_df, [("a", FEB, JAN), ("b", JAN, None)])


def test_persisted_check_snapshot_requires_new_column_start_date(
    spark, small_tables, output
):
    with pytest.raises(ValueError, match="department_from"):
        staff.snapshot_by_check(spark, small_tables, output)


def test_failure_after_publish_does_not_duplicate_quotes(
    spark, small_tables, output, monkeypatch
):
    def publish_then_fail(store, df, original_publish=Store.publish):
        original_publish(store, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish", publish_then_fail)
        content.quote_history_append(spark, small_tables, output)
    history_df = content.quote_history_append(spark, small_tables, output)
    assert_rows_equal(
        spark.read.json(f"{output}/quote_feed", history_df.schema), history_df
    )


def test_late_arriving_delete_clears_exported_week(
    spark, small_tables, tmp_path, output
):
    change_log_df = read_table(spark, small_tables, "member_changes")
    update_df = change_log_df.filter("op = 'u'").orderBy("log_pos").limit(1)
    delete_df = update_df.withColumns(
        {"op": F.lit("d"), "log_pos": F.col("log_pos") + 1}
    )
    for batch_df, expected_count in [(update_df, 1), (delete_df, 0)]:
        batch_df.write.parquet(f"{tmp_path}/member_changes.parquet", mode="append")
        assert (
            members.member_changes_export(spark, str(tmp_path), output).count()
            == expected_count
        )


def test_member_changes_since_resumes_from_saved_version(spark, small_tables, output):
    all_changes_df = members.member_changes_since(
        spark, small_tables, output, version=-1
    )
    replica = run_sql(small_tables, load_expected_sql()["member_table_replica"])
    assert all_changes_df.count() == replica.num_rows
    assert members.member_changes_since(spark, small_tables, output).count() == 0
    assert len(list(Path(output, "member_versions").iterdir())) == 1
