"""Tests for job side outputs: stored tables, published exports and log messages."""

import json
import logging
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.plans import members, payments, sales, staff, vehicles
from millrace.plans.expected import load_expected_sql
from millrace.sources.parquet import read_table
from millrace.sources.stores import Store
from millrace.sources.versioned import VersionedTable
from tests.support import assert_matches_sql, assert_rows_equal, column, list_data_files


def test_fact_build_logs_row_counts(spark, rough_tables, caplog):
    with caplog.at_level(logging.INFO, "millrace"):
        fact_df = sales.sales_fact_build(spark, rough_tables)
    line_count = read_table(spark, rough_tables, "lineitem").count()
    assert f"{line_count} source lines gave {fact_df.count()} fact rows" in caplog.text


def test_sales_mart_raises_on_join_fanout(spark, small_tables, tmp_path):
    for name in ("lineitem", "orders", "customer", "part", "supplier", "nation"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    regions = pq.read_table(f"{small_tables}/region.parquet")
    pq.write_table(pa.concat_tables([regions, regions]), tmp_path / "region.parquet")
    with pytest.raises(RuntimeError, match="but the mart has"):
        sales.sales_mart(spark, str(tmp_path))


def test_mart_refresh_does_not_rewrite_old_partitions(
    spark, small_tables, tmp_path, output
):
    extracts_df = read_table(spark, small_tables, "employee_extracts")
    is_latest = F.col("extract_date") == "2023-12-01"
    august_files = []
    for batch_filter in (~is_latest, is_latest):
        extracts_df.filter(batch_filter).write.parquet(
            f"{tmp_path}/employee_extracts.parquet", "append"
        )
        staff.employee_mart_refresh(spark, str(tmp_path), output, schema="people")
        august_files.append(
            list_data_files(f"{output}/employees/mart/month_key=202308")
        )
    assert august_files[0] and august_files[0] == august_files[1]
    mart_df = spark.table("people.employee_mart").select("month_key", "row_id")
    sql = f"SELECT month_key, row_id FROM ({load_expected_sql()['employee_mart_refresh']})"
    assert_matches_sql(mart_df, small_tables, sql)


def test_each_breakdown_has_its_own_export(spark, small_tables, output):
    totals_df = vehicles.vehicle_sales_clean_export(spark, small_tables, output)
    for breakdown in ("motorcycle_name", "motorcycle_group"):
        export_df = spark.read.csv(f"{output}/daily_totals_by_{breakdown}", header=True)
        assert export_df.columns == ["purchase_date", breakdown, "total_sum"]
        assert (
            export_df.count()
            == totals_df.filter(totals_df.breakdown == breakdown).count()
        )


def test_publishes_only_selected_columns_to_store(spark, small_tables, output):
    store = Store("parquet", {"path": output})
    vehicles.outside_store_publish(spark, small_tables, store=store, columns=["qty"])
    assert store.read(spark).columns == ["qty"]


def test_all_cdc_envelopes_are_archived_by_raw_topic(spark, small_tables, output):
    members.member_changes_unwrap(spark, small_tables, output)
    envelopes_df = read_table(spark, small_tables, "member_changes")
    assert_rows_equal(
        spark.read.parquet(f"{output}/raw_changes").drop("raw_topic"), envelopes_df
    )
    partition_dirs = {path.name for path in Path(output, "raw_changes").glob("*=*")}
    assert partition_dirs == {
        f"raw_topic={topic}-raw" for topic in column(envelopes_df, "topic")
    }


def test_fallback_alert_includes_raw_record(spark, rough_tables, output):
    members.unhappy_member_alerts(spark, rough_tables, output)
    outbox_df = VersionedTable(spark, f"{output}/alert_outbox").read()
    fallback_alerts = outbox_df.filter("alert_channel = 'general'").collect()
    assert fallback_alerts
    assert all(
        json.loads(alert.raw_record)["rating_id"] == alert.rating_id
        for alert in fallback_alerts
    )


def test_monotonic_payment_timestamps_advance_one_hour_per_step(spark, small_tables):
    rows = (
        payments.payment_timestamps(spark, small_tables, monotonic=True)
        .dropna()
        .collect()
    )
    assert len({row.base_time - timedelta(hours=row.step) for row in rows}) == 1
