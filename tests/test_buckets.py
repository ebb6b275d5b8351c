"""Tests that a mutable table's bucketed base data is not shuffled or scanned unnecessarily."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame

from millrace.operators.lakehouse import Lakehouse, LoadSpec
from millrace.sources import buckets
from millrace.sources.buckets import BucketSpec
from millrace.sources.versioned import VersionedTable
from millrace.streaming.changelog import ChangelogTable
from tests.support import assert_rows_equal, list_data_files, get_query_plan

JANUARY = date(2024, 1, 10)
FEBRUARY = date(2024, 2, 10)
JUNE = date(2024, 6, 10)


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def count_shuffles_after_bucketed_scans(df: DataFrame) -> list[int]:
    """Count the shuffles downstream of each bucketed scan in the query plan."""
    ancestors, counts = [], []
    for line in get_query_plan(df, "simple").splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = [
            (node_depth, node) for node_depth, node in ancestors if node_depth < depth
        ]
        if "Bucketed: true" in line:
            counts.append(sum("Exchange" in node for _, node in ancestors))
        ancestors.append((depth, line))
    return counts


def count_files_per_bucket(table: VersionedTable) -> Counter:
    base_path, *_ = table.parts.values()
    return Counter(
        re.search(r"_(\d+)\.c000", file.name)[1] for file in list_data_files(base_path)
    )


def test_lakehouse_scans_base_without_shuffle_and_only_when_needed(spark, tmp_path):
    lakehouse = Lakehouse(spark, f"{tmp_path}/lake's", LoadSpec(["id"], "changed"))
    staging_dir = f"{tmp_path}/staging"

    def load_batch(day: date, ids: range) -> None:
        date_exprs = [
            f"DATE'{day}' AS extract_date",
            f"TIMESTAMP_NTZ'{day}' AS changed",
        ]
        spark.range(ids.start, ids.stop).selectExpr("id", *date_exprs).write.parquet(
            staging_dir, "append"
        )
        lakehouse.load(staging_dir, day)

    load_batch(JANUARY, range(100))
    load_batch(FEBRUARY, range(98, 102))
    assert count_shuffles_after_bucketed_scans(lakehouse.current()) == [0]
    assert set(count_files_per_bucket(lakehouse.curated).values()) == {1}
    load_batch(JUNE, range(99, 101))
    daily_counts_df = lakehouse.current().groupBy("curated_date").count()
    assert_rows_equal(daily_counts_df, [(JANUARY, 98), (FEBRUARY, 2), (JUNE, 2)])

    recent_df = lakehouse.written_since(date(2024, 2, 1))
    assert_rows_equal(
        recent_df.groupBy("curated_date").count(), [(FEBRUARY, 2), (JUNE, 2)]
    )
    assert not any("/00000001/" in file for file in recent_df.inputFiles())
    assert not any("buckets" in table.name for table in spark.catalog.listTables())


def test_compaction_preserves_bucketing_and_doubles_buckets_as_table_grows(
    spark, output, monkeypatch
):
    def make_changes(batch_id: int) -> DataFrame:
        return spark.range(batch_id * 50, batch_id * 50 + 100).selectExpr(
            "id", f"{batch_id} AS seq"
        )

    def write_spy(spec: BucketSpec, df: DataFrame, path: str) -> None:
        shuffle_counts.append(count_shuffles_after_bucketed_scans(df))
        original_write(spec, df, path)

    original_write = BucketSpec.write
    shuffle_counts = []
    storage = VersionedTable(spark, output)
    monkeypatch.setattr(BucketSpec, "write", write_spy)
    table = ChangelogTable(
        storage, make_changes(0).schema, ["id"], ["seq"], 1, in_order=True
    )
    for batch_id in range(4):
        table.merge(make_changes(batch_id), f"batch-{batch_id}")
    assert shuffle_counts == [[], [0], [0]]
    assert (
        len(count_files_per_bucket(storage)) == 8
        and max(count_files_per_bucket(storage).values()) <= 2
    )

    monkeypatch.setattr(buckets, "BUCKET_BYTES", 400)
    table.merge(make_changes(4), "batch-4")
    assert len(count_files_per_bucket(storage)) > 16
    assert_rows_equal(table.latest(), [(key, min(key // 50, 4)) for key in range(300)])


def test_bucket_count_is_bounded_power_of_two():
    sizes = [0, 2**30, 2**30 + 1, 10**12, 10**15]
    assert [BucketSpec.for_size(["id"], size).count for size in sizes] == [
        8,
        8,
        16,
        8_192,
        65_536,
    ]
