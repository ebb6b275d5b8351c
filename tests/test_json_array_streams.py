"""Tests for streaming JSON array files. All data is synthetic; some is intentionally malformed."""

import gzip
import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans import content
from millrace.sources.versioned import VersionedTable
from millrace.streaming.running import Pace
from tests.support import assert_rows_equal, outage


@pytest.fixture
def raw_dir(tmp_path) -> str:
    return str(tmp_path / "raw zone")


def make_thread(post_id: int, text: str = "made up") -> dict:
    return {"id": post_id, "total": "1", "comments": [{"id": 1, "content": text}]}


def write_raw_file(raw_dir: str, name: str, payload: list | bytes) -> Path:
    file = Path(raw_dir, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    )
    return file


def quarantined(spark, output: str):
    table = VersionedTable(spark, f"{output}/streamed_threads/quarantine")
    return table.read().selectExpr(
        "substring_index(path, '/', -1)", "element_no", "reason"
    )


def test_each_file_is_read_once_regardless_of_age(spark, raw_dir, output):
    assert content.comment_threads_stream(spark, raw_dir, output).isEmpty()
    first_file = write_raw_file(
        raw_dir, "2024-05-02/a.json", [make_thread(1), None, {"id": 9, "comments": []}]
    )
    content.comment_threads_stream(spark, raw_dir, output)
    os.utime(
        write_raw_file(raw_dir, "2024-05-01/b.json", [5, make_thread(2)]),
        (10**9, 10**9),
    )
    write_raw_file(
        raw_dir,
        "2024-05-02/c.json.gz",
        gzip.compress(json.dumps([make_thread(3)]).encode()),
    )
    write_raw_file(raw_dir, "2024-05-02/d.json", b'[{"id":')
    write_raw_file(raw_dir, "2024-05-02/_unfinished.json", b"[")
    batch_rows = content.comment_threads_load(spark, raw_dir).collect()
    first_file.write_text("would be refused if it were read again")

    threads_df = content.comment_threads_stream(spark, raw_dir, output)
    assert_rows_equal(threads_df, batch_rows)
    expected_dates = [
        (1, date(2024, 5, 2)),
        (2, date(2024, 5, 1)),
        (3, date(2024, 5, 2)),
    ]
    assert_rows_equal(threads_df.select("post_id", "ingest_date"), expected_dates)
    rejected = [
        ("a.json", 1, "null_element"),
        ("b.json", 0, "not_object"),
        ("d.json", None, "invalid"),
    ]
    assert_rows_equal(quarantined(spark, output), rejected)


@pytest.mark.parametrize("appends", [1, 2])
def test_restart_does_not_duplicate_threads_or_quarantined_rows(
    spark, raw_dir, output, appends
):
    write_raw_file(raw_dir, "2024-05-01/a.json", [make_thread(1), None])
    write_raw_file(raw_dir, "2024-05-01/large.json", [make_thread(2, "long " * 100)])
    args = spark, raw_dir, output, Pace(files_per_batch=1), 200
    with outage(VersionedTable, "append", appends, StreamingQueryException):
        content.comment_threads_stream(*args)
    assert_rows_equal(content.comment_threads_stream(*args).select("post_id"), [(1,)])
    rejected = [("a.json", 1, "null_element"), ("large.json", None, "too_large")]
    assert_rows_equal(quarantined(spark, output), rejected)
