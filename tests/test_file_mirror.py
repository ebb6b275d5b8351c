"""Tests for syncing a directory tree to a table, using synthetic files."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from millrace.operators.file_mirror import FileMirror
from millrace.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, outage


@pytest.fixture
def root(tmp_path) -> Path:
    (tmp_path / "tree" / "deep").mkdir(parents=True)
    return tmp_path / "tree"


def write(root: Path, files: dict[str, bytes], second: int) -> None:
    for path, content in files.items():
        (root / path).write_bytes(content)
        os.utime(root / path, (second, second))


def test_only_new_and_changed_files_are_read(spark, root, output):
    mirror = FileMirror(spark, output)
    write(
        root,
        {"same": b"1", "grown": b"2", "deep/restored": b"3", "gone": b"4"},
        second=100,
    )
    assert mirror.sync(str(root)) == 4
    write(root, {"grown": b"22", "deep/empty": b""}, second=100)
    write(root, {"deep/restored": b"0"}, second=50)
    (root / "gone").unlink()
    assert [mirror.sync(str(root)) for _ in range(2)] == [4, 0]

    changed_files = {"grown": b"22", "deep/empty": b"", "deep/restored": b"0"}
    contents_table = VersionedTable(spark, f"{output}/contents")
    assert list(contents_table.parts) == ["1", "2"]
    assert_rows_equal(
        contents_table.read(["2"]).select("path", "content"), changed_files.items()
    )
    assert_rows_equal(mirror.files(), [("same", b"1"), *changed_files.items()])
    expected_index = [
        ("same", "added", 1),
        ("grown", "changed", 2),
        ("deep/restored", "changed", 2),
        ("deep/empty", "added", 2),
        ("gone", "removed", 2),
    ]
    assert_rows_equal(mirror.index().select("path", "change", "run_no"), expected_index)


def test_failed_sync_exposes_no_rows_and_can_be_retried(spark, root, output):
    mirror = FileMirror(spark, output)
    write(root, {"a.png": b"first", "notes.txt": b"other"}, second=1)
    with outage(VersionedTable, "append"):
        mirror.sync(str(root), "*.png")
    assert mirror.files().count() == 0
    write(root, {"a.png": b"later"}, second=2)
    mirror.sync(str(root), "*.png")
    assert_rows_equal(mirror.files(), [("a.png", b"later")])


def test_empty_directory_clears_table_but_missing_directory_raises(spark, root, output):
    mirror = FileMirror(spark, output)
    write(root, {"a": b"1"}, second=1)
    mirror.sync(str(root))
    with pytest.raises(PythonException, match="FileNotFoundError"):
        mirror.sync(f"{root}/unmounted")
    (root / "a").unlink()
    assert mirror.sync(str(root)) == 1
    assert mirror.files().count() == 0
