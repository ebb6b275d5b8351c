"""Tests for listing and reading files on the executors. All files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.sources.blobs import (
    list_files,
    list_labelled_files,
    name_matches_glob,
    read_files,
)
from tests.support import assert_rows_equal, column


@pytest.fixture
def tree(tmp_path):
    """Provide a function that writes files of the given sizes and returns their root directory."""

    def write_files(sizes: dict[str, int]) -> str:
        for path, size in sizes.items():
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_bytes(b"x" * size)
        return str(tmp_path)

    return write_files


def test_lists_files_recursively_and_skips_hidden_entries(spark, tree):
    visible_files = {"top": 1, "a/empty": 0, "a/b c/d=1/e/50%.gz": 3}
    root = tree(visible_files | {"_SUCCESS": 0, "a/.cache/kept": 1})
    Path(root, "a", "vacant").mkdir()
    assert_rows_equal(list_files(spark, root), visible_files.items())
    assert_rows_equal(list_files(spark, root, depth=0), [("top", 1)])


def test_skewed_label_in_nested_directories_is_listed_by_multiple_tasks(spark, tree):
    skewed_files = {
        f"train/cat/all/{shard}/{i}.png": 1 for shard in range(12) for i in range(3)
    }
    files_df = list_labelled_files(spark, tree(skewed_files | {"train/dog/1.png": 1}))
    # Each listing task writes its own file, so the input file name identifies the task.
    files_per_task = column(
        files_df.where("category = 'cat'").groupBy(F.input_file_name()).count(), "count"
    )
    assert (
        sum(files_per_task) == len(skewed_files)
        and max(files_per_task) <= len(skewed_files) / 3
    )


def test_reads_are_balanced_by_size_without_driver_file_index(spark, frame, tree):
    sizes = {f"{i}.gz": 2**20 if i < 12 else i for i in range(90)}
    root = tree(sizes)
    blobs_df = read_files(
        frame("path string, size long", *sizes.items()), root, task_bytes=3 * 2**20
    )
    sizes_df = blobs_df.selectExpr(
        "path", "length(content) AS size", "spark_partition_id() AS task"
    )
    sizes_pdf = sizes_df.toPandas()
    bytes_per_task = sizes_pdf.groupby("task")["size"].sum()
    assert dict(zip(sizes_pdf["path"], sizes_pdf["size"])) == sizes
    assert (
        len(bytes_per_task) == 6 and bytes_per_task.max() < 1.01 * bytes_per_task.min()
    )
    assert not any(root in file for file in blobs_df.inputFiles())


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [("*", [0, 1, 2, 3]), ("*.{png,jpg}", [0, 1]), ("[!b]?*b*t", [3])],
)
def test_matches_file_names_by_glob(frame, pattern, matching):
    files_df = frame(
        "id int, path string", *enumerate(["in/a.png", "b.jpg", "c.PNG", "a+b.png.txt"])
    )
    assert column(files_df.where(name_matches_glob(pattern)), "id") == matching
