"""Tests for JSON array parsing and the daily news load. All test data is synthetic."""

import gzip
import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from millrace.operators.documents import decode_elements
from millrace.plans import content
from millrace.sources.json_files import read_json_arrays
from millrace.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, column, list_data_files, outage
from tests.test_documents import clean_post, strip_html, read_responses

MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)


def read_response_elements(data_dir: str) -> dict[tuple[date, str], list]:
    """Group responses into arrays by day and endpoint. Non-object bodies remain invalid."""
    elements = defaultdict(list)
    for endpoint in ("posts", "comments"):
        for row, body in read_responses(data_dir, endpoint):
            invalid_element = 0 if row["body"] == "" else row["body"]
            element = invalid_element if body is None else body | {"id": row["post_id"]}
            elements[row["fetched_on"], endpoint].append(element)
    return elements


def compute_expected_log(elements: dict[tuple[date, str], list]) -> list[tuple]:
    """Compute the expected load outcome of each element in pure Python."""

    def classify(day: date, endpoint: str, element: object) -> tuple:
        if not isinstance(element, dict):
            return "null_element" if element is None else "not_object", None, None, None
        if endpoint == "posts":
            return "loaded", element["id"], 1, len(clean_post(element)[3] or "")
        posts = [
            post for post in elements.get((day, "posts"), []) if isinstance(post, dict)
        ]
        if element["id"] not in {post["id"] for post in posts}:
            return "orphan", element["id"], 0, 0
        raw_comments = filter(None, element.get("comments") or [])
        comments = [
            (comment.get("id"), comment.get("content")) for comment in raw_comments
        ]
        texts = [
            strip_html(text)
            for comment_id, text in comments
            if None not in (comment_id, text)
        ]
        return "loaded", element["id"], len(texts), sum(map(len, texts))

    return [
        (*key, *classify(*key, item))
        for key, items in elements.items()
        for item in items
    ]


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes a file to the raw zone and returns the zone's path."""

    def write_raw_file(path: str, text: str) -> str:
        file = tmp_path / "raw" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, "utf-8")
        return f"{tmp_path}/raw"

    return write_raw_file


def test_invalid_element_does_not_affect_other_elements(frame):
    text = '[{"id": 1, "id": 2}, null, 5, "{\\"id\\": 3}", [{"id": 4}], true, {"id": "x"}, {}]'
    expected = [
        (0, None, None, (2,)),
        (1, "null_element", "null", None),
        (2, "not_object", "5", None),
        (3, "not_object", '"{\\"id\\": 3}"', None),
        (4, "not_object", '[{"id":4}]', None),
        (5, "not_object", "true", None),
        (6, None, None, (None,)),
        (7, None, None, (None,)),
    ]
    elements_df = decode_elements(frame("text string", (text,)), "text", "id int")
    assert_rows_equal(
        elements_df.select("element_no", "reason", "raw", "document"), expected
    )


def test_malformed_or_non_array_json_yields_one_rejected_row(frame):
    reasons = {
        "[{}": "invalid",
        "[{}] x": "invalid",
        "[{}], [{}]": "invalid",
        "[{'id': 1}]": "invalid",
        "{}": "not_array",
        "null": "not_array",
        "<html>": "not_array",
        "": "not_array",
        None: "not_array",
    }
    input_df = frame(
        "given string, text string", *((text, text) for text in [*reasons, " [\n] "])
    )
    expected = [(text, None, reason) for text, reason in reasons.items()]
    elements_df = decode_elements(input_df, "text", "id int")
    assert_rows_equal(elements_df.select("given", "element_no", "reason"), expected)


def test_invalid_files_do_not_block_valid_files(spark, land):
    land("marked.json", '\N{BYTE ORDER MARK}[\n{"id": 1}\n]')
    land("empty.json", "")
    land("cut.json", '[{"id": 2}, {"id":')
    raw_dir = land("deep/er/large.json", json.dumps([{"id": 3}] * 20))
    Path(raw_dir, "packed.json.gz").write_bytes(gzip.compress(b'[{"id": 4}]'))
    elements_df = read_json_arrays(spark, raw_dir, "id int", max_file_bytes=100)
    expected = [
        ("marked.json", None, 1),
        ("cut.json", "invalid", None),
        ("large.json", "too_large", None),
        ("packed.json.gz", None, 4),
    ]
    actual_df = elements_df.selectExpr(
        "substring_index(path, '/', -1)", "reason", "document.id"
    )
    assert_rows_equal(actual_df, expected)
    assert read_json_arrays(spark, f"{raw_dir}/missing", "id int").count() == 0


def test_comment_threads_load_handles_invalid_and_large_elements(spark, land, output):
    def make_thread(post_id: int, text: str = "") -> dict:
        return {"id": post_id, "comments": [{"id": 1, "content": text}]}

    land("2024-05-01/odd.json", json.dumps([make_thread(1), None, 5, make_thread(2)]))
    raw_dir = land(
        "2024-05-01/huge.json",
        json.dumps([make_thread(3, "x" * 20_000_001), make_thread(4)]),
    )
    threads_df = content.comment_threads_load(spark, raw_dir, output)
    assert sorted(column(threads_df.filter("usable_comments = 1"), "post_id")) == [
        1,
        2,
        3,
        4,
    ]
    quarantine_df = spark.read.parquet(f"{output}/comment_threads/quarantine").drop(
        "path"
    )
    assert_rows_equal(
        quarantine_df, [(1, "null_element", "null"), (2, "not_object", "5")]
    )


def test_news_catch_up_matches_reference_implementation(spark, rough_tables, land):
    elements = read_response_elements(rough_tables)
    for (day, endpoint), items in elements.items():
        for i in range(2):
            raw_dir = land(
                f"{endpoint}/{day}/{i}.json", json.dumps(items[i::2], indent=1)
            )
    assert_rows_equal(
        content.news_catch_up(spark, raw_dir), compute_expected_log(elements)
    )


def test_daily_run_overwrites_serving_tables_and_is_safe_to_retry(spark, land, output):
    def read_serving(endpoint: str, column_name: str) -> list:
        return column(
            VersionedTable(spark, f"{output}/{endpoint}/serving").read(), column_name
        )

    comments = [{"id": 7, "content": 'a,"b"\n<i>c</i>'}]
    land(f"posts/{MAY_1}/a.json", json.dumps([{"id": 1, "content": "<p>hi</p>"}, None]))
    land(f"posts/{MAY_1}/cut.json", '[{"id": 2},')
    threads = [{"id": post_id, "comments": comments} for post_id in (1, 2)]
    raw_dir = land(f"comments/{MAY_1}/a.json", json.dumps(threads))
    first_day_log = [
        (MAY_1, "posts", "loaded", 1, 1, 2),
        (MAY_1, "posts", "null_element", None, None, None),
        (MAY_1, "comments", "loaded", 1, 1, 7),
        (MAY_1, "comments", "orphan", 2, 0, 0),
    ]
    with outage(VersionedTable, "replace", after=2):
        content.news_daily_run(spark, raw_dir, MAY_1, output)
    assert_rows_equal(
        content.news_daily_run(spark, raw_dir, MAY_1, output), first_day_log
    )
    assert read_serving("comments", "clean_comment") == ['a,"b"\nc']
    quarantine_df = spark.read.parquet(f"{output}/posts/quarantine")
    reasons_df = quarantine_df.selectExpr(
        "substring_index(path, '/', -1)", "reason", "ingest_date"
    )
    assert_rows_equal(
        reasons_df, [("a.json", "null_element", MAY_1), ("cut.json", "invalid", MAY_1)]
    )

    land(f"posts/{MAY_2}/a.json", '[{"id": 3}]')
    second_day_log = [(MAY_2, "posts", "loaded", 3, 1, 0)]
    assert_rows_equal(
        content.news_catch_up(spark, raw_dir, output), first_day_log + second_day_log
    )
    assert (read_serving("posts", "post_id"), read_serving("comments", "post_id")) == (
        [3],
        [],
    )
    partitions = {
        file.parent.name for file in list_data_files(f"{output}/posts/staged", "*.csv")
    }
    assert partitions == {f"ingest_date={day}" for day in (MAY_1, MAY_2)}
