"""Tests for JSON decoding, and for the post and comment loads against a pure Python reference."""

import html
import json
import re
from datetime import datetime
from decimal import Decimal

from millrace.operators.documents import (
    decode_members,
    decode_objects,
    decode_failure_reason,
)
from millrace.plans import content
from tests.support import assert_rows_equal, column, list_data_files, read_records


def read_responses(data_dir: str, endpoint: str) -> list[tuple[dict, dict | None]]:
    """Return the endpoint's responses, each with its parsed body (None if not a JSON object)."""

    def parse_body(body: str | None) -> dict | None:
        try:
            value = json.loads(body or "")
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    rows = read_records(f"{data_dir}/api_responses.parquet")
    return [
        (row, parse_body(row["body"])) for row in rows if row["endpoint"] == endpoint
    ]


def strip_html(markup: str | None) -> str | None:
    return markup and html.unescape(re.sub("<[A-Za-z/!][^>]*>", "", markup)).replace(
        "&nbsp;", " "
    )


def clean_post(post: dict) -> tuple:
    def get_nested(parent: str, field: str):
        return (post.get(parent) or {}).get(field)

    def parse_timestamp(field: str) -> datetime | None:
        try:
            return datetime.strptime(post.get(field) or "", "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None

    text = post.get("content") and re.sub("<[^>\n]*>", "", post["content"])
    return (
        post.get("title"),
        parse_timestamp("date_gmt"),
        parse_timestamp("modified_gmt"),
        text,
        None if text is None else len(text.split()),
        get_nested("author", "display_name"),
        get_nested("featured_image", "source"),
        get_nested("seo", "title"),
        get_nested("seo", "description"),
        get_nested("sponsor", "name") or "",
        [
            strip_html(comment.get("content"))
            for comment in get_nested("comments", "comments") or []
        ],
    )


def test_decoding_requires_a_single_valid_json_object(frame):
    # Intentionally invalid inputs.
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += [
        '{"a":1',
        '{"a":01}',
        '[{"a":1}]',
        '{"a":1},{"_seal":"0"}]',
        "[]",
        "null",
        "",
        None,
    ]
    df = frame("text string", (' {"a":1}\n',), ("{}",), *((text,) for text in invalid))
    nulls = [None] * len(invalid)
    assert column(decode_objects(df, "text", "a int"), "document") == [
        (1,),
        (None,),
        *nulls,
    ]
    assert column(decode_members(df, "text"), "members") == [{"a": "1"}, {}, *nulls]


def test_type_mismatch_nulls_only_the_affected_field(frame):
    cases = {
        '{"s": 5, "n": "5", "d": "1.5", "b": 1, "l": 1}': (None,) * 5,
        '{"s": {}, "n": 2147483648, "d": 1e10, "b": true}': (
            None,
            None,
            None,
            True,
            None,
        ),
        '{"s": "", "n": 1.5, "d": -1.005}': ("", None, Decimal("-1.01"), None, None),
        '{"n": -7, "d": 3, "l": [1, "x", 2]}': (
            None,
            -7,
            Decimal("3.00"),
            None,
            [1, None, 2],
        ),
    }
    schema = "s string, n int, d decimal(12,2), b boolean, l array<int>"
    decoded_df = decode_objects(
        frame("text string", *((text,) for text in cases)), "text", schema
    )
    assert column(decoded_df, "document") == list(cases.values())


def test_quoted_integers_are_digits_only(frame):
    texts = [json.dumps({"n": value}) for value in (-3, "012", "-3", " 1", 1.5, True)]
    df = frame("text string", *((text,) for text in texts))
    decoded_df = decode_objects(df, "text", "n bigint", quoted_integers=True)
    assert column(decoded_df, "document.n") == [-3, 12, None, None, None, None]


def test_decode_members_preserves_numeric_precision(frame):
    df = frame(
        "text string", ('{"a": 12345678901234567890.125, "b": {"c": [1]}, "d": null}',)
    )
    members = {"a": "12345678901234567890.125", "b": '{"c":[1]}', "d": None}
    assert column(decode_members(df, "text"), "members") == [members]


def test_valid_posts_are_cleaned_and_invalid_posts_quarantined(
    spark, rough_tables, output
):
    posts = read_responses(rough_tables, "posts")
    expected = [
        (row["response_id"], row["post_id"], *clean_post(post))
        for row, post in posts
        if post is not None
    ]
    assert_rows_equal(content.posts_clean_load(spark, rough_tables, output), expected)
    quarantined_ids = {
        row["response_id"] for row in read_records(f"{output}/posts/quarantine")
    }
    assert quarantined_ids == {
        row["response_id"] for row, post in posts if post is None
    }
    for stage in ("raw", "staged"):
        partitions = {
            file.parent.name for file in list_data_files(f"{output}/posts/{stage}")
        }
        assert partitions == {f"fetched_on={row['fetched_on']}" for row, _ in posts}


def test_comments_are_flattened_to_plain_text(spark, rough_tables):
    def clean_comment(page: dict, comment: dict) -> tuple:
        total = int(page["total"]) if str(page.get("total")).isdigit() else None
        return comment["id"], total, strip_html(comment["content"])

    expected = [
        (row["response_id"], position, row["post_id"], *clean_comment(page, comment))
        for row, page in read_responses(rough_tables, "comments")
        for position, comment in enumerate((page or {}).get("comments") or [])
        if comment.get("id") is not None and comment.get("content") is not None
    ]
    assert_rows_equal(content.comments_clean_load(spark, rough_tables), expected)


def test_duplicate_nested_key_does_not_affect_sibling_fields(frame):
    df = frame("text string", ('{"author":{"display_name":"a","x":1,"x":2}}',))
    decoded_df = decode_objects(df, "text", "author struct<display_name: string>")
    assert column(decoded_df, "document.author.display_name") == ["a"]
    assert column(decode_members(df, "text"), "members") == [
        {"author": '{"display_name":"a","x":2}'}
    ]


def test_body_exceeding_parser_limit_is_reported_as_too_large(frame):
    bodies_df = frame("size int", (5,), (2**27 + 1,)).selectExpr(
        "repeat('x', size) AS text"
    )
    assert column(bodies_df, decode_failure_reason("text")) == ["invalid", "too_large"]
