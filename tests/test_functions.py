"""Tests for column functions, with expected values computed by hand or in pure Python."""

import hashlib
import random
import time
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from millrace.functions import dates, images, lists, markup, numbers, strings
from tests.support import assert_rows_equal, column


@pytest.fixture
def texts(frame):
    return lambda *values: frame("text string", *((value,) for value in values))


def test_date_diff_counts_boundaries_not_elapsed_time(frame):
    new_year = (datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1970, 1, 1))
    df = frame(
        "a timestamp_ntz, b timestamp_ntz", new_year, new_year[::-1], (None, None)
    )
    diffs = F.array(
        *(dates.date_diff("a", "b", unit) for unit in dates.UNITS if unit != "week")
    )
    assert column(df, diffs) == [[1] * 9, [-1] * 9, [None] * 9]


def test_date_diff_weeks_start_on_sunday(frame):
    tuesday = date(2019, 12, 31)
    end_dates = [
        date(2019, 12, 28),
        date(2019, 12, 29),
        date(2020, 1, 4),
        date(2020, 1, 5),
    ]
    df = frame("a date, b date", *((tuesday, end) for end in end_dates))
    assert column(df, dates.date_diff("a", "b", "week")) == [-1, 0, 0, 1]


def test_timestamp_in_dst_gap_is_not_shifted(frame):
    dst_gap_df = frame("t timestamp_ntz", (datetime(2024, 3, 10, 2, 30, 1, 500),))
    assert dst_gap_df.select(
        dates.truncate("t", "hour"),
        dates.format_seconds("t"),
        dates.date_add("t", 5, "minute"),
    ).first() == (
        datetime(2024, 3, 10, 2),
        "2024-03-10 02:30:01",
        datetime(2024, 3, 10, 2, 35, 1, 500),
    )


def test_period_ends_and_date_arithmetic(frame):
    df = frame("t timestamp_ntz", (datetime(2024, 1, 31, 8),))
    period_ends = df.select(
        [dates.period_end("t", grain) for grain in dates.GRAINS]
    ).first()
    assert [f"{end:%m-%d}" for end in period_ends] == [
        "12-31",
        "03-31",
        "01-31",
        "02-04",
        "01-31",
    ]
    assert column(df, dates.date_add("t", 1, "month")) == [datetime(2024, 2, 29, 8)]
    assert dates.months_before(date(2024, 1, 31), 2) == date(2023, 11, 1)
    with pytest.raises(ValueError, match="fortnight"):
        dates.date_diff("t", "t", "fortnight")


def test_datetime_parsing_requires_valid_value_and_exact_format(texts):
    invalid = [
        "2023-02-29T00:00:00",
        "2024-02-29 00:00:00",
        "2024-02-29T24:00:00",
        "2024-2-9T1:2:3",
    ]
    invalid += [
        "0000-01-01T00:00:00",
        "2024-02-29T00:00:00Z",
        "2024-02-29T00:00:00\n",
        "",
        None,
    ]
    parsed = column(
        texts("2024-02-29T01:02:03", *invalid), dates.parse_iso_time("text")
    )
    assert parsed == [datetime(2024, 2, 29, 1, 2, 3)] + [None] * len(invalid)
    df = texts(
        "29-02-2024",
        "31-02-2024",
        "2024-02-01",
        "1-2-2024",
        "01-02-0000",
        "01-02-2024x",
    )
    assert (
        column(df, dates.parse_date("text", "dd-MM-yyyy"))
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_to_money_matches_decimal_half_up_rounding(frame):
    rng = random.Random(1)
    amounts = [1.005, -1.005, 2.675, 0.004999, -0.0, 999999999999999.9, 0.1 + 0.2]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 13), 3) for _ in range(3000)
    ]
    df = frame("x double", *((amount,) for amount in [*amounts, float("nan"), None]))
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in amounts
    ]
    assert column(df, numbers.to_money("x")) == [*expected, None, None]


def test_ratios_are_rounded_only_once(frame):
    df = frame("total bigint, n bigint", (1, 8), (-1, 8), (49_999_999, 10**10), (5, 0))
    ratios = column(df, numbers.rounded_ratio("total", "n", DecimalType(18, 2)))
    assert ratios == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.00"), None]


def test_text_helpers(texts):
    whitespace_df = texts("\n a\xa0b\u3000c \t", "", None)
    assert column(whitespace_df, strings.word_count("text")) == [3, 0, None]
    assert column(texts("\n a b\xa0"), strings.strip("text")) == ["a b"]
    assert column(texts("O'Hara", None), strings.quote_literal("text")) == [
        "'O''Hara'",
        None,
    ]
    assert column(texts("a]b"), strings.quote_bracketed("text")) == ["[a]]b]"]
    assert column(texts("a/b/c.sql", "c.sql"), strings.extract_directory("text")) == [
        "a/b/",
        "",
    ]
    digits_df = texts("007", "+7", "\N{ARABIC-INDIC DIGIT SEVEN}", "")
    assert column(digits_df, strings.parse_digits("text")) == [7] + [None] * 3
    prices_df = texts(" 4,310.50\n", "-.5", "1e3", "N/A", "NaN", "")
    assert (
        column(prices_df, strings.parse_decimal("text")) == [4310.5, -0.5] + [None] * 4
    )


def test_hash_key_treats_null_as_empty(frame):
    keys = column(frame("a int, b string", (7, None)), strings.hash_key("a", "b"))
    assert keys == [hashlib.md5(b"7|").hexdigest()]


def test_contains_any_is_case_insensitive_for_ascii_only(texts):
    kelvin_sign = "to\u212aen"
    has_term = strings.contains_any("text", ["token", "c++"])
    assert column(texts("TOKENS", kelvin_sign, "C++", "cc"), has_term) == [
        True,
        False,
        True,
        False,
    ]


def test_backslash_in_wildcard_pattern_is_literal(texts):
    is_match = strings.matches_wildcards("text", F.lit("a\\_%"))
    assert column(texts("a\\bc", "a_", "A\\b"), is_match) == [True, False, False]


def test_distinct_and_ordered_string_aggregation(frame):
    df = frame(
        "g int, text string, at int",
        (1, "b", 1),
        (1, "a", 3),
        (1, "b", 2),
        (2, None, 1),
    )
    agg_exprs = [lists.join_distinct("text"), lists.join_ordered("text", "at", "|")]
    assert_rows_equal(
        df.groupBy("g").agg(*agg_exprs), [(1, "a,b", "b|b|a"), (2, None, None)]
    )


def test_strip_tags_stops_at_line_feeds(texts):
    stripped = column(
        texts("a<b>c<d\ne>f &amp; <<g>h\r<i\r>"), markup.strip_tags("text")
    )
    assert stripped == ["ac<d\ne>f &amp; h\r"]


def test_html_to_text_decodes_entities_once(texts):
    cases = {
        "<p\n>1 < 2 &lt;b&gt;</p><!-- x -->": "1 < 2 <b>",
        "&amp;amp; &amp;nbsp;|&nbsp;|&#x2014;&#150;&notin;": "&amp;  |\xa0|\u2014\u2013\u2209",
        "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": "A \ufffd",
        "<br>": "",
        None: None,
    }
    assert column(texts(*cases), markup.html_to_text("text")) == list(cases.values())


def test_unclosed_tags_take_linear_time(texts):
    page_df = texts("<a " * 300_000)
    start_time = time.monotonic()
    stripped_cols = [markup.strip_tags("text"), markup.remove_markup("text")]
    assert page_df.select([F.length(col) for col in stripped_cols]).first() == (
        900_000,
        900_000,
    )
    assert column(page_df, markup.extract_element_text("text", "id", "x")) == [""]
    assert time.monotonic() - start_time < 20


def test_table_cells_are_extracted_from_malformed_html(texts):
    page = '<track><TR a="1>2"><th>h</th><TD>\n<b>A</b> &amp; B </TD><td></td></tr>'
    page += "<td>outside<tr><td>x<td>y"
    cells = F.transform(
        markup.table_rows("text"),
        lambda row: F.transform(markup.extract_row_cells(row), markup.cell_text),
    )
    assert column(texts(page), cells) == [[["A & B", ""], ["x", "y"]]]


def test_extract_element_text_requires_exact_attribute_match(texts):
    page = (
        "<i x-id='p'>1</i><i id=\"pq\">2</i><b ID='p' a='>'><u>3</u>4</b><i id=p>5</i>"
    )
    assert column(
        texts(page, "<p>none"), markup.extract_element_text("text", "id", "p")
    ) == ["34", ""]


def test_pixels_are_reshaped_and_binarized(frame):
    df = frame("levels array<int>", ([127, 128, 0, 255, 200],), ([],), (None,))
    pixels = column(df, images.binarize(images.reshape_pixels("levels", 2)))
    assert pixels == [[[0.0, 1.0], [0.0, 1.0], [1.0]], [], None]


def test_extract_element_text_skips_false_matches_and_handles_nested_tags(texts):
    cases = {
        '<b title="a>b" id="p">1</b>': "1",
        '<span id="p"><SPAN class="x">4,310</SPAN>.50</span> and <span>9</span>': "4,310.50",
        '<!-- <b id="p">0</b> --><b id="p">2<!-- </b> -->3</b>': "23",
        """<i title='see <b id="p">0</b>' alt=' id="p"'>0</i> a < b <b id=p>4""": "4",
        '<script>show("<b id=p>0</b>")</script><b id="p">5<br>6</b>': "56",
        None: None,
    }
    assert column(
        texts(*cases), markup.extract_element_text("text", "id", "p")
    ) == list(cases.values())


def test_html_to_texts_preserves_order_and_nulls(frame):
    df = frame(
        "texts array<string>",
        (["<b>a</b>", None, "&lt;"],),
        (["<i>b"],),
        ([],),
        (None,),
    )
    assert column(df, markup.html_to_texts("texts")) == [
        ["a", None, "<"],
        ["b"],
        [],
        None,
    ]
