"""Text extraction from HTML.

Tags are matched with regular expressions in the JVM. Each pattern also consumes unclosed tags,
so a page with many unmatched ``<`` characters is still parsed in linear time.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from millrace.functions.columns import ColumnOrName, let
from millrace.functions.strings import strip

# Matches the attributes of an opening tag; a quoted attribute value may contain '>'.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_COMMENT = r"<!--(?s:.*?)(?:-->|\z)"
_SCRIPT = r"(?is:<script\b.*?(?:</script|\z))"
# Code points have at most seven digits, and Python's int() rejects thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def strip_tags(text: ColumnOrName) -> Column:
    """Remove each span from ``<`` to the next ``>`` on the same line. Entities are not decoded."""
    return F.regexp_replace(text, r"<[^>\n]*+>|(<[^>\n]*+)", "$1")


def remove_markup(text: ColumnOrName) -> Column:
    """Remove tags and comments, including multiline ones, but keep comparisons like ``a < b``."""
    return F.regexp_replace(text, r"<[A-Za-z/!][^>]*+>|(<[A-Za-z/!][^>]*+)", "$1")


def html_to_text(text: ColumnOrName) -> Column:
    """Remove markup, decode entities once, and replace any remaining ``&nbsp;`` with a space.

    Spark has no HTML entity table, so decoding runs in a Python UDF. Only values containing an
    ampersand are sent to it.
    """
    stripped = remove_markup(text)
    decode_udf = F.arrow_udf(_decode_texts, StringType())
    return F.coalesce(
        decode_udf(F.when(F.contains(text, F.lit("&")), stripped)), stripped
    )


def html_to_texts(texts: ColumnOrName) -> Column:
    """Apply the ``html_to_text`` conversion to each array element, preserving order and nulls."""
    decode_udf = F.arrow_udf(_decode_lists, ArrayType(StringType()))
    stripped = F.transform(texts, remove_markup)
    escaped = F.transform(
        texts, lambda text: F.when(text.contains("&"), remove_markup(text))
    )
    decoded = decode_udf(
        F.when(F.exists(texts, lambda text: text.contains("&")), escaped)
    )
    return F.coalesce(
        F.zip_with(decoded, stripped, lambda x, y: F.coalesce(x, y)), stripped
    )


def table_rows(page: ColumnOrName) -> Column:
    """Extract the markup after each opening ``tr`` tag, up to the next one."""
    segments = F.split(page, "(?i)" + _opening_tag_pattern("tr"))
    return F.slice(segments, 2, F.size(segments))


def extract_row_cells(row: ColumnOrName) -> Column:
    """Extract the inner HTML of each ``td`` in a table row. As in HTML, end tags are optional."""
    cell_pattern = (
        "(?is)" + _opening_tag_pattern("td") + r"(.*?)(?=</?(?:td|th|tr|table)[\s>]|\z)"
    )
    return F.regexp_extract_all(
        F.split(row, r"(?i)</tr\s*>", 2)[0], F.lit(cell_pattern), 1
    )


def cell_text(cell: ColumnOrName) -> Column:
    """Strip tags and surrounding whitespace from a cell, and decode ``&amp;`` to ``&``."""
    return strip(F.replace(remove_markup(cell), F.lit("&amp;"), F.lit("&")))


def extract_element_text(page: ColumnOrName, attribute: str, value: str) -> Column:
    """Extract the text of the first element whose ``attribute`` equals ``value``; empty if none.

    Matches inside comments, scripts or other attribute values are ignored.
    """
    value = re.escape(value)
    target = rf"""\s(?i:{re.escape(attribute)})\s*=\s*(?:"{value}"|'{value}'|{value}(?=[\s>]))"""
    other_attrs = rf"""(?:(?!{target})(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>]))*+"""
    other_tag = rf"<[A-Za-z]{other_attrs}(?!{target})"
    prefix = rf"(?:[^<]++|{_COMMENT}|{_SCRIPT}|{other_tag}|<(?![A-Za-z]))*+"
    return let(
        F.regexp_extract(page, rf"(?s)\A{prefix}(.*)", 1), _extract_leading_element_text
    )


def _extract_leading_element_text(markup: Column) -> Column:
    """Extract the text of the element at the start of ``markup``, up to its matching end tag."""

    def track_depth(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.startswith("</"), -1).otherwise(1)
        in_element = (acc["depth"] > 0) | (acc["pieces"] == 0)
        segment_count = acc["pieces"] + (depth > 0).cast("int")
        next_acc = F.struct(depth.alias("depth"), segment_count.alias("pieces"))
        return F.when(in_element, next_acc).otherwise(acc)

    def join_element_segments(segments: Column) -> Column:
        initial = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("pieces"))
        return F.array_join(
            F.slice(segments, 1, F.aggregate(segments, initial, track_depth)["pieces"]),
            "",
        )

    tag = F.regexp_extract(markup, r"\A<([\w-]*)", 1)
    normalized = F.regexp_replace(
        markup, rf"{_COMMENT}|(<[A-Za-z][\w-]*+){_ATTRIBUTES}", "$1"
    )
    return remove_markup(
        let(
            F.split(normalized, F.format_string(r"(?i)(?=</?%s\s*>)", tag)),
            join_element_segments,
        )
    )


def _opening_tag_pattern(tag: str) -> str:
    return rf"<{tag}(?=[\s/>]){_ATTRIBUTES}>"


def _decode_entities(text: str | None) -> str | None:
    if text is None:
        return None
    return html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)).replace("&nbsp;", " ")


def _decode_texts(texts: pa.Array) -> pa.Array:
    return pa.array([_decode_entities(text) for text in texts.to_pylist()], texts.type)


def _decode_lists(lists: pa.Array) -> pa.Array:
    decoded = [
        texts and [_decode_entities(text) for text in texts]
        for texts in lists.to_pylist()
    ]
    return pa.array(decoded, lists.type)
