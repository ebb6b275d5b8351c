"""String helpers with no direct Spark built-in. Null input returns null unless stated otherwise."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by Unicode whitespace, including non-breaking spaces."""
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def contains_any(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Check whether the text contains any of ``terms``; case-insensitive for ASCII only."""
    if not terms:
        raise ValueError("at least one term is needed")
    return as_column(text).rlike("(?i)" + "|".join(re.escape(term) for term in terms))


def matches_wildcards(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Match the entire text against a LIKE pattern in which only ``%`` and ``_`` are special."""
    return F.like(text, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))


def quote_literal(text: ColumnOrName) -> Column:
    """Quote the text as a SQL string literal, doubling embedded single quotes."""
    return _enclose(text, "'", "'")


def quote_bracketed(name: ColumnOrName) -> Column:
    """Quote the name as a bracketed SQL identifier, doubling embedded closing brackets."""
    return _enclose(name, "[", "]")


def hash_key(*columns: ColumnOrName) -> Column:
    """Build an MD5 surrogate key from the ``|``-joined string values, treating null as empty."""
    key_parts = [
        F.coalesce(as_column(column).cast("string"), F.lit("")) for column in columns
    ]
    return F.md5(F.concat_ws("|", *key_parts))


def file_name(path: ColumnOrName) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def extract_directory(path: ColumnOrName) -> Column:
    """Return the path up to and including its last slash; empty if it has none."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def parse_digits(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a string of ASCII digits as an integer; null for other input or on overflow."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number like ``-4,310.50`` as a double; null for other input, including exponents."""
    cleaned = strip(F.replace(text, F.lit(",")))
    number = F.regexp_extract(cleaned, r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z", 0)
    return number.try_cast("double")


def _enclose(text: ColumnOrName, opening: str, closing: str) -> Column:
    escaped = F.replace(text, F.lit(closing), F.lit(closing * 2))
    return F.concat(F.lit(opening), escaped, F.lit(closing))
