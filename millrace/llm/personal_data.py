"""PII detection: find candidate spans with regexes, validate them and score them by context.

Only built-in column expressions are used. The patterns use possessive quantifiers and lookbehinds,
which match the same spans as the plain forms but run in linear time and avoid deep recursion.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import let
from millrace.llm.corpus import text_or_empty

# A context keyword within CONTEXT_CHARS characters of a span adjusts its score by CONTEXT_WEIGHT.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. Those that fail ``confirm``
    are dropped without rematching. The rest get the base ``score``, which is raised by a nearby
    ``supporting`` keyword and lowered by an ``opposing`` one. ``hint`` is a cheap prefilter regex
    used to skip most texts; every match of ``pattern`` must contain a match of it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    hint: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(character: Column, index: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: (acc + value) % 10) == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    compact = F.replace(account, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(_extract_digits(match))


def _is_ip_address(match: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_REFERENCE_WORDS = ("invoice", "isbn", "order", "serial", "tracking")

# The first five meet the default threshold in any context. The rest need a supporting keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        score=0.9,
        supporting=("contact", "email", "mail"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        score=0.8,
        supporting=("address", "client", "host", "ip"),
        opposing=("release", "section", "version"),
    ),
    Recognizer(
        "card", _DIGIT_RUN, _card_validator(16, 19), 0.85, _CARD_WORDS, _REFERENCE_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.8,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        score=0.85,
        supporting=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        _card_validator(13, 15),
        0.4,
        _CARD_WORDS,
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<!\+[0-9]{1,3}[ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _digit_count_validator(10, 10),
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        score=0.3,
        supporting=("social security", "ssn"),
        opposing=_REFERENCE_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    *,
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of detected PII, replacing any existing column with that name.

    Each span has ``kind``, ``start``, ``end`` (zero-based code point offsets, end exclusive) and a
    ``score`` between ``min_score`` and 1. Spans are ordered by recognizer, then by start, and spans
    of different kinds may overlap. Each row's full text is searched independently, so IDs and
    duplicate rows do not affect the result. Null or empty text has no spans.
    """
    text_col = text_or_empty(text)
    hints = sorted({recognizer.hint for recognizer in recognizers})

    def run_recognizers(hint_flags: Column) -> Column:
        span_arrays = [
            F.when(
                hint_flags[hints.index(recognizer.hint)],
                _find_spans(text_col, recognizer),
            )
            for recognizer in recognizers
        ]
        return F.flatten(
            F.array_compact(F.array(*span_arrays).cast(f"array<{_SPANS_SCHEMA}>"))
        )

    spans = let(F.array(*(text_col.rlike(hint) for hint in hints)), run_recognizers)
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated and scored matches, or null if there are none.

    No built-in function returns all match offsets, so they are derived from the lengths of the
    matches and the gaps between them. The context is built from the same matches and gaps.
    """

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                let(
                    _extract_context(matches, gaps, index),
                    partial(_score_match, recognizer),
                ).alias("score"),
            )
            return F.when(recognizer.confirm(matches[index]), span)

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(
            F.transform(let(offset_deltas, _prefix_sums), build_span)
        )

    def get_valid_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return F.when(F.exists(matches, recognizer.confirm), spans)

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), get_valid_spans
    )


def _extract_context(matches: Column, gaps: Column, match_index: Column) -> Column:
    """Return the lowercased ``CONTEXT_CHARS`` characters on each side of a match.

    Slicing the text would rescan its code points from the start for every match. Instead, this
    concatenates up to ``CONTEXT_CHARS`` neighbouring matches and gaps on each side, which is enough
    because matches are never empty.
    """
    window_size = F.lit(CONTEXT_CHARS)
    preceding = F.transform(
        F.sequence(F.greatest(match_index - window_size, F.lit(0)), match_index),
        lambda i: F.right(F.concat_ws("", F.get(matches, i - 1), gaps[i]), window_size),
    )
    following = F.transform(
        F.sequence(
            match_index + 1, F.least(match_index + window_size, F.size(matches))
        ),
        lambda i: F.left(F.concat_ws("", gaps[i], F.get(matches, i)), window_size),
    )
    before = F.concat_ws("", preceding)
    after = F.concat_ws("", following)
    return F.lower(
        F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(keywords: Sequence[str]) -> Column:
        pattern = rf"(?<!\p{{L}})({'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
        return context.rlike(pattern).cast("int") if keywords else F.lit(0)

    adjustment = (
        has_keyword(recognizer.supporting) - has_keyword(recognizer.opposing)
    ) * CONTEXT_WEIGHT
    return F.least(F.round(adjustment + recognizer.score, 2), F.lit(1.0))


def _prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Each append copies the array, so the sums are built in chunks of about sqrt(n) elements.
    """
    chunk_size = F.ceil(F.sqrt(F.size(values))).cast("int")

    def append_chunk(sums: Column, start: Column) -> Column:
        indices = F.sequence(start, F.least(start + chunk_size, F.size(values)) - 1)
        chunk_sums = F.aggregate(
            indices,
            F.array(F.element_at(sums, -1)),
            lambda acc, index: F.array_append(
                acc, F.element_at(acc, -1) + values[index]
            ),
        )
        return F.concat(sums, F.slice(chunk_sums, 2, chunk_size))

    sums = F.aggregate(
        F.sequence(F.lit(0), F.size(values) - 1, chunk_size),
        F.array(F.lit(0)),
        append_chunk,
    )
    return F.slice(sums, 2, F.size(values))
