"""Tests for PII detection. All addresses and numbers are synthetic test data."""

import random
import re

from millrace.llm.personal_data import Recognizer, find_pii
from tests.llm.texts import with_conflicting_columns
from tests.support import get_query_plan


def is_luhn_valid(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (i % 2 + 1) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda match, digits: True,
        "ip": lambda match, digits: max(map(int, match.split("."))) <= 255,
        "card": lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        "phone": lambda match, digits: 8 <= len(digits) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_pii_spans(documents, texts: list) -> list[list[tuple]]:
    pii_df = find_pii(documents(*enumerate(texts)).repartition(4)).orderBy("doc_id")
    return [list(map(tuple, row.spans)) for row in pii_df.select("spans").collect()]


def test_spans_match_reference_regexes(documents):
    rng = random.Random(0)
    fragments = [
        *"@@..  -+(\né😀",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "0256",
        "007",
        "1.2",
        "9.8.7.6",
    ]
    fragments += ["+49 30 ", "12345", "4111 1111 1111 1111", "4111111111111112"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    for text, spans in zip(texts, collect_pii_spans(documents, texts), strict=True):
        assert [span[:3] for span in spans] == plain_spans(text), text


def test_validates_checksums_and_adjusts_score_by_context(documents):
    cases = {
        "pay DE89 3704 0044 0532 0130 00": [("iban", 4, 31, 0.85)],
        "pay GB82WEST12345698765433": [],
        "Bank: GB82WEST12345698765432": [("iban", 6, 28, 1.0)],
        "378282246310005": [],
        "378282246310005 (Amex)": [("short_card", 0, 15, 0.7)],
        "Amex 378282246310006": [],
        "card order 378282246310005": [],
        "discard 378282246310005": [],
        "order 4111111111111111": [("card", 6, 22, 0.55)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
        "SSN 123-45-6789, not 666-45-6789": [("ssn", 4, 15, 0.6)],
        f"SSN{' ' * 60}123-45-6789": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.6)],
        "call +1 (202) 555-0143": [("phone", 5, 22, 1.0)],
    }
    assert dict(zip(cases, collect_pii_spans(documents, list(cases)))) == cases


def test_context_window_extends_across_adjacent_matches(documents):
    # These numbers are synthetic test data.
    cases = {
        "SSN 123-45-6789, 234-56-7890": [("ssn", 4, 15, 0.6), ("ssn", 17, 28, 0.6)],
        "123-45-6789, 234-56-7890 (SSN)": [("ssn", 0, 11, 0.6), ("ssn", 13, 24, 0.6)],
        "call 202-555-0143 or 202-555-0199": [
            ("local_phone", 5, 17, 0.6),
            ("local_phone", 21, 33, 0.6),
        ],
        "Amex (exp 12/27): 378282246310005": [("short_card", 18, 33, 0.7)],
        "order 12: 4111111111111111": [("card", 10, 26, 0.55)],
    }
    assert dict(zip(cases, collect_pii_spans(documents, list(cases)))) == cases


def test_context_window_is_40_chars_regardless_of_match_density(documents):
    rng = random.Random(0)
    fragments = ["1", "1" * 25, " ", "é", "😀" * 9, "pin"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(200)]
    texts.append("1" * 60 + "pin" + "1" * 60)
    recognizer = Recognizer("digit", "[0-9]", lambda match: match == "1", 0.3, ("pin",))
    for row in find_pii(documents(*enumerate(texts)), [recognizer]).collect():
        positions = (match.start() for match in re.finditer("1", row.text))
        contexts = {
            pos: f"{row.text[:pos][-40:]} {row.text[pos + 1 : pos + 41]}"
            for pos in positions
        }
        expected = [
            pos
            for pos, context in contexts.items()
            if "pin" in re.findall("[a-zé]+", context)
        ]
        assert [span.start for span in row.spans] == expected, row.text


def test_handles_long_repetitive_texts_and_many_spans(documents):
    repetitive_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "+1" + "(" * 100_000,
    ]
    emails_text = "é a@b.co " * 5_000
    *repetitive_spans, long_domain_spans, email_spans = collect_pii_spans(
        documents, [*repetitive_texts, "a@b" + ".c" * 100_000, emails_text]
    )
    assert repetitive_spans == [[]] * len(repetitive_texts)
    assert long_domain_spans == [("email", 0, 200_003, 0.9)]
    assert [span[:3] for span in email_spans] == plain_spans(emails_text)


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(
    spark, documents, output
):
    documents((None, None), (1, ""), (1, ""), (2, "a@b.c")).write.parquet(output)
    pii_df = find_pii(with_conflicting_columns(spark.read.parquet(output), "spans"))
    assert sorted(len(row.spans) for row in pii_df.collect()) == [0, 0, 0, 1]
    assert not re.search("Python|Arrow|Exchange", get_query_plan(pii_df, "simple"))
    assert find_pii(documents()).count() == 0
