"""Tests for SentencePiece encoding with source spans, using the library as the reference."""

import random
import tracemalloc
from itertools import product
from pathlib import Path

import pytest
import sentencepiece
from sentencepiece import SentencePieceProcessor

from millrace.llm.pieces import (
    AlignedEncoder,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_query_plan

EDGE_CASE_STRINGS = [
    *"   \t\n\xa0\u3000\u200b\x01▁ﬁ①㍿¨é😀𝔘Ａ",
    "e\u0301",
    "ｶﾞ",
    "\u1100\u1161\u11a8",
    "The",
    "<s>",
]


@pytest.fixture(scope="module")
def model_path(vocabularies) -> str:
    return str(vocabularies / "piece_bpe_32k.model")


def field(field_number: int, value: bytes | int) -> bytes:
    """Serialize a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def load_character_map(name: str) -> bytes:
    return (
        Path(sentencepiece.__file__).parent / "package_data" / f"{name}.bin"
    ).read_bytes()


def assert_matches_sentencepiece(model: bytes) -> None:
    rng = random.Random(0)
    encoder = AlignedEncoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    for _ in range(400):
        source = "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(9))).encode()
        ids, begins, ends = (values.tolist() for values in encoder.encode(source))
        expected = reference.encode_as_offset_mapping(source)
        assert (ids, list(zip(begins, ends))) == (
            expected["ids"],
            expected["offsets"],
        ), source


@pytest.mark.parametrize(
    ("rules", "add_space", "squeeze"),
    list(product([None, "nmt_nfkc_cf"], [0, 1], [0, 1])),
)
def test_ids_and_spans_match_across_normalizer_settings(
    model_path, rules, add_space, squeeze
):
    character_map = load_character_map(rules) if rules else b""
    normalizer_spec = field(2, character_map) + field(3, add_space) + field(4, squeeze)
    assert_matches_sentencepiece(
        Path(model_path).read_bytes() + field(3, normalizer_spec)
    )


@pytest.mark.parametrize("space_last", [0, 1])
def test_unknown_and_user_defined_pieces(space_last):
    pieces = [("<unk>", 2), ("①", 4), ("▁", 1), ("e", 1), ("f", 1), ("i", 1), ("fi", 1)]
    vocabulary = b"".join(
        field(1, field(1, text.encode()) + field(3, piece_type))
        for text, piece_type in pieces
    )
    trainer_spec = field(2, field(3, 2) + field(24, space_last))
    assert_matches_sentencepiece(
        vocabulary + trainer_spec + field(3, field(2, load_character_map("nmt_nfkc")))
    )


def test_spans_cover_text_and_decoding_round_trips(documents, model_path):
    rows = [
        (1, None),
        (2, ""),
        (3, " a\n😀é "),
        (3, " a\n😀é "),
        (None, "b"),
        (4, generate_text(0, 60_000)),
    ]
    reference = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(*rows), "ids", "begins"), model_path
    )
    for row in encoded_df.collect():
        source = (dict(rows)[row.doc_id] or "").encode()
        assert row.ids == reference.encode(source)
        assert (
            b"".join(source[begin:end] for begin, end in zip(row.begins, row.ends))
            == source
        )
    decoded_df = decode_pieces(
        with_conflicting_columns(encoded_df, "text"), model_path
    ).select("doc_id", "text")
    assert_rows_equal(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_large_text_matches_sentencepiece_with_linear_memory(model_path):
    rng = random.Random(0)
    lines = (
        generate_text(seed, 40) + "".join(rng.choices(EDGE_CASE_STRINGS, k=9))
        for seed in range(10_000)
    )
    source = "".join(lines).encode()
    model = Path(model_path).read_bytes()
    encoder = AlignedEncoder(model)
    tracemalloc.start()
    ids, begins, ends = encoder.encode(source)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(source) > 2.5 * 2**20 and peak_bytes < 30 * len(source)
    assert ids.tolist() == SentencePieceProcessor(model_proto=model).encode(source)
    assert (begins[0], ends[-1]) == (0, len(source)) and (ends >= begins).all()


def test_round_trip_uses_single_map_in_arrow(documents, model_path):
    docs_df = with_conflicting_columns(
        documents((1, None), (None, "a b"), (None, "a b")), "pieces"
    )
    report_fn = lambda encoding, text: (len(encoding.ends), text)
    schema = "pieces int, text string"
    result_df = round_trip_pieces(docs_df, model_path, report_fn, schema)
    assert get_query_plan(result_df, "simple").count("MapInArrow") == 1
    assert_rows_equal(result_df, [(1, 0, ""), (None, 2, "a b"), (None, 2, "a b")])


def test_null_ids_and_empty_tables(frame, documents, model_path):
    ids_df = frame("ids array<int>", (None,), ([],), ([None, 264],))
    assert_rows_equal(decode_pieces(ids_df, model_path), [("",), ("",), ("a",)])
    assert (
        decode_pieces(encode_pieces(documents(), model_path), model_path).count() == 0
    )
