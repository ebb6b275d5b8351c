"""Tests for tokenization, token record files and their index."""

import random
import struct
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from millrace.llm import byte_pairs, token_records
from millrace.llm.token_records import (
    serialize_record,
    parse_record,
    read_token_records,
    write_token_records,
)
from tests.llm.texts import generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer_path(vocabularies) -> str:
    return str(vocabularies / "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_encoding_matches_full_text_encoding(vocabularies, monkeypatch, name):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_BYTES", 30_000)
    tokenizer_json = (vocabularies / name).read_text("utf-8")
    rng = random.Random(0)
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = byte_pairs.WordwiseEncoder(tokenizer_json)
    fragments = [
        *"     \n\t\r\xa0\u2003\u3000\x85\x1c\0.!«é😀7",
        "the",
        "'s",
        "'",
        "ll",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts[3:]
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts)[3:])] == expected
    assert [len(ids) for ids in encoder.encode(pa.array(["", ""]))] == [0, 0]


def test_record_matches_documented_format_and_corruption_is_detected():
    def masked_crc32(data: bytes) -> bytes:
        checksum = zlib.crc32(data)
        return struct.pack(
            "<I", ((checksum >> 15) + (checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
        )

    payload = struct.pack("<q?B2H", 7, True, 2, 50_000, 2)
    length = struct.pack("<Q", 14)
    record = serialize_record(7, np.array([50_000, 2]))
    assert record == length + masked_crc32(length) + payload + masked_crc32(payload)
    assert parse_record(serialize_record(None, np.array([70_000])))[1].tolist() == [
        70_000
    ]
    # The records below are corrupted on purpose.
    bit_flipped = [
        record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]
        for i in range(len(record))
    ]
    for corrupted in [*bit_flipped, record[:-1], b""]:
        with pytest.raises(ValueError, match="damaged"):
            parse_record(corrupted)


def test_writes_sorted_files_and_reads_in_order_or_shuffled(
    spark, documents, tmp_path, tokenizer_path
):
    rows = [
        (None, "no id"),
        (-1, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(0, 40_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(3, 200)]
    output_dir = tmp_path / "with space"
    docs_df = with_conflicting_columns(
        documents(*random.Random(0).sample(rows, len(rows))), "start", "part"
    )
    write_token_records(
        docs_df, str(output_dir), tokenizer_path, end_id=2, file_text_bytes=50_000
    )

    reference = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in rows:
        expected.append(
            (
                doc_id,
                start,
                [*reference.encode(text or "", add_special_tokens=False).ids, 2],
            )
        )
        start += len(expected[-1][2])
    files = sorted(output_dir.glob("*.rec"))
    expected_bytes = b"".join(
        serialize_record(doc_id, np.array(ids)) for doc_id, _, ids in expected
    )
    assert (
        len(files) > 4
        and b"".join(file.read_bytes() for file in files) == expected_bytes
    )

    def read_rows(seed: int | None) -> list[tuple]:
        return list(
            map(tuple, read_token_records(spark, str(output_dir), seed).collect())
        )

    shuffled = read_rows(1)
    assert read_rows(None) == expected == sorted(shuffled, key=lambda record: record[1])
    assert expected != shuffled == read_rows(1)
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(output_dir), tokenizer_path, end_id=2)


def test_empty_input_produces_empty_index(spark, documents, output, tokenizer_path):
    write_token_records(documents(), output, tokenizer_path, end_id=2)
    assert read_token_records(spark, output).count() == 0


def test_order_is_deterministic_for_duplicate_doc_ids(
    spark, documents, tmp_path, tokenizer_path
):
    rows = [(1, generate_text(seed, 5)) for seed in range(6)]
    results = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        write_token_records(
            documents(*input_rows), str(tmp_path / name), tokenizer_path, end_id=2
        )
        results.append(read_token_records(spark, str(tmp_path / name)).collect())
    assert len(results[0]) == 6 and results[0] == results[1]


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(OSError, match="made-up"):
        with token_records._atomic_write(LocalFileSystem(), str(tmp_path), 0) as stream:
            stream.write(b"half a record")
            raise OSError("made-up outage")
    assert not list(tmp_path.iterdir())


def test_shuffled_batch_opens_each_file_once(tmp_path):
    for part, content in enumerate([b"aabbbcdd", b"eeeff"]):
        (tmp_path / f"part-{part:06d}.rec").write_bytes(content)
    index_entries = {
        "part": [1, 0, 0, 1, 0],
        "offset": [3, 6, 0, 0, 2],
        "length": [2, 2, 2, 3, 3],
    }
    filesystem = mock.Mock(wraps=LocalFileSystem())
    records = token_records._read_records(
        filesystem, str(tmp_path), pa.record_batch(index_entries)
    )
    assert records == [b"ff", b"dd", b"aa", b"eee", b"bbb"]
    assert filesystem.open_input_file.call_count == 2
