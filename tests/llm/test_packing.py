"""Tests for sequence packing, compared with concatenating and chunking token IDs in pure Python."""

import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import jobs
from millrace.llm.packing import pack_sequences
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, read_records


@pytest.fixture(scope="module")
def tokenizer(vocabularies) -> str:
    return str(vocabularies / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def brute_force(
    documents: list[tuple[int | None, list[int]]], seq_length: int
) -> list[tuple]:
    stream = [
        (doc_idx, i)
        for doc_idx, (_, ids) in enumerate(documents)
        for i in range(len(ids))
    ]
    sequences = []
    for start in range(0, len(stream), seq_length):
        window, segments, offset = stream[start : start + seq_length], [], 0
        for doc_idx, positions in groupby(window, lambda position: position[0]):
            (doc_id, ids), token_indices = documents[doc_idx], [i for _, i in positions]
            segments.append(
                (doc_id, token_indices[0], len(token_indices), len(ids), offset)
            )
            offset += len(token_indices)
        sequences.append(
            (
                start // seq_length,
                [documents[doc_idx][1][i] for doc_idx, i in window],
                segments,
            )
        )
    return sequences


def unpack_sequences(sequences_df) -> list[tuple]:
    rows = sequences_df.collect()
    return [
        (row.sequence_id, np.frombuffer(row.ids, "<u4").tolist(), row.pieces)
        for row in rows
    ]


@pytest.mark.parametrize(("length", "end_id"), [(7, 0), (256, 70_000)])
def test_sequences_match_brute_force_across_many_blocks(
    documents, settings, tokenizer, encode, length, end_id
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rows = [(seed, generate_text(seed, seed % 9)) for seed in range(40)]
    rows += [
        (None, "é😀 \n<|endoftext|>"),
        (1, None),
        (1, None),
        (2, ""),
        (3, generate_text(0, 3_000)),
    ] * 2
    docs_df = with_conflicting_columns(
        documents(*rows), "ids", "first", "part"
    ).coalesce(3)
    expected = brute_force(
        [(doc_id, [*encode(text), end_id]) for doc_id, text in rows], length
    )
    expected[-1][1].extend([9] * (length - len(expected[-1][1])))
    assert_rows_equal(
        unpack_sequences(pack_sequences(docs_df, tokenizer, end_id, length, pad_id=9)),
        expected,
    )


def test_job_packs_every_token_exactly_once(spark, small_tables, encode, output):
    segments_df = jobs.build_packed_sequences(spark, small_tables, output).orderBy(
        "sequence_id", "offset"
    )
    rows = read_records(f"{small_tables}/documents.parquet")
    remaining_docs = {row["doc_id"]: [*encode(row["text"]), 0] for row in rows}
    position = 0
    for doc_id, doc_segments in groupby(
        segments_df.collect(), lambda segment: segment.doc_id
    ):
        ids = np.array(remaining_docs.pop(doc_id), "<u4")
        start = 0
        for segment in doc_segments:
            checksum = zlib.crc32(ids[start : start + segment.length])
            assert segment == (
                doc_id,
                start,
                segment.length,
                checksum,
                len(ids),
                *divmod(position, 1024),
            )
            assert 0 < segment.length <= 1024 - segment.offset
            start = start + segment.length
            position = position + segment.length
        assert start == len(ids)
    assert not remaining_docs and len(read_records(f"{output}/sequences")) == -(
        -position // 1024
    )


def test_handles_unpadded_lengths_and_empty_input_and_rejects_zero_length(
    documents, tokenizer
):
    unpadded_df = pack_sequences(
        documents((1, ""), (2, "")).coalesce(1), tokenizer, 5, 8, unpadded=[2]
    )
    assert unpack_sequences(unpadded_df)[0][1] == [5, 5]
    assert pack_sequences(documents(), tokenizer, 0).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        pack_sequences(documents(), tokenizer, 0, length=0)
