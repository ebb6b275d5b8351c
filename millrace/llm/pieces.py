"""SentencePiece encoding with source offsets, and decoding.

This module normalizes the text and records the source offset of every byte. The sentencepiece
library then tokenizes the normalized text, and piece boundaries are mapped back through that
alignment. The token IDs are identical to those the library produces for the original text.
"""

import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from millrace.functions.columns import named
from millrace.llm.batches import (
    list_array,
    slice_by_size,
    slice_text_batches,
    get_utf8_texts,
)
from millrace.llm.corpus import select_texts
from millrace.llm.piece_normalizer import (
    Normalizer,
    is_bpe_model,
    disable_normalization,
)

_ID_BATCH_SIZE = 2**20
_SEGMENT_BYTES = 2**14
_WORD_START = re.compile("(?<!▁)▁".encode())


class Encoding(NamedTuple):
    """Token IDs and offsets. Piece ``i`` covers the source UTF-8 bytes ``[begins[i], ends[i])``."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def encode_pieces(
    docs: DataFrame, model_path: str, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode each row, returning ``doc_id`` and the arrays ``ids``, ``begins`` and ``ends``.

    If one character produces several pieces, the last gets its span and the others get empty spans.
    No BOS or EOS tokens are added, and sampling is disabled. Null or empty text has no pieces. Each
    row is encoded in full and independently, regardless of its ID. Other columns are dropped, and
    empty input produces empty output. Aligning a very long text uses about 25x its size in memory.

    The model file is read on the driver and broadcast to the executors.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = AlignedEncoder(model_broadcast.value)
        for batch in slice_text_batches(batches):
            columns = map(list_array, zip(*map(encoder.encode, get_utf8_texts(batch))))
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", *Encoding._fields]
            )

    schema = "doc_id long, ids array<int>, begins array<int>, ends array<int>"
    return select_texts(docs, key, text).mapInArrow(encode_batches, schema)


def round_trip_pieces(
    docs: DataFrame,
    model_path: str,
    report_fn: Callable[[Encoding, str], tuple],
    report_schema: str,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode and decode each row, returning ``doc_id`` and the columns in ``report_schema``.

    ``report_fn`` computes those columns from each text's encoding and decoded text. Unlike chaining
    ``encode_pieces`` and ``decode_pieces``, which gives the same values, this uses one Python
    process per task and never transfers token IDs out of it.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    schema = StructType.fromDDL(f"doc_id long, {report_schema}")
    arrow_schema = to_arrow_schema(schema)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = AlignedEncoder(model_broadcast.value)
        decoder = SentencePieceProcessor(model_proto=model_broadcast.value)
        for batch in slice_text_batches(batches):
            reports = [
                report_fn(
                    encoding, decoder.decode(encoding.ids) if len(encoding.ids) else ""
                )
                for encoding in map(encoder.encode, get_utf8_texts(batch))
            ]
            yield pa.record_batch([batch["doc_id"], *zip(*reports)], arrow_schema)

    return select_texts(docs, key, text).mapInArrow(round_trip_batches, schema)


def decode_pieces(
    sequences: DataFrame, model_path: str, *, ids: str = "ids"
) -> DataFrame:
    """Replace the ``ids`` column with decoded ``text``, overwriting any existing ``text`` column.

    A null or empty array decodes to an empty string, and null IDs are skipped. An ID outside the
    model's vocabulary raises an error.
    """
    model_broadcast = sequences.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    passthrough_schema = sequences.drop(ids, "text").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_broadcast.value)
        for input_batch in batches:
            for batch in slice_by_size(
                input_batch, pc.list_value_length(input_batch["text"]), _ID_BATCH_SIZE
            ):
                texts = [
                    processor.decode(row.values.to_numpy()) if len(row) else ""
                    for row in batch["text"]
                ]
                yield batch.set_column(
                    len(passthrough_schema), "text", pa.array(texts, pa.string())
                )

    non_null_ids = F.coalesce(F.array_compact(named(ids)), F.array()).cast("array<int>")
    decoder_input = sequences.select(
        *map(named, passthrough_schema.names), non_null_ids.alias("text")
    )
    return decoder_input.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, StructField("text", StringType())]),
    )


class AlignedEncoder:
    """Encodes text with a SentencePiece model and maps each piece to its source byte range."""

    def __init__(self, model: bytes):
        self._normalize = Normalizer(model)
        self._cutter = processor = SentencePieceProcessor(
            model_proto=disable_normalization(model)
        )
        vocab_ids = list(range(len(processor)))
        pieces = [piece.encode() for piece in processor.id_to_piece(vocab_ids)]
        self._lengths = np.where(
            processor.is_byte(vocab_ids), 1, list(map(len, pieces))
        )
        # BPE only merges into vocabulary pieces, so if none spans a word boundary, no merge can.
        self._by_words = (
            is_bpe_model(model)
            and "▁".encode() in pieces
            and not any(_WORD_START.search(piece, 1) for piece in pieces)
        )

    def encode(self, source: bytes) -> Encoding:
        """Return the token IDs of UTF-8 text with each piece's start and end byte offsets."""
        text, offsets = self._normalize(source)
        ids, boundaries = [], [offsets[:1]]
        for start, segment in self._stretches(text):
            ids.append(np.array(self._cutter.encode(segment), np.int32))
            boundaries.append(
                offsets[start + self._piece_lengths(segment, ids[-1]).cumsum()]
            )
        piece_offsets = np.concatenate(boundaries, dtype=np.int32)
        return Encoding(np.concatenate(ids), piece_offsets[:-1], piece_offsets[1:])

    def _stretches(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Split long text at word boundaries to limit tokenizer memory, if IDs are unaffected."""
        start = 0
        while self._by_words and (
            match := _WORD_START.search(text, start + _SEGMENT_BYTES)
        ):
            yield start, text[start : match.start()]
            start = match.start()
        yield start, text[start:]

    def _piece_lengths(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        if self._cutter.unk_id() not in ids:
            return self._lengths[ids]
        # An unknown token has the length of the text it replaces.
        pieces = self._cutter.encode_as_pieces(text.decode())
        return np.array([len(piece.encode()) for piece in pieces])
