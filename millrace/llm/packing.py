"""Pack documents into fixed-length training sequences by concatenating and splitting token IDs.

1. Each partition tokenizes its documents and stores the token IDs in blocks of a few megabytes,
   each with its offset within the partition.
2. A prefix sum over the partition totals converts these to global offsets.
3. Each block is split at multiples of the sequence length, with one boundary record per document
   piece.

Token IDs are not shuffled, except for sequences that span blocks. Those are assembled from block
heads and tails, which are also stored separately to avoid rereading the full blocks.
"""

from collections.abc import Collection, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.execution import (
    broadcast_if_small,
    checkpoint,
    configured,
    create_small_dataframe,
)
from millrace.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_bytes,
    buffers_to_strings,
    slice_text_batches,
)
from millrace.llm.byte_pairs import WordwiseEncoder
from millrace.llm.corpus import select_texts

ID_BYTES = 4

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "first": pa.int64(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "width": pa.int32(),
        "ids": pa.binary(),
        "head": pa.binary(),
        "tail": pa.binary(),
    }
)
_BOUNDARY_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_WINDOW_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_BOUNDARY_TYPE)}
)

# By default, Parquet checks buffer size only every 100 rows, and Spark reads thousands at once.
_LARGE_ROW_CONF = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    length: int = 1024,
    *,
    pad_id: int | None = None,
    unpadded: Collection[int] = (),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per sequence: ``sequence_id`` (consecutive from 0), ``ids`` and ``pieces``.

    Each text is tokenized in full and followed by ``eos_id``. Documents are packed in row order, so
    sort or shuffle them first if needed. ``ids`` holds ``length`` little-endian 32-bit integers.
    Only the last sequence can have fewer tokens. It is padded with ``pad_id`` (default ``eos_id``)
    unless its token count is in ``unpadded``.

    ``pieces`` has one boundary record per document in the sequence: ``doc_id``, ``start`` (token
    offset in the document), ``length``, ``doc_tokens`` and ``offset`` (position in the sequence).

    Null or empty text produces only the EOS token, and long text can span multiple sequences. Rows
    with null or duplicate IDs are packed too. Other columns are ignored, and empty input produces
    no sequences. Each task holds a few megabytes of text, or a single longer text.
    """
    if length < 1:
        raise ValueError(f"a sequence has room for at least one id, not {length}")
    spark = docs.sparkSession
    with limit_arrow_batch_bytes(spark), configured(spark, _LARGE_ROW_CONF):
        checkpointed = checkpoint(
            _tokenize_to_blocks(
                select_texts(docs, key, text), tokenizer_path, eos_id, length
            )
        )
    blocks = _with_global_offsets(checkpointed)
    num_tokens = F.col("n_tokens")

    head_length = F.least(
        F.pmod(-F.col("first"), F.lit(length)).cast("int"), num_tokens
    )
    tail_length = (num_tokens - head_length) % length
    aligned_segments = [
        _slice_block_ids("ids", F.lit(0), head_length, num_tokens - tail_length)
    ]
    boundary_segments = [
        _slice_block_ids("head", F.lit(0), F.lit(0), head_length),
        _slice_block_ids(
            "tail",
            F.greatest(num_tokens - length, F.lit(0)),
            num_tokens - tail_length,
            num_tokens,
        ),
    ]
    padding = (eos_id if pad_id is None else pad_id).to_bytes(ID_BYTES, "little")
    skip_padding = F.length("ids").isin([size * ID_BYTES for size in unpadded])
    padded_ids = F.rpad("ids", length * ID_BYTES, F.lit(padding))
    merged = _merge_fragments(_split_into_windows(blocks, boundary_segments, length))
    padded = merged.withColumn(
        "ids", F.when(skip_padding, F.col("ids")).otherwise(padded_ids)
    )
    return _split_into_windows(blocks, aligned_segments, length).unionByName(padded)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per boundary record, with its ``sequence_id`` and its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        (F.col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def _tokenize_to_blocks(
    corpus: DataFrame, tokenizer_path: str, eos_id: int, length: int
) -> DataFrame:
    """Tokenize into blocks. ``first`` is the offset in the partition; ``width`` is bytes per ID."""
    tokenizer_broadcast = corpus.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        encoder = None
        for batch in slice_text_batches(batches, BATCH_BYTES):
            encoder = encoder or WordwiseEncoder(tokenizer_broadcast.value)
            encoded = encoder.encode(batch["text"])
            token_counts = np.array([len(ids) for ids in encoded])
            ids = np.insert(np.concatenate(encoded), token_counts.cumsum(), eos_id)
            ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
            doc_fields = batch["doc_id"].to_pylist(), token_counts + 1
            buffers = (
                segment.tobytes() for segment in (ids, ids[:length], ids[-length:])
            )
            block = partition_id, offset, len(ids), *doc_fields, ids.itemsize, *buffers
            yield pa.record_batch([[value] for value in block], _BLOCK_SCHEMA)
            offset += len(ids)

    return corpus.mapInArrow(encode_batches, from_arrow_schema(_BLOCK_SCHEMA))


def _with_global_offsets(blocks: DataFrame) -> DataFrame:
    """Add the token count of all preceding partitions to each block's ``first`` offset."""
    partition_totals = dict(sorted(blocks.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    offsets = create_small_dataframe(
        blocks.sparkSession, partition_offsets, "part int, before long"
    )
    joined = blocks.join(
        broadcast_if_small(offsets, size=12 * len(partition_totals)), "part"
    )
    return joined.withColumn("first", F.expr("first + before"))


def _slice_block_ids(
    column: str, column_offset: Column, begin: Column, end: Column
) -> Column:
    """Slice block tokens ``[begin, end)`` from a column whose data starts at ``column_offset``."""
    width = F.col("width")
    ids = F.substring(
        column, (begin - column_offset) * width + 1, (end - begin) * width
    )
    return F.struct((F.col("first") + begin).alias("begin"), ids.alias("ids"))


def _split_into_windows(
    blocks: DataFrame, segments: list[Column], length: int
) -> DataFrame:
    """Split the given segments of each block at multiples of ``length``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _split_segment(segment, length)

    segment_rows = blocks.select(
        "first", "doc_ids", "doc_tokens", "width", F.inline(F.array(*segments))
    )
    return segment_rows.where(F.length("ids") > 0).mapInArrow(
        split_batches, from_arrow_schema(_WINDOW_SCHEMA)
    )


def _split_segment(segment: pa.StructScalar, length: int) -> pa.RecordBatch:
    ids = np.frombuffer(
        segment["ids"].as_buffer(), f"<u{segment['width'].as_py()}"
    ).astype("<u4")
    begin = segment["begin"].as_py()
    end = begin + len(ids)
    doc_tokens = segment["doc_tokens"].values.to_numpy()
    doc_starts = segment["first"].as_py() + doc_tokens.cumsum() - doc_tokens

    window_bounds = np.arange(begin // length * length, end + length, length).clip(
        begin, end
    )
    split_points = np.union1d(window_bounds, doc_starts.clip(begin, end))
    piece_starts = split_points[:-1]
    doc_indices = doc_starts.searchsorted(piece_starts, "right") - 1
    records = pa.StructArray.from_arrays(
        [
            segment["doc_ids"].values.take(doc_indices),
            piece_starts - doc_starts[doc_indices],
            np.diff(split_points),
            doc_tokens[doc_indices],
            piece_starts % length,
        ],
        fields=list(_BOUNDARY_TYPE),
    )
    pieces = pa.ListArray.from_arrays(
        split_points.searchsorted(window_bounds).astype(np.int32), records
    )
    token_bytes = buffers_to_strings(ids, (window_bounds - begin) * ID_BYTES).view(
        pa.binary()
    )
    return pa.record_batch(
        [window_bounds[:-1] // length, token_bytes, pieces], _WINDOW_SCHEMA
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each sequence's fragments in order. A sequence has at most one fragment per token."""
    fragment = F.struct(F.col("pieces")[0]["offset"].alias("offset"), "ids", "pieces")
    sorted_fragments = F.sort_array(F.collect_list(fragment))
    grouped = fragments.groupBy("sequence_id").agg(sorted_fragments.alias("all"))
    ids = F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.flatten("all.pieces").alias("pieces")
    )
