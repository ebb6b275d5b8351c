"""Store token ids as length-delimited, checksummed records, with an index for shuffled reads.

All numbers are little-endian. The record layout is::

    uint64  payload length
    uint32  masked CRC-32 of the length
    payload int64 document id, bool has-id flag, uint8 bytes per token id (2 or 4), token ids
    uint32  masked CRC-32 of the payload

A folder contains ``part-NNNNNN.rec`` files and the Parquet table ``index``, which is written last.
Executors access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an
object store.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import accumulate, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.execution import (
    CheckpointScope,
    broadcast_if_small,
    eager_shuffle_cleanup,
    create_small_dataframe,
)
from millrace.llm.batches import (
    list_array,
    slice_by_size,
    limit_arrow_batch_bytes,
    slice_text_batches,
)
from millrace.llm.byte_pairs import WordwiseEncoder
from millrace.llm.corpus import select_texts
from millrace.sources.folders import Folder, resolve_filesystem

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<q?B"
# Added to the rotated CRC, as in LevelDB's log, so data with embedded CRCs is safe to checksum.
_MASK_DELTA = 0xA282EAD8

_BATCH_BYTES = 4 * 2**20
_READ_TASK_BYTES = 64 * 2**20
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "part", "offset", "length", "start", "n_tokens"], pa.int64()
    )
)


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one token sequence as a record, using two bytes per token id if they all fit."""
    width = 2 if token_ids.max(initial=0) < 2**16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload = header + token_ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Parse a complete record into its document id and token ids. Raise ValueError if corrupt."""
    payload_start = _LENGTH_BYTES + _CHECKSUM_BYTES
    payload = record[payload_start:-_CHECKSUM_BYTES]
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    if record[:payload_start] != length + _masked_checksum(length):
        raise ValueError("the length of a record is damaged")
    if record[-_CHECKSUM_BYTES:] != _masked_checksum(payload):
        raise ValueError("the content of a record is damaged")
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_id else None, token_ids.astype("<i4")


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    file_text_bytes: int = 256 * 2**20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the records sorted by ``key``.

    ``folder`` must be new or empty. Each file covers about ``file_text_bytes`` of text, or less if
    needed to use all cores. The index has one row per record: ``doc_id``, ``part`` (the file
    number), ``offset`` and ``length`` in bytes, ``n_tokens``, and ``start`` (the total token count
    of all preceding records).

    Null or empty text produces only ``end_id``. Every row gets a record: null ids sort first, and
    rows with the same id are ordered by text hash. Long texts are never split, and other columns
    are ignored. Empty input produces an empty index and no record files. Each file is written to a
    temporary path and renamed on completion, so task retries are safe.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    target.create()
    folder_uri = target.uri
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            slices = slice_text_batches(chain([first_batch], batches), _BATCH_BYTES)
            yield from _write_file(
                slices, folder_uri, WordwiseEncoder(tokenizer_broadcast.value), end_id
            )

    corpus = select_texts(docs, key, text)
    num_partitions = _estimate_task_count(
        corpus, F.octet_length("text"), file_text_bytes
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = corpus.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark), CheckpointScope(
        spark
    ) as scope:
        entries = scope.keep(
            sorted_docs.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        ).rows
        _with_global_starts(entries).write.parquet(f"{folder_uri}/index")


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read the ``doc_id``, ``start`` and ``ids`` of every record, verifying both checksums.

    Records are returned in file order, or in a reproducible random order if ``seed`` is set. Only
    the index is shuffled; each task then fetches its records by offset. If ``packed`` is true,
    ``ids`` is a binary column of little-endian 32-bit integers instead of an array.
    """
    folder_uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = resolve_filesystem(folder_uri)
        for input_batch in batches:
            for batch in slice_by_size(
                input_batch, input_batch["length"], _BATCH_BYTES
            ):
                doc_ids, token_ids = zip(
                    *map(parse_record, _read_records(files, root, batch))
                )
                sequences = (
                    pa.array(map(np.ndarray.tobytes, token_ids))
                    if packed
                    else list_array(token_ids)
                )
                columns = [pa.array(doc_ids, pa.int64()), batch["start"], sequences]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    index = spark.read.parquet(f"{folder_uri}/index")
    sort_keys = (
        ["start"] if seed is None else [F.xxhash64(F.lit(seed), "start"), "start"]
    )
    partitioned = index.repartitionByRange(
        _estimate_task_count(index, F.col("length"), _READ_TASK_BYTES), *sort_keys
    )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        read_partition, schema
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + _MASK_DELTA) % 2**32
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _estimate_task_count(df: DataFrame, row_bytes: Column, task_bytes: int) -> int:
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / task_bytes),
    )


def _part_file_path(root: str, part: int) -> str:
    return f"{root}/part-{part:06d}.rec"


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    encoder: WordwiseEncoder,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write this task's part file and yield index entries with file-relative ``start`` offsets."""
    (files, root), part = (
        resolve_filesystem(folder_uri),
        TaskContext.get().partitionId(),
    )
    byte_offset = token_offset = 0
    with _atomic_write(files, root, part) as stream:
        for batch in batches:
            entries = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                length = stream.write(
                    serialize_record(doc_id, np.append(token_ids, end_id))
                )
                entries.append(
                    (
                        doc_id,
                        part,
                        byte_offset,
                        length,
                        token_offset,
                        len(token_ids) + 1,
                    )
                )
                byte_offset, token_offset = (
                    byte_offset + length,
                    token_offset + len(token_ids) + 1,
                )
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)


@contextmanager
def _atomic_write(files: FileSystem, root: str, part: int) -> Iterator[pa.NativeFile]:
    """Open a hidden temp file, renaming it to the part file on success or deleting it on failure."""
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    try:
        with files.open_output_stream(temp_path, buffer_size=2**20) as stream:
            yield stream
        files.move(temp_path, _part_file_path(root, part))
    except BaseException:
        with suppress(OSError):
            files.delete_file(temp_path)
        raise


def _with_global_starts(entries: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset by adding the token count of all preceding files."""
    tokens_per_part = dict(sorted(entries.groupBy("part").sum("n_tokens").collect()))
    part_offsets = zip(tokens_per_part, accumulate(tokens_per_part.values(), initial=0))
    offsets_df = create_small_dataframe(
        entries.sparkSession, part_offsets, "part long, before long"
    )
    with_offsets = entries.join(
        broadcast_if_small(offsets_df, size=16 * len(tokens_per_part)), "part"
    )
    return with_offsets.withColumn("start", F.expr("start + before")).select(
        *_INDEX_SCHEMA.names
    )


def _read_records(files: FileSystem, root: str, entries: pa.RecordBatch) -> list[bytes]:
    """Read the raw records for the given index entries, preserving entry order.

    Each file is opened once and read in offset order. Adjacent records are coalesced into one read.
    """
    parts, offsets, lengths = (
        entries[name].to_numpy() for name in ("part", "offset", "length")
    )
    read_order = np.lexsort((offsets, parts))
    records = [b""] * len(entries)
    for part, part_rows in groupby(read_order, parts.__getitem__):
        rows = np.array(list(part_rows))
        gaps = np.flatnonzero(
            offsets[rows[1:]] != offsets[rows[:-1]] + lengths[rows[:-1]]
        )
        with files.open_input_file(_part_file_path(root, part)) as file:
            for run in np.split(rows, gaps + 1):
                data = file.read_at(lengths[run].sum(), offsets[run[0]])
                for row, position in zip(run, offsets[run] - offsets[run[0]]):
                    records[row] = data[position : position + lengths[row]]
    return records
