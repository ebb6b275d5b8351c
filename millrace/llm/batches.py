"""Helpers for processing Arrow batches inside tasks with bounded memory usage."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from millrace.execution import configured

BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES`` plus one row within the block."""
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def slice_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose row ``sizes`` sum to at most ``limit`` plus one row."""
    sizes = sizes.to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        yield from slice_by_size(batch, pc.binary_length(batch["text"]), limit)


def get_utf8_texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column as UTF-8 bytes to avoid decoding overhead."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def strings_to_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string data and the offsets of each string within it."""
    _, offsets_buf, data_buf = strings.buffers()
    offsets = np.frombuffer(
        offsets_buf, np.int32, len(strings) + 1, offset=4 * strings.offset
    )
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from ``data`` and ``offsets`` without copying the data."""
    offsets_buf = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buf, pa.py_buffer(data)
    )


def list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array; ``rows`` must not be empty."""
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(rows))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[starts[i], starts[i] + lengths[i])``."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())
