"""A size-bounded Bloom filter, built on the executors from a table of 64-bit hashes."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import functions as F

from millrace.execution import MeasuredCheckpoint

# A hash's low bits select a word; the 6-bit fields at these offsets select three bits within it.
_HASH_SHIFTS = (32, 38, 44)
_MIN_WORDS = 2**15


class BloomFilter(NamedTuple):
    """A blocked Bloom filter with no false negatives, and few false positives unless saturated."""

    words: np.ndarray

    @classmethod
    def of(cls, table: MeasuredCheckpoint, column: str, max_bytes: int) -> Self:
        """Build a filter from a hash column, with at least one word per row up to ``max_bytes``."""
        target_words = min(max(2 * table.count, _MIN_WORDS), max(max_bytes // 8, 1))
        words = np.zeros(2 ** (target_words.bit_length() - 1), np.int64)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(({column} >> {shift}) & 63))" for shift in _HASH_SHIFTS
        )
        by_word = table.rows.groupBy(
            F.col(column).bitwiseAND(len(words) - 1).alias("word")
        )
        word_masks = by_word.agg(F.bit_or(F.expr(mask_expr)).alias("bits")).toArrow()
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that the filter might contain."""
        words = self.words[(hashes & np.uint64(len(self.words) - 1)).view(np.int64)]
        candidates = np.flatnonzero(words)
        for shift in _HASH_SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
