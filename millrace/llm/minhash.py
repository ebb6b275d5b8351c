"""MinHash signatures and posting list merging within a size-bounded tile."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np

from millrace.llm.batches import spans
from millrace.llm.corpus import to_exact_fraction

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature computation for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. ``coordinates`` is the signature length. ``miss_rate`` is
    the false negative rate for a pair exactly at the threshold; it drops steeply for more similar
    pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    @cached_property
    def share(self) -> Fraction:
        """The threshold as an exact fraction."""
        return to_exact_fraction(self.threshold)

    @cached_property
    def min_collisions(self) -> int:
        """The most signature collisions that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.share
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**32, size=(self.coordinates, 1), dtype=np.uint32) | 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return each coordinate's minimum-hash shingle, XORed with the coordinate index."""
        if not len(shingles):
            return np.empty(0, np.int64)
        batch_minima = []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
            batch_minima.append(batch[self._first_ranked(batch)])
        candidates = np.stack(batch_minima, axis=1)
        coordinates = np.arange(self.coordinates)
        return (
            candidates[coordinates, self._first_ranked(candidates)].view(np.int64)
            ^ coordinates
        )

    def _first_ranked(self, shingles: np.ndarray) -> np.ndarray:
        return (self._multipliers * shingles.astype(np.uint32)).argmin(axis=1)


class Tile:
    """An inverted index over a bounded number of shingle sets, keyed by MinHash signature value."""

    def __init__(self, shingle_sets: Sequence[np.ndarray], minhash: MinHash):
        self._minhash = minhash
        signatures = np.stack(
            [minhash.signature(shingles) for shingles in shingle_sets]
        )
        list_ids, self._list_lengths = _factorize(signatures.ravel())
        self._lists_of = list_ids.reshape(signatures.shape)
        self._posted = np.argsort(list_ids) // minhash.coordinates
        self._list_starts = np.cumsum(self._list_lengths) - self._list_lengths

        self._shingles, doc_freqs = _factorize(np.concatenate(shingle_sets))
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._shared = np.add.reduceat(doc_freqs[self._shingles] > 1, self._starts)
        self._marks = np.zeros(len(doc_freqs), bool)

    def merged_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each set's connected component of near-duplicates.

        Only links within this tile are considered. Sets with equal ``labels`` are already known to
        be connected and are not compared.
        """
        merged = labels.copy()
        for set_index in np.flatnonzero(
            self._reached(self._shared, self._sizes, self._shared)
        ):
            candidates = self._colliding(set_index, merged)
            if len(candidates) and len(
                linked_labels := merged[self._confirmed(set_index, candidates)]
            ):
                linked_labels = np.append(linked_labels, merged[set_index])
                merged[np.isin(merged, linked_labels)] = linked_labels.min()
        return merged

    def _colliding(self, set_index: int, labels: np.ndarray) -> np.ndarray:
        """Return earlier, differently labeled sets with enough collisions with ``set_index``.

        Only the set's shortest posting lists (the prefix) are merged, since a set in none of them
        cannot reach ``min_collisions``. The longer lists are probed only for the candidates found
        by the merge.
        """
        min_collisions = self._minhash.min_collisions
        list_ids = self._lists_of[set_index]
        length_order = np.argsort(self._list_lengths[list_ids])
        prefix, suffix = np.split(length_order, [len(list_ids) - min_collisions + 1])
        prefix_postings = self._posted[
            spans(
                self._list_starts[list_ids[prefix]],
                self._list_lengths[list_ids[prefix]],
            )
        ]
        prefix_counts = np.bincount(prefix_postings, minlength=set_index)[:set_index]
        candidates = np.flatnonzero(
            (prefix_counts > 0) & (labels[:set_index] != labels[set_index])
        )
        suffix_counts = (
            self._lists_of[np.ix_(candidates, suffix)] == list_ids[suffix]
        ).sum(axis=1)
        return candidates[prefix_counts[candidates] + suffix_counts >= min_collisions]

    def _confirmed(self, set_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to ``set_index`` meets the threshold."""
        max_overlaps = np.minimum(self._shared[set_index], self._shared[candidates])
        candidates = candidates[
            self._reached(max_overlaps, self._sizes[set_index], self._sizes[candidates])
        ]
        shingles = self._shingles[
            self._starts[set_index] : self._starts[set_index] + self._sizes[set_index]
        ]
        sizes = self._sizes[candidates]
        self._marks[shingles] = True
        is_shared = self._marks[self._shingles[spans(self._starts[candidates], sizes)]]
        self._marks[shingles] = False
        overlaps = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
        return candidates[self._reached(overlaps, len(shingles), sizes)]

    def _reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self._minhash.share.as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value and the number of occurrences of each code."""
    return np.unique(values, return_inverse=True, return_counts=True)[1:]
