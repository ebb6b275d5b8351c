"""Top-k document retrieval within a bounded shard, pruned by term presence masks.

Each term has a bitmap of the documents that contain it. Stacking and transposing the query terms'
bitmaps gives each document a mask of the terms it matches. Documents with the same mask share a
score upper bound: the sum of those terms' maximum contributions in the shard. Mask groups are
scored in descending order of upper bound until no remaining bound reaches the k-th best score.
"""

import numpy as np

from millrace.llm.batches import spans

_MASK_BITS = 64
_LOOKUP_BATCH_SIZE = 2**20


class Shard:
    """An inverted index built from parallel posting arrays: term ids, document ids and impacts.

    Term and document ids are contiguous from 0. Score ties are broken by the lower document id.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self._words = int(docs.max()) // _MASK_BITS + 1
        cells = self._cell(terms, docs)
        order = cells.argsort()
        self._cells = cells[order]
        self._impacts = impacts[order]
        term_starts = self._cells.searchsorted(
            self._cell(np.arange(terms.max() + 2), 0)
        )
        self._ceilings = np.maximum.reduceat(self._impacts, term_starts[:-1])

        # Store only nonzero bitmap words, so rare terms use little memory.
        word_starts = _find_run_starts(self._cells // _MASK_BITS)
        bits = np.uint64(1) << (self._cells % _MASK_BITS).astype(np.uint64)
        self._bitmap_words = np.bitwise_or.reduceat(bits, word_starts)
        self._bitmap_places = self._cells[word_starts] // _MASK_BITS % self._words
        self._bitmap_starts = word_starts.searchsorted(term_starts)

    def best(
        self, terms: np.ndarray, weights: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``top_k`` documents with a positive score.

        ``terms`` must be distinct. A score is the sum of weight times impact over the terms. With
        more than 64 terms, some share a mask bit, which makes the bounds looser but still valid.
        """
        term_bits = np.arange(len(terms)) % _MASK_BITS
        bit_bounds = np.zeros(_MASK_BITS, np.int64)
        np.add.at(bit_bounds, term_bits, weights * self._ceilings[terms])
        masks = self._masks(terms, term_bits)
        matched_docs = np.flatnonzero(masks)
        docs_by_mask = matched_docs[masks[matched_docs].argsort()]
        starts = _find_run_starts(masks[docs_by_mask])
        sizes = np.diff(starts, append=len(docs_by_mask))
        upper_bounds = _unpack_bits(masks[docs_by_mask[starts]]) @ bit_bounds

        docs = scores = np.empty(0, np.int64)
        pending = np.argsort(-upper_bounds)
        batch_size = top_k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 2
            new_docs = docs_by_mask[spans(starts[batch], sizes[batch])]
            docs = np.append(docs, new_docs)
            scores = np.append(scores, self.scores(terms, weights, new_docs))
            top_indices = np.lexsort((docs, -scores))[:top_k]
            docs = docs[top_indices]
            scores = scores[top_indices]
            if len(docs) == top_k:
                # Keep groups whose bound equals the k-th score, as they can win the tie-break.
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return docs[scores > 0], scores[scores > 0]

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for ``docs``, which must not be empty."""
        scores = np.zeros(len(docs), np.int64)
        step = max(_LOOKUP_BATCH_SIZE // len(docs), 1)
        for start in range(0, len(terms), step):
            lookup_cells = self._cell(terms[start : start + step, None], docs)
            positions = np.minimum(
                self._cells.searchsorted(lookup_cells), len(self._cells) - 1
            )
            impacts = np.where(
                self._cells[positions] == lookup_cells, self._impacts[positions], 0
            )
            scores += weights[start : start + step] @ impacts
        return scores

    def _cell(self, terms: np.ndarray, docs: np.ndarray | int) -> np.ndarray:
        """Return the bit offset of each (term, document) pair in the concatenated bitmaps."""
        return terms.astype(np.int64) * (self._words * _MASK_BITS) + docs

    def _masks(self, terms: np.ndarray, term_bits: np.ndarray) -> np.ndarray:
        starts = self._bitmap_starts[terms]
        lengths = self._bitmap_starts[terms + 1] - starts
        word_indices = spans(starts, lengths)
        bitmaps = np.zeros(_MASK_BITS * self._words, np.uint64)
        positions = (
            np.repeat(term_bits * self._words, lengths)
            + self._bitmap_places[word_indices]
        )
        np.bitwise_or.at(bitmaps, positions, self._bitmap_words[word_indices])
        return _transpose_bitmaps(bitmaps.reshape(_MASK_BITS, self._words))


def _transpose_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Transpose 64 bitmaps into one 64-bit mask per document using block swaps of halving size."""
    for width in (32, 16, 8, 4, 2, 1):
        low_mask = np.uint64((2**_MASK_BITS - 1) // (2**width + 1))
        upper, lower = bitmaps.reshape(-1, 2, width, bitmaps.shape[1]).swapaxes(0, 1)
        delta = ((upper >> width) ^ lower) & low_mask
        lower ^= delta
        upper ^= delta << width
    return bitmaps.T.ravel()


def _unpack_bits(masks: np.ndarray) -> np.ndarray:
    return np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _MASK_BITS
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. ``values`` must not be empty."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
