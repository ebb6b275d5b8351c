"""Extract and hash word shingles (n-grams).

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width produces a single shingle, and a text with no words produces none.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a UTF-8 text as tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle in ``shingle_set``, in ascending order."""
    hashes = np.sort(window_hashes(word_hashes(text), width))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in a UTF-8 text, preserving word order."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine the output of ``word_hashes`` into one hash per sliding window, keeping duplicates."""
    width = min(width, len(hashes))
    shingles = hashes[: len(hashes) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    return shingles
