"""Tokenization with the tokenizers library, caching the token ids of frequent words per task."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.batches import strings_to_buffers, buffers_to_strings

_REMEMBERED_BYTES = 32 * 2**20
_WORDS_PER_CALL = 64

# Bytes that can start the UTF-8 encoding of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class WordwiseEncoder:
    """Caching encoder whose ids match tokenizing whole texts without adding special tokens.

    A byte-level tokenizer always starts a new token at the space before a word, so texts are split
    there and only uncached words are sent to the library. Other kinds of tokenizer receive the
    full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. ``texts`` must be non-empty and contain no nulls."""
        if self._token_bytes is None:
            return list(map(self._encode_whole, texts.to_pylist()))
        data, text_offsets = strings_to_buffers(texts.cast(pa.string()))
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffers_to_strings(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        pa.default_memory_pool().release_unused()
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets[1:-1])],
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache never evicts, as frequent words appear early."""
        indices = pc.index_in(self._words, unique_words)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(unique_words)), cached_indices)
        new_words = unique_words.take(new_indices)
        new_ids = self._encode_each(new_words)
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        order = np.empty(len(unique_words), np.int32)
        order[np.concatenate([cached_indices, new_indices])] = np.arange(
            len(unique_words)
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks where tokens cannot span them, then split the ids by word."""
        data, offsets = strings_to_buffers(words)
        can_merge = _word_boundary_mask(data)[offsets]
        can_merge[::_WORDS_PER_CALL] = False
        chunks = buffers_to_strings(data, offsets[~can_merge]).to_pylist()
        ids = np.concatenate([np.empty(0, np.int32), *map(self._encode_whole, chunks)])
        id_offsets = np.cumsum(self._token_bytes[ids]).searchsorted(offsets, "right")
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _encode_whole(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.int32)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces that are guaranteed to precede a word, with one entry per byte plus the end."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = ~_WHITESPACE_LEAD_BYTE_MASK[data[space_indices + 1]]
    return mask


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id if the tokenizer keeps all bytes and splits before words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    vocabulary = config["model"]["vocab"]
    if (
        config["normalizer"] is not None
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not all(byte in vocabulary for byte in ByteLevel.alphabet())
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )
