"""SentencePiece text normalization that tracks the source offset of every byte."""

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Protobuf field numbers in a SentencePiece model file.
_MODEL_PIECES, _MODEL_TRAINER, _MODEL_NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_TRAINER_ALGORITHM, _TRAINER_SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADD_DUMMY_SPACE, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_TYPE_USER_DEFINED = 4
_ALGORITHM_BPE = 2

_SPACE = ord(" ")
_ESCAPED_SPACE = "▁".encode()


def disable_normalization(model: bytes) -> bytes:
    """Return a model for pre-normalized text. Appended protobuf fields override earlier ones."""
    spec = bytes(
        [
            _CHARACTER_MAP << 3 | 2,
            0,
            _ADD_DUMMY_SPACE << 3,
            0,
            _REMOVE_EXTRA_SPACES << 3,
            0,
        ]
    )
    return model + bytes([_MODEL_NORMALIZER << 3 | 2, len(spec)]) + spec


def is_bpe_model(model: bytes) -> bool:
    """Check whether the model uses byte-pair encoding (BPE)."""
    trainer = _fields(b"".join(_fields(model)[_MODEL_TRAINER]))
    return _last_or_default(trainer[_TRAINER_ALGORITHM], None) == _ALGORITHM_BPE


class Normalizer:
    """Applies the normalization that a SentencePiece model performs before tokenizing."""

    def __init__(self, model: bytes):
        fields = _fields(model)
        spec, trainer = (
            _fields(b"".join(fields[field]))
            for field in (_MODEL_NORMALIZER, _MODEL_TRAINER)
        )
        self._add_space, self._squeeze, escape_spaces = (
            _last_or_default(spec[flag], True)
            for flag in (_ADD_DUMMY_SPACE, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        )
        self._space = _ESCAPED_SPACE if escape_spaces else b" "
        self._space_last = _last_or_default(trainer[_TRAINER_SPACE_AS_SUFFIX], False)
        compiled_map = _last_or_default(spec[_CHARACTER_MAP], b"")
        pieces = fields[_MODEL_PIECES]
        self._map = (
            _CharacterMap(compiled_map, _get_user_defined_symbols(pieces))
            if compiled_map
            else None
        )

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and each byte's offset in ``source``, plus the end offset."""
        if (first_offset := self._first_offset(source)) == len(source):
            return b"", np.zeros(1, np.int32)
        text, offsets = self._mapped(source)
        if self._squeeze:
            is_space = np.frombuffer(text, np.uint8) == _SPACE
            keep_mask = ~(is_space & np.insert(is_space, 0, True)[:-1])
            text = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
            offsets = offsets[keep_mask]
        if self._add_space and not self._space_last:
            text = b" " + text
            offsets = np.insert(offsets, 0, first_offset)

        widths = np.where(np.frombuffer(text, np.uint8) == _SPACE, len(self._space), 1)
        text = text.replace(b" ", self._space)
        offsets = np.append(offsets.repeat(widths), np.int32(len(source)))
        length = len(text)
        while self._squeeze and text.endswith(self._space, 0, length):
            length -= len(self._space)
        text = text[:length]
        offsets = offsets[: length + 1]
        if self._add_space and self._space_last:
            text = text + self._space
            offsets = np.pad(offsets, (0, len(self._space)), "edge")
        return text, offsets

    def _rewrites(self, source: bytes) -> Iterator[tuple[int, int, bytes]]:
        return self._map.rewrites(source) if self._map else iter(())

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Apply the character map, tracking where each byte's source character or match starts."""
        is_lead_byte = _is_utf8_lead_byte(np.frombuffer(source, np.uint8))
        char_starts = np.maximum.accumulate(
            np.arange(len(source), dtype=np.int32) * is_lead_byte
        )
        segments, offsets, last_end = [], [], 0
        for start, end, replacement in self._rewrites(source):
            segments += [source[last_end:start], replacement]
            offsets += [
                char_starts[last_end:start],
                np.full(len(replacement), start, np.int32),
            ]
            last_end = end
        return b"".join([*segments, source[last_end:]]), np.concatenate(
            [*offsets, char_starts[last_end:]]
        )

    def _first_offset(self, source: bytes) -> int:
        """Return the start offset after skipping input that normalizes to leading spaces."""
        if not self._squeeze:
            return 0
        offset = 0
        for start, end, replacement in self._rewrites(source):
            if replacement != b" " or source[offset:start].strip(b" "):
                break
            offset = end
        return len(source) - len(source[offset:].lstrip(b" "))


class _CharacterMap:
    """A precompiled map: a double-array byte trie followed by null-terminated replacements."""

    def __init__(self, compiled_map: bytes, symbols: list[bytes]):
        trie_bytes = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._ends_rule = (units & 0x100) > 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._replacements = compiled_map[4 + trie_bytes :]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%s))" % symbol_pattern) if symbols else None

    def rewrites(self, source: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, replacement) for each leftmost-longest rule match.

        User-defined symbols take precedence over rules and are left unchanged.
        """
        longest_matches = self._longest_prefixes(source)
        for match in self._symbols.finditer(source) if self._symbols else ():
            longest_matches[match.start()] = match.end(1), match[1]
        last_end = 0
        for start, (end, replacement) in sorted(longest_matches.items()):
            if start >= last_end:
                yield start, end, replacement
                last_end = end

    def _longest_prefixes(self, source: bytes) -> dict[int, tuple[int, bytes]]:
        """Find the longest match at each character using a vectorized, bytewise trie traversal."""
        data = np.frombuffer(source + b"\xff", np.uint8)
        starts = np.flatnonzero(_is_utf8_lead_byte(data[:-1]))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        longest_matches = {}
        while len(starts):
            labels = data[starts + depth]
            has_child = self._label[nodes ^ labels] == labels
            starts = starts[has_child]
            child_nodes = (nodes ^ labels)[has_child]
            depth = depth + 1
            nodes = child_nodes ^ self._children[child_nodes]
            is_terminal = self._ends_rule[child_nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(), self._value[nodes[is_terminal]].tolist()
            ):
                longest_matches[start] = (
                    start + depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return longest_matches


def _is_utf8_lead_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _get_user_defined_symbols(pieces: list[bytes]) -> list[bytes]:
    parsed = map(_fields, pieces)
    return [
        piece[_PIECE_TEXT][0]
        for piece in parsed
        if piece[_PIECE_TYPE] == [_TYPE_USER_DEFINED]
    ]


def _last_or_default(values: list, default: object):
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[position : position + size])
            position += size
    return fields
