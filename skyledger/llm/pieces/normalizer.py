"""SentencePiece normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Iterator

import numpy as np

from skyledger.llm.pieces.model_file import NormalizerSpec

_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# (number of source bytes consumed, replacement bytes)
Rewrite = tuple[int, bytes]


class CharacterMap:
    """A compiled character map: a double-array trie mapping source strings to replacements.

    Each trie unit stores its label in bits 0-7, an end-of-key flag in bit 8, and its child offset
    from bit 10 up, scaled by 256 if bit 9 is set. Bit 31 marks a value unit, which holds the
    offset of a null-terminated replacement.
    """

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._label = units & (1 << 31 | 0xFF)
        self._ends_key = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (
            units >> 10 << ((units & 1 << 9) >> 6)
        )
        self._value = units & (1 << 31) - 1
        self._replacements = compiled[4 + trie_size :]

    def longest_prefixes(self, data: np.ndarray) -> dict[int, Rewrite]:
        """Find the longest match at each offset, if any, using a vectorised trie traversal."""
        matches, depth = {}, 0
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._children[0])
        while len(starts):
            labels = data[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            is_match = (self._label[nodes] == labels) & (labels != 0)
            starts, nodes = starts[is_match], nodes[is_match]
            ends_key = self._ends_key[nodes]
            nodes = self._children[nodes]
            for start, pos in zip(
                starts[ends_key].tolist(), self._value[nodes[ends_key]].tolist()
            ):
                matches[start] = (
                    depth,
                    self._replacements[pos : self._replacements.index(0, pos)],
                )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


def _find_malformed_bytes(source: bytes) -> Iterator[int]:
    try:
        source.decode()
    except UnicodeDecodeError:
        offset = 0
        for segment in re.split(
            "[\udc80-\udcff]", source.decode(errors="surrogateescape")
        )[:-1]:
            offset += len(segment.encode()) + 1
            yield offset - 1


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, spec: NormalizerSpec):
        self._spec = spec
        self._map = CharacterMap(spec.character_map) if spec.character_map else None
        self._mark = _SPACE_MARK if spec.escape_spaces else b" "
        pattern = b"|".join(
            map(re.escape, sorted(spec.protected, key=len, reverse=True))
        )
        self._protected = re.compile(b"(?=(%b))" % pattern) if spec.protected else None

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset.

        All bytes produced from one source character or character map key share its start offset.
        """
        rewrites = dict(self._rewrites(source))
        content_start = 0
        text, offsets = _apply_rewrites(rewrites, source)
        if self._spec.squeeze_spaces:
            text, offsets = _collapse_spaces(text, offsets)
            content_start = _skip_spaces(rewrites, source)
        if content_start == len(source):
            return b"", np.zeros(1, np.int32)
        if self._spec.escape_spaces:
            is_space = np.frombuffer(text, np.uint8) == _SPACE
            offsets = np.repeat(offsets, 1 + (len(self._mark) - 1) * is_space)
            text = text.replace(b" ", self._mark)
        offsets = np.append(offsets, np.int32(len(source)))

        dummy = self._mark if self._spec.dummy_space else b""
        if not self._spec.space_as_suffix:
            text = dummy + text
            offsets = np.concatenate(
                [np.full(len(dummy), content_start, np.int32), offsets]
            )
        end = len(text)
        while self._spec.squeeze_spaces and text.endswith(self._mark, 0, end):
            end -= len(self._mark)
        text, offsets = text[:end], offsets[: end + 1]
        if self._spec.space_as_suffix:
            text = text + dummy
            offsets = np.concatenate([offsets, offsets[-1:].repeat(len(dummy))])
        return text, offsets

    def _rewrites(self, source: bytes) -> Iterator[tuple[int, Rewrite]]:
        """Yield non-overlapping rewrites from left to right, using the longest at each offset."""
        matches = dict.fromkeys(_find_malformed_bytes(source), (1, _REPLACEMENT))
        if self._map:
            matches |= self._map.longest_prefixes(np.frombuffer(source, np.uint8))
        if self._protected:
            matches |= {
                m.start(): (len(m[1]), m[1]) for m in self._protected.finditer(source)
            }
        consumed = 0
        for start in sorted(matches):
            if start >= consumed:
                consumed = start + matches[start][0]
                yield start, matches[start]


def _apply_rewrites(
    rewrites: dict[int, Rewrite], source: bytes
) -> tuple[bytes, np.ndarray]:
    offsets = np.arange(len(source), dtype=np.int32)
    if not source.isascii():
        offsets[np.frombuffer(source, np.uint8) & 0xC0 == 0x80] = 0
        offsets = np.maximum.accumulate(offsets)
    chunks, offset_chunks, consumed = [], [], 0
    for start, (length, replacement) in rewrites.items():
        chunks += source[consumed:start], replacement
        offset_chunks += offsets[consumed:start], np.full(
            len(replacement), start, np.int32
        )
        consumed = start + length
    return b"".join([*chunks, source[consumed:]]), np.concatenate(
        [*offset_chunks, offsets[consumed:]]
    )


def _skip_spaces(rewrites: dict[int, Rewrite], source: bytes) -> int:
    """Return the source offset of the first character that is not a space after rewriting."""
    offset = 0
    while (rewrite := rewrites.get(offset, (1, source[offset : offset + 1])))[
        1
    ] == b" ":
        offset += rewrite[0]
    return offset


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse other runs to the spaces from their first source offset."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    run_start_offsets = offsets.take(run_start, mode="clip")
    keep_mask = ~is_space | (run_start > 0) & (offsets == run_start_offsets)
    return data[keep_mask].tobytes(), offsets[keep_mask]
