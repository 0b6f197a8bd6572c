"""Segment texts and cache the results so that each distinct word is tokenized only once.

A BPE tokenizer never merges across the start of a whitespace run, between a word and its trailing punctuation,
or between a single line break and the next word. Texts are split at those boundaries into segments, which are mostly
single words. Arrow deduplicates a chunk's segments and restores the order of their results, so Python only tokenizes
cache misses.
"""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from scoutline.llm.tasks import flatten_strings, string_array

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x100)]))
)
CACHED_SEGMENTS = 500_000
MAX_CACHED_LENGTH = 48

_SPACE, _PUNCTUATION = 1, 2
# ASCII punctuation, excluding the characters used in special tokens.
_PUNCTUATION_BYTES = b"!\"#$%&'()*+,-.:;=?@\\^`{}~"
_BYTE_CLASSES = bytes(
    _SPACE if byte in b" \t\r\n" else _PUNCTUATION if byte in _PUNCTUATION_BYTES else 0
    for byte in range(256)
)
_LETTER_LEAD_BYTES = sorted({letter.encode()[0] for letter in LATIN_LETTERS})


def _build_suffix_mask(characters: str) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end one of these characters in UTF-8."""
    mask = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        mask[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return mask


def split_into_segments(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of segments and the offset of each text in it."""
    data, byte_offsets = flatten_strings(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    candidates = np.flatnonzero(byte_classes[2:] != 0) + 2
    prev_bytes = data[candidates - 2], data[candidates - 1]
    can_split = np.where(
        byte_classes[candidates] == _SPACE,
        ~_build_suffix_mask(WHITE_SPACE)[prev_bytes],
        _build_suffix_mask(LATIN_LETTERS)[prev_bytes],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[can_split]] = is_boundary[byte_offsets] = True
    line_starts = np.flatnonzero(is_boundary[:-2] & (data[:-1] == ord("\n"))) + 1
    is_boundary[line_starts[np.isin(data[line_starts], _LETTER_LEAD_BYTES)]] = True
    boundaries = np.flatnonzero(is_boundary)
    return string_array(data, boundaries), np.searchsorted(boundaries, byte_offsets)


class SegmentCache:
    """Caches a function's integer results for up to ``CACHED_SEGMENTS`` short segments."""

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}

    def apply(
        self, func: Callable[[str], Iterable[int]], texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``func`` to each segment, and return the flattened results and the offset of each text in them."""
        segments, text_offsets = split_into_segments(texts)
        encoded = segments.dictionary_encode()
        unique_segments = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._make_room()
        results = list(map(self._known.get, unique_segments))
        for index in [index for index, result in enumerate(results) if result is None]:
            segment = unique_segments[index]
            results[index] = array("i", func(segment)).tobytes()
            if len(segment) <= MAX_CACHED_LENGTH:
                self._known[segment] = results[index]
        data, byte_offsets = flatten_strings(
            pa.array(results, pa.binary()).take(encoded.indices)
        )
        return data.view(np.int32), byte_offsets[text_offsets] // 4

    def _make_room(self) -> None:
        """Evict the newer half of an overfull cache, since frequent words tend to be seen first."""
        if len(self._known) > CACHED_SEGMENTS:
            for _ in range(len(self._known) - CACHED_SEGMENTS // 2):
                self._known.popitem()
