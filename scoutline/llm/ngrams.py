"""Tokenization and integer n-gram keys for a word n-gram model.

A word's token is its 64-bit hash, including case and punctuation, so no vocabulary is needed.
An n-gram's key is the XOR of its tokens, each rotated by its distance from the last. The empty n-gram's key is 0.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoutline.llm.tasks import flatten_strings, sizes_to_offsets, concat_ranges
from scoutline.llm.words import mix64

KEY_BITS = 64

_SALT = np.uint64(0xD6E8FEB86659FD93)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing its 8-byte blocks, each mixed with its position."""
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_blocks(block_starts: np.ndarray, range_stops: np.ndarray) -> np.ndarray:
        remaining = (range_stops - block_starts).astype(np.uint64)
        return mix64(
            (blocks[block_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _SALT
        )

    hashes = hash_blocks(starts, stops)
    long_ranges = np.flatnonzero(stops - starts > 8)
    starts = starts[long_ranges]
    stops = stops[long_ranges]
    n_extra = (stops - starts - 1) >> 3
    extra_hashes = hash_blocks(
        np.repeat(starts, n_extra) + 8 * concat_ranges(np.ones_like(n_extra), n_extra),
        np.repeat(stops, n_extra),
    )
    hashes[long_ranges] += np.add.reduceat(extra_hashes, sizes_to_offsets(n_extra)[:-1])
    return hashes.view(np.int64)


# Special tokens are hashes of spaces. Words never contain spaces, so input text cannot produce them.
START, END, STUTTER = _hash_byte_ranges(
    np.full(3, ord(" "), np.uint8), np.zeros(3, int), np.arange(1, 4)
).tolist()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on spaces, tabs and ASCII line and page breaks, and hash the words directly from the byte buffer."""
    data, byte_offsets = flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    boundaries = np.flatnonzero(
        np.diff((data == ord(" ")) | (data - ord("\t") < 5), prepend=True)
    )
    starts, stops = boundaries.reshape(-1, 2).T.copy()
    return _hash_byte_ranges(data, starts, stops), np.searchsorted(starts, byte_offsets)


def tokenize_words(
    texts: pa.Array, marks_stutter: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one token per word, and the offset of each text in it.

    A plain model gives "the the the the" a high probability, so scoring uses ``marks_stutter``. It replaces the third
    and later consecutive occurrences of a word with ``STUTTER``, a token never seen in training.
    """
    tokens, offsets = _hash_words(texts)
    if marks_stutter:
        is_repeat = np.zeros(len(tokens) + 1, bool)
        is_repeat[1:-1] = tokens[1:] == tokens[:-1]
        is_repeat[offsets] = False
        tokens[np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1] = STUTTER
    return tokens, offsets


def extract_ngrams(
    texts: pa.Array, order: int, marks_stutter: bool = False
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each word and at each text's ``END``, and the offset of each text.

    N-grams are columnar, with one token array per position. Positions before the start of a text hold ``START``.
    """
    tokens, offsets = tokenize_words(texts, marks_stutter)
    token_columns = [np.insert(tokens, offsets[1:], END)]
    offsets = offsets + np.arange(len(offsets))
    while len(token_columns) < order:
        token_columns.insert(0, np.roll(token_columns[0], 1))
        token_columns[0][offsets[:-1]] = START
    return token_columns, offsets


def suffix_keys(token_columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the keys of all n-gram suffixes. Row ``i`` holds the keys of the last ``i + 1`` tokens."""
    keys = np.stack(token_columns[::-1]).view(np.uint64)
    for distance in range(1, len(keys)):
        keys[distance] = keys[distance - 1] ^ (
            keys[distance] << distance | keys[distance] >> (KEY_BITS - distance)
        )
    return keys.view(np.int64)


def ngram_keys(token_columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the key of each full n-gram."""
    return suffix_keys(token_columns)[-1]
