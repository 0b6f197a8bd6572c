"""Tokenization and word shingling for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scoutline.llm.tasks import (
    flatten_strings,
    sizes_to_offsets,
    concat_ranges,
    string_array,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_SYMBOLS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def rows(self) -> np.ndarray:
        """The index of the source text for each word."""
        return offsets_to_row_indices(self.offsets)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything except letters, combining marks and digits with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = flatten_strings(lowercased)
    return string_array(data.tobytes().translate(_ASCII_SYMBOLS_AS_SPACES), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash finalizer, so every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 63-bit hashes, along with per-text offsets.

    Only ASCII letters are case-folded. A text with fewer than ``shingle_size`` words yields a single
    shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]

    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts < shingle_size, np.sign(word_counts), word_counts - shingle_size + 1
    )
    offsets = sizes_to_offsets(shingle_counts)
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for pos in range(shingle_size):
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += padded[pos : pos + len(window_hashes)]
    starts = words.offsets[:-1] + np.arange(len(word_counts)) * (shingle_size - 1)
    hashes = (
        mix64(window_hashes[concat_ranges(starts, shingle_counts)]) >> np.uint64(1)
    ).view(np.int64)

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
    )
    return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )
