"""Exact token counts for every prefix of a text, used for token budget checks and truncation.

Truncating a list of token ids does not give these counts: a prefix may be encoded differently, and may even need
more tokens than a longer text. ``Merges.prefix_counts`` counts all prefixes of a piece in one pass.
"""

import json
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.corpus import sanitize_text
from scoutline.llm.merges import Merges
from scoutline.llm.segments import WHITE_SPACE, SegmentCache
from scoutline.llm.tasks import (
    flatten_strings,
    list_array,
    map_texts,
    broadcast_per_worker,
    struct_array,
)
from scoutline.llm.tokenizer_file import PreTokenizer, read_tokenizer

_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_BUDGET_SCHEMA = (
    "n_tokens bigint, over_limit boolean, fitting_chars bigint, fitting_tokens bigint"
)


class _Worker:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._splitter = PreTokenizer(spec)
        self._merges = Merges(spec["model"])
        self._cache = SegmentCache()
        self._spaces = tuple(self._splitter.pieces(space)[0] for space in WHITE_SPACE)

    def _ordinary_counts(self, text: str) -> list[int]:
        """Count tokens per byte prefix, handling the two cases where a prefix splits differently from the full text."""
        counts, prev_piece, total_before_prev = [0], "", 0
        total = 0
        for piece in self._splitter.pieces(text):
            piece_counts, start = self._merges.prefix_counts(piece), len(counts) - 1
            counts += [total + count for count in piece_counts[1:]]
            if piece in _LONG_CONTRACTIONS:
                counts[start + 2] = total + 2
            elif prev_piece.endswith(self._spaces) and piece.startswith(self._spaces):
                # The last character of a whitespace run is only split off when more text follows it.
                space = next(filter(piece.startswith, self._spaces))
                counts[start + len(space)] = (
                    total_before_prev
                    + self._merges.prefix_counts(prev_piece + space)[-1]
                )
            prev_piece, total_before_prev, total = (
                piece,
                total,
                total + piece_counts[-1],
            )
        return counts

    def _changes(self, segment: str) -> list[int]:
        """Return the token count delta for each byte of a segment."""
        if piece := self._splitter.plain_piece(segment):
            counts = self._merges.prefix_counts(piece)
            return list(map(sub, counts[1:], counts))
        deltas = []
        for ordinary_text, special_token in self._splitter.parts(segment):
            # An incomplete special token is tokenised as ordinary text.
            counts = self._ordinary_counts(ordinary_text + special_token)
            if special_token:
                counts[-1] = counts[len(ordinary_text.encode())] + 1
            deltas += map(sub, counts[1:], counts)
        return deltas

    def _table(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token counts of every character prefix, and the offsets of the texts."""
        deltas, byte_offsets = self._cache.apply(self._changes, texts)
        counts = np.empty_like(deltas)
        for start, stop in zip(byte_offsets[:-1].tolist(), byte_offsets[1:].tolist()):
            np.cumsum(deltas[start:stop], out=counts[start:stop], dtype=np.int32)
        mid_char_indices = np.flatnonzero(flatten_strings(texts)[0] >> 6 == 0b10) - 1
        return np.delete(counts, mid_char_indices), byte_offsets - np.searchsorted(
            mid_char_indices, byte_offsets
        )

    def prefix_counts(self, texts: pa.Array) -> pa.ListArray:
        return list_array(*self._table(texts))

    def budget(self, texts: pa.Array, max_tokens: int) -> pa.StructArray:
        counts, offsets = self._table(texts)
        starts, ends = offsets[:-1], offsets[1:]
        within_limit = (counts <= max_tokens).tobytes()
        cutoffs = np.maximum(
            starts,
            [within_limit.rfind(1, start, end) + 1 for start, end in zip(starts, ends)],
        )
        padded = np.append(counts, np.int32(0))
        n_tokens, fitting_tokens = (
            np.where(stops > starts, padded[stops - 1], 0).astype(np.int64)
            for stops in (ends, cutoffs)
        )
        return struct_array(
            n_tokens=n_tokens,
            over_limit=n_tokens > max_tokens,
            fitting_chars=cutoffs - starts,
            fitting_tokens=fitting_tokens,
        )


class TokenCounter:
    """Counts tokens using a tokenizer file; see ``read_tokenizer`` for path resolution. No method causes a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added. Texts of any length are counted in full,
    and null texts are treated as empty. Characters are Unicode code points. Raises ``ValueError`` if the tokenizer
    normalises text or uses an end-of-word suffix, because its prefixes are not stable.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer_json = read_tokenizer(tokenizer_path)
        spec = json.loads(tokenizer_json)
        if (
            spec["normalizer"]
            or spec["model"]["end_of_word_suffix"]
            or spec["pre_tokenizer"]["type"] != "ByteLevel"
        ):
            raise ValueError(
                f"{tokenizer_path} changes a text before encoding it, so prefixes cannot be counted"
            )
        self._worker = broadcast_per_worker(spark, _Worker, tokenizer_json)

    def prefix_counts(self, text: Column | str) -> Column:
        """Return an array column with the token counts of the first 1, 2, ... characters of a text.

        Store it to call ``count_prefix_tokens`` and ``longest_prefix_within`` later without a tokenizer.
        """
        worker = self._worker
        return map_texts(
            text, lambda texts: worker.value.prefix_counts(texts), "array<int>"
        )

    def budget(self, text: Column | str, max_tokens: int) -> Column:
        """Check each text against a token budget, without returning the prefix counts from the task.

        Returns a struct of ``n_tokens``, ``over_limit``, and the ``fitting_chars`` and ``fitting_tokens`` of the
        longest prefix that has at most ``max_tokens`` tokens.
        """
        worker = self._worker
        return map_texts(
            text, lambda texts: worker.value.budget(texts, max_tokens), _BUDGET_SCHEMA
        )

    def truncate(self, docs: DataFrame, max_tokens: int) -> DataFrame:
        """Truncate ``text`` to its longest prefix within ``max_tokens``. Nulls and other columns are preserved."""
        truncated = F.substring(
            sanitize_text("text"),
            1,
            self.budget("text", max_tokens)["fitting_chars"].cast("int"),
        )
        return docs.withColumn("text", F.when(F.col("text").isNotNull(), truncated))


def count_prefix_tokens(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return F.coalesce(
        F.get(prefix_counts, F.least(n_chars, F.size(prefix_counts)).cast("int") - 1),
        F.lit(0),
    )


def longest_prefix_within(prefix_counts: Column, max_tokens: Column) -> Column:
    """Return the character length of the longest prefix that has at most ``max_tokens`` tokens."""
    valid_lengths = F.transform(
        prefix_counts, lambda count, index: F.when(count <= max_tokens, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))
