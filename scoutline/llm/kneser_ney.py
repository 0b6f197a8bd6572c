"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored as bucketed n-gram counts.

N-grams are partitioned by their second-to-last token, which their contexts and suffixes share, so most statistics
needed for their probabilities are local to a bucket. If that token is frequent, the last token is used as a salt to
spread them across all buckets. A second shuffle aggregates the cross-bucket counts for unigrams and salted contexts.

A text's log probability is the sum of the weights of its n-grams across all orders. Each n-gram has up to two weights:
the gain from its own count over the backoff probability of its last token, and the backoff penalty for the next token.
Unknown n-grams have zero weight, so an out-of-vocabulary word gets only the probability mass left after backing off
through every order. Weights are much larger than the counts they are derived from, so they are never persisted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.corpus import sanitize_text
from scoutline.llm.joins import materialize_compact
from scoutline.llm.ngrams import (
    END,
    KEY_BITS,
    START,
    ngram_keys,
    extract_ngrams,
    suffix_keys,
    tokenize_words,
)
from scoutline.llm.packets import (
    group_by_destination,
    pack_columns,
    pack_ngrams,
    assign_key_ranges,
    unpack,
    unpack_grams,
)
from scoutline.llm.tasks import iter_batch_chunks
from scoutline.llm.words import count_values

# Standard discounts, used when an order's counts of counts do not yield valid estimates.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
GRAMS_PER_SHARD = 250_000
# Large models are counted in slices so that only one slice's shuffle files are on disk at a time.
# Each slice rescans the texts. Once MOST_SLICES is reached, the slices grow larger instead.
GRAMS_PER_SLICE = 4_000_000
MOST_SLICES = 3

# Only the top tokens of each chunk are frequent-token candidates. Missing one just makes its bucket larger.
_MAX_FREQUENT_TOKENS = 4096
_PARTS_SCHEMA = "bucket bigint, part bigint, packet binary, histogram array<bigint>"
_COUNTS_PART = -1


def estimate_discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    discounts = [
        count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _histogram(counts: np.ndarray) -> list[int]:
    """Return the sum of ``counts``, followed by how many are 1, 2, 3, 4, and 5 or more."""
    return [
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5), minlength=6)[1:].tolist(),
    ]


def _histograms_by_order(parts: DataFrame) -> list[list[int]]:
    """Sum the histograms of the given model parts into one ``_histogram`` per n-gram order."""
    sums = parts.select(F.posexplode("histogram")).groupBy("pos").sum("col").collect()
    return np.reshape([total for _, total in sorted(sums)], (-1, 6)).tolist()


def _apply_discounts(counts: np.ndarray, taken: Sequence[float]) -> np.ndarray:
    return counts - np.array([0, *taken])[np.minimum(counts, 3)]


def _deduplicate_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the inverse indices that map each input n-gram to them."""
    codes, keys = pd.factorize(ngram_keys(grams))
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return grams[:, unique_indices], codes


def _count_followers(
    context_ids: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return four rows indexed by context id: the total count, and the number of n-grams with count 1, 2 and 3+."""
    return np.stack(
        [
            np.bincount(context_ids, stat, size)
            for stat in (counts, counts == 1, counts == 2, counts > 2)
        ]
    )


def _compute_log_backoffs(
    follower_counts: np.ndarray, taken: Sequence[float]
) -> np.ndarray:
    total = follower_counts[0]
    discount_mass = _compute_discount_mass(follower_counts, taken)
    return np.log(
        np.divide(discount_mass, total, out=np.ones(len(total)), where=total > 0)
    )


def _compute_discount_mass(
    follower_counts: np.ndarray, taken: Sequence[float]
) -> np.ndarray:
    return sum(
        discount * num_grams for discount, num_grams in zip(taken, follower_counts[1:])
    )


@dataclass(frozen=True)
class BucketLayout:
    """Partitioning scheme that assigns n-grams to buckets. ``frequent`` always includes ``START``."""

    order: int
    buckets: int
    frequent: np.ndarray

    def is_frequent(self, tokens: np.ndarray) -> np.ndarray:
        return pd.Index(tokens).isin(self.frequent)

    def bucket_of(self, grams: Sequence[np.ndarray]) -> np.ndarray:
        return assign_key_ranges(
            grams[-2] + grams[-1] * self.is_frequent(grams[-2]), self.buckets
        )

    def everywhere(self, length: int) -> np.ndarray:
        """Return the keys of the contexts of the given length that are replicated to every bucket."""
        return self.frequent if length == 1 else ngram_keys(np.full((length, 1), START))


class _Level(NamedTuple):
    """A bucket's n-grams of one order, with their counts and the indices of their suffixes in the next lower order."""

    grams: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray | None


class _Bucket:
    """An unpacked bucket: ``levels`` holds each order from unigrams up, and ``shares`` lists its cross-bucket keys."""

    def __init__(self, layout: BucketLayout, packet: bytes):
        self.layout, self.levels = layout, []
        grams, counts = unpack_grams(packet)
        while len(grams) > 1:
            lower_grams, suffixes = _deduplicate_ngrams(grams[1:])
            self.levels.insert(0, _Level(grams, counts, suffixes))
            # Lower orders use continuation counts: the number of distinct tokens that precede an n-gram.
            grams, counts = lower_grams, np.bincount(suffixes)
        self.levels.insert(0, _Level(grams, counts, None))

    def leading_away(self, level: _Level) -> np.ndarray:
        """Return the keys of n-grams that end in a frequent token and are therefore salted when used as contexts."""
        return ngram_keys(level.grams[:, self.layout.is_frequent(level.grams[-1])])

    def spread(self, level: _Level) -> tuple[np.ndarray, np.ndarray]:
        """Return the context keys and counts of n-grams whose context is salted across buckets."""
        is_salted = self.layout.is_frequent(level.grams[-2])
        return ngram_keys(level.grams[:-1, is_salted]), level.counts[is_salted]

    def shares(self) -> pd.Index:
        keys = [[END], *self.levels[1].grams]
        for lower, level in pairwise(self.levels):
            keys += [
                self.layout.everywhere(len(lower.grams)),
                self.leading_away(lower),
                self.spread(level)[0],
            ]
        return pd.Index(np.sort(pd.unique(np.concatenate(keys))))

    def partial_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared keys and five rows of partial sums: unigram counts, then the ``_count_followers`` rows."""
        keys, unigrams = self.shares(), self.levels[0]
        sums = np.zeros((5, len(keys)))
        sums[0, keys.get_indexer(unigrams.grams[0])] = unigrams.counts
        for contexts, counts in map(self.spread, self.levels[1:]):
            sums[1:] += _count_followers(keys.get_indexer(contexts), counts, len(keys))
        return keys.to_numpy(), sums


@dataclass(frozen=True)
class Weights:
    """Weight lookup tables for the contexts ``before`` a token and the n-grams ``ending`` in it.

    Unigram weights are stored in ``before`` because only the next token's bucket is guaranteed to have them. Backoff
    weights of longer salted contexts are in ``ending`` because only the previous token's bucket is sure to have them.
    """

    before: pd.Series
    ending: pd.Series

    @classmethod
    def union(cls, buckets: Sequence["Weights"]) -> "Weights":
        tables = map(
            pd.concat, zip(*((bucket.before, bucket.ending) for bucket in buckets))
        )
        return cls(
            *(
                table if table.index.is_unique else table[~table.index.duplicated()]
                for table in tables
            )
        )

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's contribution to its text's log probability. ``grams`` must belong to these buckets."""
        weights = np.where(grams[-1] == END, self.before.at[END], 0)
        for table, keys in [
            (self.before, suffix_keys(grams[:-1])),
            (self.ending, suffix_keys(grams)[1:]),
        ]:
            if len(table):
                indices = table.index.get_indexer(keys.ravel()).reshape(keys.shape)
                weights += (table.to_numpy()[indices] * (indices >= 0)).sum(axis=0)
        return weights


def _sum_by_key(keyed_weights: list[tuple[np.ndarray, np.ndarray]]) -> pd.Series:
    keys, weights = map(np.concatenate, zip(*keyed_weights))
    codes, keys = pd.factorize(keys)
    return pd.Series(np.bincount(codes, weights), keys)


@dataclass(frozen=True)
class Smoothing:
    """Per-order discounts (``taken``), the ``total`` unigram count, and an ``unseen`` word's unigram probability."""

    taken: list[list[float]]
    total: int
    unseen: float

    @classmethod
    def of(cls, histograms: list[list[int]]) -> "Smoothing":
        discounts = [
            estimate_discounts(dict(enumerate(counts, 1))) for _, *counts in histograms
        ]
        total, n1, n2, *n3_plus = histograms[0]
        backoff_mass = (
            float(np.dot(discounts[0], [n1, n2, sum(n3_plus)])) / total
            if total
            else 1.0
        )
        # Add one to the vocabulary size to account for out-of-vocabulary words.
        return cls(
            discounts, max(total, 1), backoff_mass / (n1 + n2 + sum(n3_plus) + 1)
        )

    def weights(self, layout: BucketLayout, packets: Sequence[bytes]) -> Weights:
        """Compute a bucket's weights from its packets, which must be ordered by part."""
        bucket = _Bucket(layout, packets[0])
        shared_keys = bucket.shares()
        sums = np.hstack([np.stack(unpack(packet)) for packet in packets[1:]])

        def get_unigram_probs(words: np.ndarray) -> np.ndarray:
            return (
                _apply_discounts(sums[0, shared_keys.get_indexer(words)], self.taken[0])
                / self.total
                + self.unseen
            )

        def get_shared_backoffs(
            keys: np.ndarray, taken: Sequence[float]
        ) -> tuple[np.ndarray, np.ndarray]:
            return keys, _compute_log_backoffs(
                sums[1:, shared_keys.get_indexer(keys)], taken
            )

        words = pd.unique(
            np.concatenate([[END], layout.frequent, bucket.levels[1].grams[0]])
        )
        before = [(words, np.log(get_unigram_probs(words) / self.unseen))]
        ending = []
        probs = get_unigram_probs(bucket.levels[0].grams[0])
        for (lower, level), discounts in zip(pairwise(bucket.levels), self.taken[1:]):
            contexts, context_ids = _deduplicate_ngrams(level.grams[:-1])
            keys, is_salted = ngram_keys(contexts), layout.is_frequent(contexts[-1])
            follower_counts = _count_followers(context_ids, level.counts, len(keys))
            follower_counts[:, is_salted] = sums[
                1:, shared_keys.get_indexer(keys[is_salted])
            ]
            discounted_counts = _apply_discounts(level.counts, discounts)
            backoff_counts = (
                _compute_discount_mass(follower_counts, discounts)[context_ids]
                * probs[level.suffixes]
            )
            probs = (discounted_counts + backoff_counts) / follower_counts[
                0, context_ids
            ]

            ending.append(
                (ngram_keys(level.grams), np.log1p(discounted_counts / backoff_counts))
            )
            before.append(
                (
                    keys[~is_salted],
                    _compute_log_backoffs(follower_counts, discounts)[~is_salted],
                )
            )
            before.append(
                get_shared_backoffs(layout.everywhere(len(contexts)), discounts)
            )
            if len(contexts) > 1:
                ending.append(
                    get_shared_backoffs(bucket.leading_away(lower), discounts)
                )
        return Weights(_sum_by_key(before), _sum_by_key(ending))


def _find_frequent_tokens(texts: DataFrame, threshold: int) -> tuple[np.ndarray, int]:
    """Return the frequent tokens (``START`` and words seen more than ``threshold`` times) and the n-gram total."""

    def count_top_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            tokens, counts = count_values(tokenize_words(chunk["text"])[0])
            top = np.argsort(counts)[-_MAX_FREQUENT_TOKENS:]
            num_grams = counts.sum() + len(chunk)
            yield pa.record_batch(
                {
                    "token": np.append(tokens[top], START),
                    "n": np.append(counts[top], num_grams),
                }
            )

    sums = (
        texts.mapInArrow(count_top_tokens, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    token_counts = {START: 0} | dict(
        sums.where((F.col("n") > threshold) | (F.col("token") == START)).collect()
    )
    return np.array(sorted(token_counts)), token_counts[START]


def _count_ngrams(
    texts: DataFrame, layout: BucketLayout, slice_index: int, num_slices: int
) -> DataFrame:
    """Count the highest-order n-grams for each bucket in the given slice."""

    def count_and_pack(grams: np.ndarray, counts: np.ndarray | None = None) -> bytes:
        grams, codes = _deduplicate_ngrams(grams)
        sort_order = np.argsort(grams[-2])
        return pack_ngrams(grams[:, sort_order], np.bincount(codes, counts)[sort_order])

    def partition_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            grams, _ = extract_ngrams(chunk["text"], layout.order)
            packets = {
                bucket: count_and_pack(np.stack([tokens[indices] for tokens in grams]))
                for bucket, indices in group_by_destination(layout.bucket_of(grams))
                if bucket % num_slices == slice_index
            }
            if packets:
                yield pa.record_batch(
                    {"bucket": list(packets), "packet": list(packets.values())}
                )

    def merge_counts(packets: pa.Table) -> pa.Table:
        packet = count_and_pack(
            *map(np.hstack, zip(*map(unpack_grams, packets["packet"].to_pylist())))
        )
        histogram = [
            n
            for level in _Bucket(layout, packet).levels[1:]
            for n in _histogram(level.counts)
        ]
        part = {"part": [_COUNTS_PART], "packet": [packet], "histogram": [histogram]}
        return pa.table({"bucket": packets["bucket"][:1]} | part)

    # Include empty buckets, since they still serve lookups for the replicated contexts.
    empty_packet = F.lit(count_and_pack(np.empty((layout.order, 0), np.int64)))
    all_buckets = texts.sparkSession.range(
        slice_index, layout.buckets, num_slices, 1
    ).select("id", empty_packet)
    packets = texts.mapInArrow(
        partition_by_bucket, "bucket bigint, packet binary"
    ).union(all_buckets)
    return materialize_compact(
        packets.groupBy("bucket").applyInArrow(merge_counts, _PARTS_SCHEMA), "counts"
    )


def _sum_shared_keys(counts: DataFrame, layout: BucketLayout) -> DataFrame:
    """Compute the global sums for each bucket's shared keys, with one ``part`` per key range."""
    num_ranges = math.ceil(layout.buckets / 4)

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, packet in zip(batch["bucket"].to_pylist(), batch["packet"]):
                keys, sums = _Bucket(layout, packet.as_py()).partial_sums()
                parts, part_indices = zip(
                    *group_by_destination(assign_key_ranges(keys, num_ranges))
                )
                packets = [
                    pack_columns(np.diff(keys[idx], prepend=0), *sums[:, idx])
                    for idx in part_indices
                ]
                yield pa.record_batch(
                    {"bucket": [bucket] * len(parts), "part": parts, "packet": packets}
                )

    def sum_partials(group: pa.Table) -> pa.Table:
        key_deltas, *partial_sums = zip(*map(unpack, group["packet"].to_pylist()))
        codes, _ = pd.factorize(np.concatenate([*map(np.cumsum, key_deltas)]))
        sums = np.stack(
            [
                np.bincount(codes, np.concatenate(row)).astype(np.int64)
                for row in partial_sums
            ]
        )
        packets = [
            pack_columns(*sums[:, idx])
            for idx in np.split(codes, np.cumsum([*map(len, key_deltas)])[:-1])
        ]
        histograms = [_histogram(sums[0])] + [None] * (len(packets) - 1)
        return pa.table(
            {
                "bucket": group["bucket"],
                "part": group["part"],
                "packet": packets,
                "histogram": histograms,
            }
        )

    partials = counts.select("bucket", "packet").mapInArrow(
        emit_partials, "bucket bigint, part bigint, packet binary"
    )
    return materialize_compact(
        partials.groupBy("part").applyInArrow(sum_partials, _PARTS_SCHEMA), "sums"
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney model, stored in ``parts`` as one ``packet`` per ``bucket`` and ``part``.

    ``parts`` grows with the corpus, so it remains a DataFrame. ``size`` is the n-gram count, including duplicates.
    """

    layout: BucketLayout
    smoothing: Smoothing
    parts: DataFrame
    size: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, grams_per_bucket: int = GRAMS_PER_SHARD
    ) -> "KneserNeyModel":
        """Train on every n-gram in the ``text`` column, without pruning. Empty input gives a uniform distribution.

        The input is scanned several times. ``grams_per_bucket`` only affects how the work is partitioned.
        """
        if not 2 <= order < KEY_BITS:
            raise ValueError(f"The order must be from 2 to {KEY_BITS - 1}, not {order}")
        texts = docs.select(sanitize_text("text").alias("text"))
        frequent_tokens, num_grams = _find_frequent_tokens(texts, grams_per_bucket // 2)
        num_slices = min(num_grams // GRAMS_PER_SLICE + 1, MOST_SLICES)
        layout = BucketLayout(
            order,
            max(math.ceil(num_grams / grams_per_bucket), num_slices),
            frequent_tokens,
        )
        counts = reduce(
            DataFrame.union,
            (_count_ngrams(texts, layout, i, num_slices) for i in range(num_slices)),
        )
        sums = _sum_shared_keys(counts, layout)
        smoothing = Smoothing.of(
            _histograms_by_order(sums) + _histograms_by_order(counts)
        )
        return cls(layout, smoothing, counts.union(sums).drop("histogram"), num_grams)
