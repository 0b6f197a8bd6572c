"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoutline.llm import queries
from scoutline.llm.minhash import MinHash
from scoutline.llm.near_duplicates import NearDuplicateDetector
from scoutline.llm.words import shingle_sets
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    shingles,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, data_dir


def brute_force_groups(texts, shingle_words):
    doc_shingles, roots = [shingles(text, shingle_words) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        sizes = len(doc_shingles[i]), len(doc_shingles[j])
        if 5 * min(sizes) >= 4 * max(sizes) > 0 and 9 * len(
            doc_shingles[i] & doc_shingles[j]
        ) >= 4 * sum(sizes):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(doc_shingles[n]), root, n == root) for n, root in enumerate(roots)]


def mutate_text(rng, text, n_changes):
    words = text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_hashes_preserve_set_sizes_and_intersections(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b\va B a\fb",
        "a b",
        " b  a ",
        "É é",
        "a b a b a b a",
    ]
    hashes, offsets = shingle_sets(pa.array(["cut off", *texts])[1:], width)
    hash_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    assert list(np.diff(offsets)) == [len(shingles(text, width)) for text in texts]
    for (left, left_text), (right, right_text) in combinations(
        zip(hash_sets, texts), 2
    ):
        assert len(left & right) == len(
            shingles(left_text, width) & shingles(right_text, width)
        )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_is_unbiased_across_bit_widths(spark, bits):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(bits)
    for n_shared in (0, 50, 90):
        hashes = rng.integers(0, 2**63, (100, 200 - n_shared))
        left = minhash.signatures(hashes[:, :100].ravel(), np.arange(101) * 100)
        right = minhash.signatures(hashes[:, -100:].ravel(), np.arange(101) * 100)
        estimates = minhash.similarities(left ^ right)
        similarity = n_shared / (200 - n_shared)
        assert estimates.mean() == pytest.approx(similarity, abs=0.02)
        assert estimates.min() > minhash.lowest_estimate(similarity)
    pairs = spark.createDataFrame(
        pa.table({"left": left.tolist(), "right": right.tolist()})
    )
    assert_rows(
        pairs.select(minhash.similarity("left", "right")), zip(estimates.tolist())
    )


def test_band_collision_rate_matches_theory_at_threshold():
    minhash = MinHash()
    hashes = np.random.default_rng(1).integers(0, 2**63, (3000, 10))
    left, right = (
        minhash.signatures(subset.ravel(), np.arange(3001) * 9)
        for subset in (hashes[:, :9], hashes[:, 1:])
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (left == right).any(axis=1).all() and minhash.miss_probability(0.8) < 1e-6


def test_groups_match_brute_force_for_chains_clusters_and_edge_cases(cluster):
    rng = random.Random(2)
    source = random_text(rng, 60)
    chain = [random_text(rng, 60)]
    for _ in range(20):
        chain.append(mutate_text(rng, chain[-1], 2))
    at_threshold = ["a b c d e f", "a b c d e", "a b c d", "B  C d e\nf G"]
    texts = (
        [mutate_text(rng, source, rng.randint(0, 5)) for _ in range(120)]
        + chain
        + at_threshold
        + EDGE_CASE_TEXTS * 2
    )
    texts += [*LONG_TEXTS, mutate_text(rng, LONG_TEXTS[0], 500)]
    rng.shuffle(texts)
    assert_rows(
        NearDuplicateDetector(shingle_words=2).groups(documents(cluster, texts)),
        brute_force_groups(texts, 2),
    )


def test_blockwise_comparison_finds_pairs_missed_by_bucket_representatives(
    small_batches,
):
    """With 1-bit bands, each bucket holds half the documents, and few are similar to its representative."""
    rng = random.Random(3)
    texts = [
        mutate_text(rng, source, rng.randint(0, 3))
        for source in (random_text(rng, 40) for _ in range(25))
        for _ in range(3)
    ]
    rng.shuffle(texts)
    detector = NearDuplicateDetector(
        shingle_words=2,
        minhash=MinHash(bands=12, minima_per_band=1, bits=1),
        block_docs=8,
    )
    assert_rows(
        detector.groups(documents(small_batches, texts)), brute_force_groups(texts, 2)
    )


def test_deduplication_handles_duplicate_and_null_ids(spark):
    first, second = (random_text(random.Random(seed), 100) for seed in (1, 2))
    retained_rows = [
        (2, first + " more"),
        (4, second),
        (7, None),
        (8, None),
        (None, first),
        (None, first),
    ]
    duplicate_rows = [
        (3, first),
        (3, first),
        (4, second),
        (5, second.upper()),
        (7, None),
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, "documents", duplicate_rows + retained_rows),
        "kept",
        "n",
        "signature",
    )
    deduplicated_df = NearDuplicateDetector().remove(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in retained_rows],
    )


def test_query_matches_brute_force_on_full_table(spark):
    input_dir = data_dir("sf0.01")
    texts = (
        pq.read_table(f"{input_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_rows(
        queries.near_duplicate_groups(spark, input_dir), brute_force_groups(texts, 2)
    )
