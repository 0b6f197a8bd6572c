"""Test the toxicity classifier. The insults used here are made-up words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from scoutline.llm import queries
from scoutline.llm.block_max import BlockMaxIndex
from scoutline.llm.corpus import read_table
from scoutline.llm.toxicity import STEM_LETTERS, ToxicityClassifier
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, data_dir

INSULTS = ["grobnitz", "zuffle", "quärk"]


def corpus():
    """Generate a synthetic corpus in which every fifth text is toxic."""
    rng = random.Random(1)
    return [
        " ".join(
            [
                random_text(rng, 30),
                *rng.choices(INSULTS, k=rng.randint(1, 4) * (n % 5 == 0)),
            ]
        )
        for n in range(300)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, 1, int(n % 5 == 0)) for n in range(250)]
    edge_case_labels = [
        labels[0],
        (5, 1, 0),
        (6, 1, None),
        (None, 1, 1),
        (999, 1, 1),
        (260, 1, 7),
    ]
    docs = with_clashing_columns(documents(spark, corpus()), "label", "terms")
    return ToxicityClassifier.train(
        docs, make_dataframe(spark, "labels", labels + edge_case_labels), neighbours=5
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_index_top_k_matches_brute_force(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (3000, 30)) * (
        rng.random((3000, 30)) < 0.7 / np.arange(1, 31)
    )
    dense = dense[np.lexsort(dense.T[::-1])]
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(
        np.searchsorted(rows, range(3001)), terms, dense[rows, terms], 31, 16
    )
    total_postings = 0
    for query in dense[rng.choice(3000, 60)]:
        dot_products = (dense @ query).round(9)
        expected_ids = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        actual_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert list(actual_ids) == list(expected_ids) and scores == pytest.approx(
            dot_products[expected_ids]
        )
        total_postings += np.count_nonzero(dense[:, query > 0])
    assert index.postings_read <= (total_postings if k == 5000 else total_postings / 2)


def test_evidence_has_highest_tf_idf_cosine_similarity(spark, classifier):
    def count_terms(text):
        terms = [
            term
            for word in re.findall(r"\w+", text)
            for term in (word, word[:STEM_LETTERS] + "*")
        ]
        return Counter(term for term in terms if term in classifier.space.terms)

    term_counts = list(map(count_terms, corpus()))
    doc_frequencies = Counter(term for counts in term_counts for term in counts)
    idf = {
        term: 1 + math.log(301 / (1 + frequency))
        for term, frequency in doc_frequencies.items()
    }

    def cosine_similarity(*pair):
        left, right = (
            {term: (1 + math.log(count)) * idf[term] for term, count in counts.items()}
            for counts in pair
        )
        norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
        return sum(left[term] * right.get(term, 0) for term in left) / (
            norm_product or 1
        )

    assert {term for term in classifier.space.terms if "*" not in term} == set(INSULTS)
    for row in (
        classifier.score(documents(spark, corpus())).filter("doc_id >= 250").collect()
    ):
        similarities = {
            n: cosine_similarity(term_counts[row.doc_id], term_counts[n])
            for n in range(250)
            if n != 5
        }
        top_similarities = sorted(filter(None, similarities.values()), reverse=True)[:5]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            top_similarities
        )
        assert [
            similarities[example.doc_id] for example in row.evidence
        ] == pytest.approx(top_similarities)
        assert row.predicted == (row.doc_id % 5 == 0) == (row.score >= 0.5)


def test_edge_cases_are_non_toxic_and_insult_at_end_of_long_text_is_detected(
    small_batches, classifier
):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        LONG_TEXTS[0] + " «QUÄRK!»",
        "You grobnitzes.",
    ]
    scored_df = classifier.score(
        with_clashing_columns(documents(small_batches, texts), "score")
    )
    actual_df = scored_df.selectExpr(
        "doc_id", "predicted", "size(evidence)", "score BETWEEN 0 AND 1"
    )
    non_toxic_rows = [(n, 0, 0, True) for n in range(len(texts) - 2)]
    assert_rows(
        actual_df, non_toxic_rows + [(len(texts) - n, 1, 5, True) for n in (1, 2)]
    )


def test_training_respects_model_size_limits(spark):
    docs = documents(spark, corpus())
    labels = make_dataframe(
        spark, "labels", [(n, 1, int(n % 5 == 0)) for n in range(300)]
    )
    model = ToxicityClassifier.train(
        docs, labels, max_terms=4, max_examples=30, max_postings=50
    )
    assert (
        len(model.space.terms) == 4
        and 46 < len(model.examples["terms"].flatten()) <= 50
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(0, 1, 0), (1, 1, 0)], 1 / 4), ([(0, 1, 1)], 2 / 3)],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["a", "b", None])
    scored_rows = (
        ToxicityClassifier.train(docs, make_dataframe(spark, "labels", labels))
        .score(docs)
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx([score] * 3)


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    input_dir = data_dir("sf0.1")
    labels = read_table(spark, input_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    toxic, predicted, score = np.array(
        scored_df.select("toxic", "predicted", "score").collect()
    ).T
    assert toxic[predicted == 1].mean() > 0.9 and predicted[toxic == 1].mean() > 0.8
    for label in (0, 1):
        assert score[predicted == label].mean() == pytest.approx(
            toxic[predicted == label].mean(), abs=0.06
        )
