"""Test the Kneser-Ney model against a recursive reference, and the quality filter on synthetic low-quality text."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from scoutline.llm import kneser_ney, perplexity, queries
from scoutline.llm.corpus import read_table, text_digest
from scoutline.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from scoutline.llm.ngrams import END, START, STUTTER, tokenize_words
from scoutline.llm.packets import unpack_grams
from scoutline.llm.quality import QualityFilter
from scoutline.sources.scratch import scratch_path, scratch_scope
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, data_dir


def ngrams(text, order, marks_stutter=False):
    words = (text or "").encode().split()
    if marks_stutter:
        words = [
            STUTTER if words[max(i - 2, 0) : i] == [word] * 2 else word
            for i, word in enumerate(words)
        ]
    tokens = [*[START] * (order - 1), *words, END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        self.tokens = {ngram[-1] for ngram in counts} | {"unseen"}
        self.after = defaultdict(dict)
        for _ in range(order):
            discounts = estimate_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count, discounts[min(count, 3) - 1]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: np.sum(list(successors.values()), axis=0)
            for context, successors in self.after.items()
        }

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / len(self.tokens)
        )
        if ngram[:-1] not in self.after:
            return lower_order_prob
        (count, discount), (total_count, total_discount) = (
            self.after[ngram[:-1]].get(ngram[-1], (0, 0)),
            self.totals[ngram[:-1]],
        )
        return (count - discount + total_discount * lower_order_prob) / total_count


def random_sentences(rng, count, syllables="ka lo mi tu re"):
    return " ".join(
        random_text(rng, 8, syllables).capitalize() + "." for _ in range(count)
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert (
        estimate_discounts({1: 5, 2: 1})
        == estimate_discounts({1: 1, 2: 1, 3: 90, 4: 1})
        == FALLBACK_DISCOUNTS
    )


def test_distinct_words_get_distinct_tokens_and_third_consecutive_occurrence_is_marked():
    texts = pa.array(["cat dog Dog DOG dog. d#g so so", "so so so so"])
    tokens, _ = tokenize_words(texts, marks_stutter=True)
    assert len(set(tokens[:7])) == 7
    assert list(tokens[6:]) == [tokens[6]] * 4 + [STUTTER] * 2


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_perplexities_match_reference_despite_task_failures(
    small_batches, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_SLICE", 100)
    monkeypatch.setattr(kneser_ney, "MOST_SLICES", 2)
    monkeypatch.setattr(perplexity, "LANES_PER_PASS", 2)
    monkeypatch.setattr(perplexity, "MOST_PASSES", 2)
    rng = random.Random(order)
    train_texts = [random_sentences(rng, 4, "ka lo mi") for _ in range(60)] + [
        "",
        "ka ka ka ka",
    ]
    model = KneserNeyModel.train(documents(small_batches, train_texts), order)
    reference = ReferenceNgramModel(train_texts, order)
    for context in rng.sample(list(reference.after), 5):
        assert sum(
            reference.probability((*context, token)) for token in reference.tokens
        ) == pytest.approx(1)

    original_answers = perplexity._ShardRouter.answers

    def fail_first_attempt(router, requests, replica):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")
        return original_answers(router, requests, replica)

    monkeypatch.setattr(perplexity._ShardRouter, "answers", fail_first_attempt)
    texts = (
        train_texts[-4:] * 2
        + [random_sentences(rng, 3) for _ in range(8)]
        + EDGE_CASE_TEXTS
        + LONG_TEXTS
    )
    docs = documents(small_batches, texts)
    scores = perplexity.perplexities(
        docs, model, grams_per_shard=100, words_per_lane=3000
    )
    scored_df = docs.join(scores, text_digest("text") == scores.digest)
    actual = sorted(scored_df.select("doc_id", "n_words", "perplexity").collect())
    assert len(actual) == len(texts)
    for text, (_, n_words, actual_perplexity) in zip(texts, actual):
        log_probs = [
            math.log(reference.probability(ngram))
            for ngram in ngrams(text, order, marks_stutter=True)
        ]
        assert n_words == len(log_probs) - 1
        assert actual_perplexity == (
            pytest.approx(math.exp(-np.mean(log_probs)), rel=1e-5) if n_words else None
        )


def test_rejects_low_quality_text_using_per_language_thresholds(spark):
    rng = random.Random(1)
    rich_syllables = "ba be bi bo bu da de di do du"
    trusted = [(None, random_sentences(rng, 10), "plain") for _ in range(60)] + [
        (None, None, None)
    ]
    trusted += [
        (None, random_sentences(rng, 10, rich_syllables), "rich") for _ in range(60)
    ]
    clean_rows = [(1, random_sentences(rng, 10), "plain")] * 2 + [
        (2, random_sentences(rng, 3000, rich_syllables), "rich")
    ]
    clean_rows += [
        (3, random_sentences(rng, 10), None),
        (None, random_sentences(rng, 10, "да не ми"), "untrusted"),
    ]
    sample = random_sentences(rng, 10)
    low_quality_texts = [
        sample.upper().replace(" ", "!! "),
        sample.replace(" ", " | "),
        "ka " * 80,
        "",
        None,
    ]
    docs = make_dataframe(
        spark,
        "documents",
        clean_rows + [(9, text, "plain") for text in low_quality_texts],
    )
    docs = with_clashing_columns(docs, "accepted", "case", "verdict")
    trusted = make_dataframe(spark, "documents", trusted)

    assert_rows(
        QualityFilter().keep(docs, trusted),
        docs.filter("doc_id IS DISTINCT FROM 9").collect(),
    )
    assessed = QualityFilter().assess(docs, trusted).collect()
    assert [row.accepted for row in assessed] == [
        row.doc_id != 9 for row in assessed
    ] and len(assessed) == 10
    thresholds = {(row.lang, row.max_perplexity) for row in assessed}
    assert len(thresholds) == len({threshold for _, threshold in thresholds}) == 4


def test_rejects_lowercase_gibberish_with_large_trusted_vocabulary(spark):
    # The language and the gibberish are both synthetic and use the same random word generator.
    rng = random.Random(2)

    def random_words(count):
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=7)) for _ in range(count)
        )

    phrases = [random_words(8) for _ in range(1500)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(1510)]
    clean_texts = texts[:10]
    gibberish = [random_words(80) for _ in range(10)]
    filtered_df = QualityFilter().keep(
        documents(spark, clean_texts + gibberish), documents(spark, texts[10:])
    )
    assert_rows(filtered_df.select("text"), zip(clean_texts))


def test_accepts_all_non_blank_texts_when_trusted_corpus_is_empty(spark):
    filtered_df = QualityFilter().keep(
        documents(spark, EDGE_CASE_TEXTS), documents(spark, [])
    )
    assert_rows(filtered_df.select("text"), zip(EDGE_CASE_TEXTS[3:]))


def test_rejects_low_quality_documents_without_negative_training_examples(spark):
    input_dir = data_dir("sf0.01")
    results_df = queries.quality_verdicts(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id", "left"
    )
    rates_df = (
        results_df.selectExpr("quality", "int(accepted) AS accepted")
        .groupBy("quality")
        .avg("accepted")
    )
    acceptance_rates = dict(rates_df.collect())
    assert (
        acceptance_rates[0] < 0.05
        and acceptance_rates[1] > 0.99
        and 0.8 < acceptance_rates[None] < 0.92
    )


@pytest.mark.parametrize("order, grams_per_shard", [(2, 100), (3, 100), (4, 300)])
def test_skewed_words_are_spread_across_buckets_without_changing_scores(
    spark, order, grams_per_shard
):
    # The synthetic corpus is skewed: every other word is "the".
    rng = random.Random(order)
    texts = [
        " the ".join(random_text(rng, 12, "ka lo mi").split()) for _ in range(70)
    ] + ["the the", "the", "new the new"]
    train_texts = texts[10:-1]
    model = KneserNeyModel.train(
        documents(spark, train_texts), order, grams_per_bucket=100
    )
    sizes = [
        len(unpack_grams(row.packet)[1])
        for row in model.parts.filter("part < 0").collect()
    ]
    assert max(sizes) < sum(sizes) / 4

    docs = documents(spark, texts)
    reference = ReferenceNgramModel(train_texts, order)
    scores = perplexity.perplexities(docs, model, grams_per_shard)
    actual = dict(
        docs.join(scores, text_digest("text") == scores.digest)
        .select("text", "perplexity")
        .collect()
    )
    log_probs = {
        text: [math.log(reference.probability(ngram)) for ngram in ngrams(text, order)]
        for text in texts
    }
    assert actual == pytest.approx(
        {text: math.exp(-np.mean(log_probs[text])) for text in texts}, rel=1e-5
    )


def test_model_uses_under_eight_bytes_on_disk_per_trigram(spark):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(499)) for _ in range(100)
    ]
    with scratch_scope(spark):
        KneserNeyModel.train(documents(spark, texts))
        size_bytes = sum(
            file.stat().st_size
            for file in Path(scratch_path(spark, "unused")).parent.rglob("*.parquet")
        )
    assert 0 < size_bytes < 8 * 50_000


def test_token_depends_on_every_byte_for_any_word_length():
    words = [
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "b\x00é"
    ]
    tokens, offsets = tokenize_words(
        pa.array([" ".join(words), "", "\x0b\r\n".join(words[::-1])])
    )
    assert list(offsets) == [0, len(words), len(words), 2 * len(words)]
    assert len(set(tokens)) == len(words) and list(tokens) == list(tokens[::-1])


def test_text_weights_are_counted_once_per_pass_regardless_of_chunking(spark):
    a, b, c = (b"a", 1), (b"b", 2), (b"c", 3)
    first_pass = [([a, b], [1.0, 2.0]), ([a, b], [1.0, 2.0]), ([a, c], [1.0, -3.0])]
    second_pass = [([a, b], [10.0, 20.0]), ([b], [20.0])]
    schema = "texts array<struct<digest binary, n_words bigint>>, weights array<double>"
    weights = perplexity._sum_text_weights(
        [spark.createDataFrame(chunks, schema) for chunks in (first_pass, second_pass)]
    )
    assert_rows(weights.select("n_words", "weight"), [(1, 11.0), (2, 22.0), (3, -3.0)])
