"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Toxic and non-toxic texts often differ in only a few words, so cosine similarity over all words would just match
texts on the same topic. The TF-IDF vocabulary is therefore limited to terms that discriminate between the labels.
A term is either a word or its stem (a fixed-length prefix), so different forms of a word can match each other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.llm.block_max import BlockMaxIndex
from scoutline.llm.corpus import sanitize_text, with_struct_fields
from scoutline.llm.joins import briefly_stored, get_labelled_texts, materialize_compact
from scoutline.llm.tasks import (
    CHUNK_ROWS,
    iter_batch_chunks,
    list_array,
    flatten_lists,
    map_texts,
    sizes_to_offsets,
    broadcast_per_worker,
    struct_array,
)
from scoutline.llm.words import (
    Words,
    offsets_to_row_indices,
    count_values,
    normalize_texts,
)
from scoutline.operators.skew import repartition_for_parallelism

STEM_LETTERS = 5
# A discriminative term must multiply the odds of toxicity by more than MIN_ODDS_RATIO. To rule out chance, its
# likelihood ratio must also be at least SIGNIFICANCE_MARGIN times the number of labelled texts.
MIN_ODDS_RATIO = 20.0
SIGNIFICANCE_MARGIN = 20.0

# Rounding limits votes to a few thousand distinct values, so their histogram stays small for any number of texts.
_VOTE_DECIMALS = 2
_VECTOR_SCHEMA = "terms array<int>, weights array<double>"
_EXAMPLE_TYPE = "struct<doc_id: bigint, toxic: int, cosine: double>"
_SCORE_SCHEMA = (
    f"score double, predicted int, terms array<string>, evidence array<{_EXAMPLE_TYPE}>"
)


def _extract_word_terms(texts: pa.Array) -> tuple[Words, list[pa.Array]]:
    """Return the words of ``texts`` and two term arrays: the distinct words and their stems."""
    words = Words.of(normalize_texts(texts))
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS), "*", ""
    )
    return words, [words.distinct, stems]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk document frequencies for each term, over all texts and over toxic texts."""
    for chunk in iter_batch_chunks(batches):
        words, term_arrays = _extract_word_terms(chunk["text"])
        for terms in map(pc.dictionary_encode, term_arrays):
            term_row_keys, _ = count_values(
                terms.indices.to_numpy().astype(np.int64)[words.codes] * CHUNK_ROWS
                + words.rows
            )
            codes, rows = np.divmod(term_row_keys, CHUNK_ROWS)
            toxic_codes = codes[chunk["label"].to_numpy()[rows] == 1]
            n_terms = len(terms.dictionary)
            doc_counts = np.bincount(codes, minlength=n_terms)
            toxic_counts = np.bincount(toxic_codes, minlength=n_terms)
            yield pa.record_batch(
                {"term": terms.dictionary, "texts": doc_counts, "toxic": toxic_counts}
            )


def _select_discriminative_terms(
    labelled: DataFrame, n_texts: int, prior: float, max_terms: int
) -> list[str]:
    """Select the terms most significantly associated with toxicity, using a likelihood-ratio test."""
    partial_counts = labelled.mapInArrow(
        _count_terms, "term string, texts bigint, toxic bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_count = F.col("texts")
    toxic_count = F.col("toxic")
    non_toxic_count = F.col("texts") - F.col("toxic")
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (doc_count * class_prior))).otherwise(
            0.0
        )
        for count, class_prior in [(toxic_count, prior), (non_toxic_count, 1 - prior)]
    )
    candidates = totals.filter(
        toxic_count * (1 - prior) > MIN_ODDS_RATIO * non_toxic_count * prior
    )
    significant = candidates.filter(
        log_likelihood_ratio >= math.log(SIGNIFICANCE_MARGIN * max(n_texts, 1))
    )
    return [
        row.term
        for row in significant.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


@dataclass(frozen=True)
class TermSpace:
    """A TF-IDF vocabulary and its inverse document frequencies."""

    terms: list[str]
    idf: np.ndarray

    @classmethod
    def over(cls, docs: DataFrame, terms: list[str]) -> "TermSpace":
        """Fit the IDF weights of ``terms`` on all of ``docs``."""
        unweighted = cls(terms, np.ones(len(terms)))

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(terms) + 1, np.int64)
            for chunk in iter_batch_chunks(batches):
                counts += np.append(
                    np.bincount(
                        unweighted.vectors(chunk["text"])[1], minlength=len(terms)
                    ),
                    len(chunk),
                )
            yield pa.record_batch({"term": np.arange(len(counts)), "texts": counts})

        partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
            count_doc_frequencies, "term bigint, texts bigint"
        )
        totals = dict(partial_counts.groupBy("term").sum("texts").collect())
        *doc_frequencies, n_docs = (
            totals.get(term_id, 0) for term_id in range(len(terms) + 1)
        )
        return cls(terms, 1 + np.log((1 + n_docs) / (1 + np.array(doc_frequencies))))

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse vectors as (offsets, term ids, weights), weighted by (1 + log tf) * idf."""
        words, term_arrays = _extract_word_terms(texts)
        vocabulary = pa.array(self.terms, pa.string())
        stride = len(self.terms) + 1
        row_term_keys = []
        for terms in term_arrays:
            vocab_indices = (
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[words.codes]
            )
            positions = np.flatnonzero(vocab_indices >= 0)
            row_term_keys.append(
                (np.searchsorted(words.offsets, positions, "right") - 1) * stride
                + vocab_indices[positions]
            )
        unique_keys, counts = count_values(np.concatenate(row_term_keys))
        rows, term_ids = np.divmod(unique_keys, stride)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        return (
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))),
            term_ids.astype(np.int32),
            weights,
        )

    def vector_structs(self, texts: pa.Array) -> pa.StructArray:
        offsets, term_ids, weights = self.vectors(texts)
        return struct_array(
            terms=list_array(term_ids, offsets), weights=list_array(weights, offsets)
        )


def _flatten_vectors(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    term_ids, offsets = flatten_lists(batch["terms"])
    return offsets, term_ids, flatten_lists(batch["weights"])[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map votes to log odds, using Platt's smoothed targets."""
    n_toxic = counts[labels == 1].sum()
    n_non_toxic = counts[labels == 0].sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    features, coefs = np.column_stack([votes, np.ones(len(votes))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (counts * (targets - probs)), rcond=1e-10
        )[0]
        coefs = min((coefs + step * 0.5**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class ToxicityClassifier:
    """A weighted k-NN classifier over the labelled vectors in ``examples``, where k is ``neighbours``."""

    space: TermSpace
    examples: pa.RecordBatch
    neighbours: int
    prior: float
    slope: float = 0.0
    intercept: float = -math.inf

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = 15,
        max_terms: int = 20_000,
        max_examples: int = 200_000,
        max_postings: int = 4_000_000,
    ) -> "ToxicityClassifier":
        """Train on documents with ``toxic`` 0 or 1 in ``labels``; see ``get_labelled_texts`` for duplicate handling.

        Term selection and calibration use all labelled texts, and document frequencies use all documents. The
        examples are broadcast, so they are sampled by hash if they exceed ``max_examples`` vectors or
        ``max_postings`` total terms. If there are no labels, every score is 0.
        """
        with briefly_stored(
            get_labelled_texts(docs, labels, "toxic"), "labelled"
        ) as labelled:
            n_texts, n_toxic = labelled.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            prior = (n_toxic + 0.5) / (n_texts + 1)
            space = TermSpace.over(
                docs, _select_discriminative_terms(labelled, n_texts, prior, max_terms)
            )
            vectors = with_struct_fields(
                labelled, map_texts("text", space.vector_structs, _VECTOR_SCHEMA)
            )
            vectors = materialize_compact(
                vectors.withColumn("draw", F.xxhash64("text")).drop("text"), "vectors"
            )

        sampled = (
            vectors.filter(F.size("terms") > 0).orderBy("draw").limit(max_examples)
        )
        with_postings = sampled.withColumn(
            "postings", F.sum(F.size("terms")).over(Window.orderBy("draw"))
        )
        clustering_keys = F.size("terms"), "terms", "draw"
        examples = with_postings.filter(
            F.col("postings") <= max_postings
        ).sortWithinPartitions(*clustering_keys)
        table = examples.select("doc_id", "label", "terms", "weights").toArrow()
        batch = pa.record_batch(
            [column.combine_chunks() for column in table.columns], table.column_names
        )
        return cls(space, batch, neighbours, prior)._calibrated(vectors)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``predicted``, ``terms`` and ``evidence`` to every row, based only on its full ``text``.

        ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least 0.5.
        ``evidence`` lists the nearest examples by descending similarity; tie-breaking depends only on their texts.
        Texts with no discriminative terms, including null and empty ones, have no evidence and get the base toxicity
        rate of such texts. Existing columns with the same names are overwritten. This does not cause a shuffle.
        """
        worker = broadcast_per_worker(docs.sparkSession, replace, self)
        return with_struct_fields(
            docs,
            map_texts("text", lambda texts: worker.value._score(texts), _SCORE_SCHEMA),
        )

    @cached_property
    def _index(self) -> BlockMaxIndex:
        return BlockMaxIndex(*_flatten_vectors(self.examples), len(self.space.terms))

    def _search(
        self, vectors: tuple, query_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets, example indices and cosine similarities of each vector's nearest neighbours.

        Self-matches are excluded if ``query_ids`` gives the document id of each vector.
        """
        offsets, term_ids, weights = vectors
        example_ids = self.examples["doc_id"].to_numpy()
        counts = np.zeros(len(offsets) - 1, np.int64)
        example_indices = [np.empty(0, np.int64)]
        cosines = [np.empty(0)]
        for row in np.flatnonzero(np.diff(offsets)):
            span = slice(offsets[row], offsets[row + 1])
            matches, scores = self._index.nearest(
                term_ids[span], weights[span], self.neighbours + (query_ids is not None)
            )
            if query_ids is not None:
                non_self_mask = example_ids[matches] != query_ids[row]
                matches = matches[non_self_mask][: self.neighbours]
                scores = scores[non_self_mask][: self.neighbours]
            example_indices.append(matches)
            cosines.append(scores)
            counts[row] = len(matches)
        return (
            sizes_to_offsets(counts),
            np.concatenate(example_indices),
            np.concatenate(cosines),
        )

    def _votes(
        self, offsets: np.ndarray, example_indices: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the log odds of the weighted vote.

        Neighbour weights range from 0 (cosine 0) to 10 (cosine 1), and the prior has weight 1.
        """
        weights = cosines**2 / (1.1 - cosines)
        rows = offsets_to_row_indices(offsets)
        n_rows = len(offsets) - 1
        labels = self.examples["label"].to_numpy()[example_indices]
        toxic = np.bincount(rows, weights * labels, n_rows)
        non_toxic = np.bincount(rows, weights * (1 - labels), n_rows)
        return np.log((toxic + self.prior) / (non_toxic + 1 - self.prior)).round(
            _VOTE_DECIMALS
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        term_offsets, term_ids, _ = vectors = self.space.vectors(texts)
        offsets, example_indices, cosines = self._search(vectors)
        scores = _sigmoid(
            self.slope * self._votes(offsets, example_indices, cosines) + self.intercept
        )
        matches = self.examples.select(["doc_id", "label"]).take(example_indices)
        return struct_array(
            score=scores,
            predicted=(scores >= 0.5).astype(np.int32),
            terms=list_array(
                pa.array(self.space.terms, pa.string()).take(term_ids), term_offsets
            ),
            evidence=list_array(
                struct_array(
                    doc_id=matches["doc_id"], toxic=matches["label"], cosine=cosines
                ),
                offsets,
            ),
        )

    def _calibrated(self, labelled_vectors: DataFrame) -> "ToxicityClassifier":
        """Return a classifier calibrated on the leave-one-out votes of the labelled texts."""
        worker = broadcast_per_worker(labelled_vectors.sparkSession, replace, self)

        def compute_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                votes = worker.value._votes(
                    *worker.value._search(
                        _flatten_vectors(batch), batch["doc_id"].to_numpy()
                    )
                )
                yield pa.record_batch({"vote": votes, "label": batch["label"]})

        votes = repartition_for_parallelism(labelled_vectors, "draw").mapInArrow(
            compute_votes, "vote double, label int"
        )
        if not (
            vote_counts := sorted(votes.groupBy("vote", "label").count().collect())
        ):
            return self
        slope, intercept = _fit_platt_scaling(*np.array(vote_counts).T)
        return replace(self, slope=slope, intercept=intercept)
