"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from scoutline.llm.tasks import concat_ranges
from scoutline.llm.words import offsets_to_row_indices

# Round scores so that floating-point summation order does not break ties.
_DECIMALS = 9


class BlockMaxIndex:
    """Index of CSR vectors: vector ``i`` has the ``terms`` and positive ``weights`` at ``offsets[i]:offsets[i + 1]``.

    Each term's posting list is split into one segment per block of consecutive vectors. The segments' maximum weights
    give an upper bound on each block's scores. The more similar adjacent vectors are, the tighter the bounds.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        term_order = np.argsort(terms, kind="stable")
        self._vectors = offsets_to_row_indices(offsets)[term_order]
        self._weights = weights[term_order]
        self._n_blocks = len(offsets) // block_size + 1
        segment_keys = (
            terms[term_order].astype(np.int64) * self._n_blocks
            + self._vectors // block_size
        )
        segment_keys, self._starts, self._sizes = np.unique(
            segment_keys, return_index=True, return_counts=True
        )
        self._blocks = segment_keys % self._n_blocks
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_piece = np.searchsorted(
            segment_keys, np.arange(n_terms + 1) * self._n_blocks
        )
        self.postings_read = 0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product, breaking ties by lowest id.

        Blocks are scored in descending order of upper bound, until all remaining bounds are below the ``k``-th score.
        """
        segment_counts = self._first_piece[terms + 1] - self._first_piece[terms]
        segments = concat_ranges(self._first_piece[terms], segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._n_blocks
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.zeros(self._n_blocks, bool)
            in_batch[pending_blocks[:batch_size]] = True
            batch_ids, batch_scores = self._score(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return top_ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[segments]
        postings = concat_ranges(self._starts[segments], sizes)
        self.postings_read += len(postings)
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, self._weights[postings] * np.repeat(query_weights, sizes)
        ).round(_DECIMALS)
