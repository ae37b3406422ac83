"""Exact nearest-neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from rowferry.llm.arrays import ranges, run_start_mask


class BlockMaxIndex:
    """An inverted index that stores each term's maximum weight per block of consecutive vectors.

    The maxima give an upper bound on the score of any vector in a block. Blocks are scored in
    descending order of bound until no remaining block can enter the top k. Weights must be
    positive.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_vectors: int = 32,
    ):
        """Build the index from postings: parallel arrays of vector ids, term ids and weights."""
        order = np.lexsort((vectors, terms))
        self._vectors = vectors[order].astype(np.int32)
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._vectors // block_vectors
        starts = np.flatnonzero(run_start_mask(terms, blocks))
        self._block_offsets = np.append(starts, len(terms))
        self._block_terms = terms[starts]
        self._blocks = blocks[starts]
        self._block_maxima = np.maximum.reduceat(self._weights, starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``k`` vectors with the highest positive dot product.

        Ties are broken by lowest vector id.
        """
        starts = np.searchsorted(self._block_terms, terms)
        sizes = np.searchsorted(self._block_terms, terms, "right") - starts
        segments = ranges(starts, sizes)
        query_weights = np.repeat(weights, sizes)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._block_maxima[segments])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        ids = np.empty(0, np.int32)
        scores = np.empty(0)
        batch_size = 8
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            in_batch = block_mask[blocks]
            batch_ids, batch_scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._block_offsets[segments]
        sizes = self._block_offsets[segments + 1] - starts
        postings = ranges(starts, sizes)
        ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return ids, np.bincount(
            inverse, np.repeat(query_weights, sizes) * self._weights[postings]
        )
