"""Exact nearest-neighbor search over sparse unit vectors using a block-max inverted index."""

from __future__ import annotations

import numpy as np

from tastemill.functions.arrays import ranges

BLOCK_SIZE = 64
# Round similarities to this many decimals so that summation order does not affect tie-breaking.
DECIMALS = 12


class CosineIndex:
    """Inverted index with posting lists split into one segment per block of ``BLOCK_SIZE`` vectors.

    Each segment stores its maximum weight. Vector ``v`` consists of the next ``sizes[v]`` entries
    of ``terms`` and the non-negative ``weights``. Upper bounds are tight when similar vectors are
    adjacent.
    """

    def __init__(
        self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.argsort(terms, kind="stable")
        self.vector = np.arange(len(sizes)).repeat(sizes)[order]
        self.weight = weights[order]
        self.n_blocks = len(sizes) // BLOCK_SIZE + 1
        term_ids = terms[order].astype(np.int64)
        block_ids = self.vector // BLOCK_SIZE
        self.start = np.flatnonzero(
            np.diff(term_ids * self.n_blocks + block_ids, prepend=-1)
        )
        self.length = np.diff(self.start, append=len(order))
        self.block = block_ids[self.start]
        self.block_max = np.maximum.reduceat(self.weight, self.start)
        self.first_piece = np.searchsorted(term_ids[self.start], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors with positive cosine similarity.

        Ties go to the lower id. Blocks are scored in descending order of upper bound and pruned
        once their bound is below the k-th best score.
        """
        counts = self.first_piece[terms + 1] - self.first_piece[terms]
        segments = ranges(self.first_piece[terms], counts)
        query_weights = weights.repeat(counts)
        bounds = np.bincount(
            self.block[segments],
            query_weights * self.block_max[segments],
            self.n_blocks,
        )
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        best_ids = np.empty(0, np.int64)
        cosines = np.empty(0)
        step = 4
        while len(pending):
            candidate_ids, scores = self._score(pending[:step], segments, query_weights)
            best_ids = np.append(best_ids, candidate_ids)
            cosines = np.append(cosines, scores)
            top_k = np.lexsort((best_ids, -cosines))[:k]
            best_ids = best_ids[top_k]
            cosines = cosines[top_k]
            pending = pending[step:]
            step = step * 4
            if len(best_ids) == k:
                pending = pending[bounds[pending] >= cosines[-1] - 10.0**-DECIMALS]
        return best_ids, cosines

    def _score(
        self, blocks: np.ndarray, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_slots = np.full(self.n_blocks, -1)
        block_slots[blocks] = np.arange(len(blocks))
        selected = block_slots[self.block[segments]] >= 0
        lengths = self.length[segments[selected]]
        postings = ranges(self.start[segments[selected]], lengths)
        block_ids, offsets = np.divmod(self.vector[postings], BLOCK_SIZE)
        products = self.weight[postings] * query_weights[selected].repeat(lengths)
        scores = np.bincount(block_slots[block_ids] * BLOCK_SIZE + offsets, products)
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE, scores[
            hits
        ].round(DECIMALS)
