"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized over a batch of queries."""

from __future__ import annotations

import numpy as np

from tastemill.functions.arrays import positions_within_runs

BLOCK_SIZE = 64


class WandIndex:
    """An inverted index of ``(entry, term, weight)`` postings, with 0-based entry and term ids.

    A cursor is a posting index. Postings are ordered by entry, so sorting a query's cursors also
    sorts them by their current entry. Every posting list ends with a sentinel posting for the entry
    ``end``, and the list of the padding term ``no_term`` contains only that sentinel.
    """

    def __init__(self, entries: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.end = entries.max(initial=-1) + 1
        self.no_term = terms.max(initial=-1) + 1
        term_ids = np.arange(self.no_term + 1)
        order = np.argsort(entries, kind="stable")
        posting_terms = np.append(terms[order], term_ids)
        self.entry = np.append(entries[order], np.full(len(term_ids), self.end)).astype(
            np.int32
        )
        self.weight = np.append(weights[order], np.zeros(len(term_ids)))

        self.by_list, self.list_key = np.argsort(
            posting_terms, kind="stable"
        ), posting_terms * (self.end + 1)
        self.keys = (self.list_key + self.entry)[self.by_list]
        inverse_order = np.argsort(self.by_list)
        list_weights = self.weight[self.by_list]
        list_positions = positions_within_runs(posting_terms[self.by_list])
        list_starts = np.flatnonzero(list_positions == 0)
        is_block_start = list_positions % BLOCK_SIZE == 0
        self.head, self.following = (
            self.by_list[list_starts],
            np.roll(self.by_list, -1)[inverse_order],
        )
        self.list_max = np.maximum.reduceat(list_weights, list_starts)[
            posting_terms
        ] * (self.entry < self.end)
        block_ids = (is_block_start.cumsum() - 1)[inverse_order]
        self.block_max = np.maximum.reduceat(
            list_weights, np.flatnonzero(is_block_start)
        )[block_ids]
        self.block_last = self.entry[self.by_list[np.roll(is_block_start, -1)]][
            block_ids
        ]

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, entry, score) arrays for all pairs that score at least ``threshold``.

        The score is the total weight of the shared terms. Each row of ``queries`` holds one query's
        terms, padded with ``no_term``; duplicate terms count once. The pivot is the first entry at
        which the cumulative list upper bounds reach the threshold. It is scored only if the
        block-max upper bounds reach the threshold too.
        """
        terms = np.sort(queries, axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = self.no_term
        query_ids = np.arange(len(terms))
        cursors = self.head[terms]
        matches = [(query_ids[:0], query_ids[:0], np.empty(0))]
        while True:
            cursors = np.sort(cursors.astype(np.int32), axis=1).astype(np.intp)
            reaches_threshold = self.list_max[cursors].cumsum(axis=1) >= threshold
            active = np.flatnonzero(reaches_threshold[:, -1])
            if not len(active):
                return tuple(map(np.concatenate, zip(*matches)))
            width = np.count_nonzero(self.entry[cursors.min(axis=0)] < self.end)
            query_ids = query_ids[active]
            cursors = cursors[active, :width]
            current_entries = self.entry[cursors]
            pivot = current_entries[
                np.arange(len(current_entries)),
                reaches_threshold.argmax(axis=1)[active],
            ]

            up_to_pivot = current_entries <= pivot[:, None]
            shallow_cursors = self._seek(
                cursors.copy(), self.block_last[cursors] < pivot[:, None], pivot
            )
            is_candidate = (
                np.einsum("ij,ij->i", self.block_max[shallow_cursors], up_to_pivot)
                >= threshold
            )
            is_aligned = is_candidate & (current_entries[:, 0] == pivot)
            scores = np.einsum(
                "ij,ij->i", self.weight[cursors[is_aligned]], up_to_pivot[is_aligned]
            )
            is_match = scores >= threshold
            matches.append(
                (
                    query_ids[is_aligned][is_match],
                    pivot[is_aligned][is_match],
                    scores[is_match],
                )
            )

            target = pivot + is_aligned
            pruned = np.flatnonzero(~is_candidate)
            skip_to = np.where(
                up_to_pivot[pruned],
                self.block_last[shallow_cursors[pruned]] + 1,
                current_entries[pruned],
            )
            target[pruned] = skip_to.min(axis=1, initial=self.end)
            cursors = self._seek(cursors, current_entries < target[:, None], target)

    def _seek(
        self, cursors: np.ndarray, mask: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Advance the cursors in ``mask`` to their first posting at or after their query's target."""
        flat_cursors = cursors.ravel()
        indices = np.flatnonzero(mask)
        target_entries = target[indices // cursors.shape[1]]
        advanced = self.following[flat_cursors[indices]]
        needs_search = np.flatnonzero(self.entry[advanced] < target_entries)
        keys = self.list_key[advanced[needs_search]] + target_entries[needs_search]
        advanced[needs_search] = self.by_list[np.searchsorted(self.keys, keys)]
        flat_cursors[indices] = advanced
        return flat_cursors.reshape(cursors.shape)
