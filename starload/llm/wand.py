"""Block-max WAND (Ding and Suel 2011), vectorized so that each step advances a whole batch of queries."""

from __future__ import annotations

import numpy as np
import pandas as pd


class InvertedIndex:
    """Posting lists by term, with the maximum impact of each list and of each block within it.

    Document ids are zero-based. Impacts are integers, so upper bounds and scores compare exactly.
    """

    def __init__(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ) -> None:
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        # Pack the term id and document id into one key, so a single binary search can advance any set of cursors.
        self._stride = int(doc_ids.max(initial=0)) + 2
        order = np.argsort(term_ids * self._stride + doc_ids)
        self._keys = (term_ids * self._stride + doc_ids)[order]
        self._impacts = impacts[order]
        self._starts = np.searchsorted(
            self._keys, np.arange(len(self.terms) + 1) * self._stride
        )
        self._list_max = np.maximum.reduceat(self._impacts, self._starts[:-1])
        block_starts = np.flatnonzero(
            (np.arange(len(order)) - self._starts[term_ids[order]]) % block_size == 0
        )
        self._block_max = np.append(np.maximum.reduceat(self._impacts, block_starts), 0)
        self._block_last = np.append(
            np.maximum.reduceat(self._keys, block_starts),
            len(self.terms) * self._stride,
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, document ids and scores of all matches that score at least ``threshold``.

        Queries are given as parallel arrays of query ids and terms. Duplicate terms within a query count once.
        """
        term_ids = pd.Index(self.terms).get_indexer(terms)
        radix = max(len(self.terms), 1)
        query_ids, term_ids = np.divmod(
            pd.unique(query_ids[term_ids >= 0] * radix + term_ids[term_ids >= 0]), radix
        )
        cursors = self._starts[term_ids]
        hits = [(np.empty(0, np.int64),) * 3]
        while len(cursors):
            doc_ids = self._keys[cursors] - term_ids * self._stride
            order = np.argsort(query_ids * self._stride + doc_ids, kind="stable")
            pivots = self._pivots(
                query_ids[order], term_ids[order], doc_ids[order], threshold
            )
            order = order[pivots >= 0]
            pivots = pivots[pivots >= 0]
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            doc_ids = doc_ids[order]
            targets, new_hits = self._examine(
                query_ids, term_ids, doc_ids, pivots, threshold
            )
            hits.append(new_hits)
            cursors = np.searchsorted(
                self._keys, term_ids * self._stride + np.maximum(doc_ids, targets)
            )
            is_active = cursors < self._starts[term_ids + 1]
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            cursors = cursors[is_active]
        return tuple(np.concatenate(column) for column in zip(*hits))

    def _pivots(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return each cursor's pivot: the first document that could reach the threshold for its query, or -1."""
        starts, lengths = _find_runs(query_ids)
        cumulative_bounds = np.append(0, np.cumsum(self._list_max[term_ids]))
        pivot_index = (
            np.searchsorted(cumulative_bounds, cumulative_bounds[starts] + threshold)
            - 1
        )
        return np.repeat(
            np.where(
                pivot_index < starts + lengths,
                doc_ids.take(pivot_index, mode="clip"),
                -1,
            ),
            lengths,
        )

    def _examine(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Score the pivots that pass the block-max check. Return each cursor's next target document, and the hits."""
        starts, lengths = _find_runs(query_ids)
        pivot_keys = term_ids * self._stride + pivots
        in_prefix = doc_ids <= pivots
        blocks = np.searchsorted(self._block_last, pivot_keys)
        block_end = self._block_last[blocks] - term_ids * self._stride
        covers_pivot = in_prefix & (block_end < self._stride)
        is_candidate = (
            np.add.reduceat(np.where(covers_pivot, self._block_max[blocks], 0), starts)
            >= threshold
        )

        to_score = np.flatnonzero(covers_pivot & np.repeat(is_candidate, lengths))
        postings = np.searchsorted(self._keys, pivot_keys[to_score])
        impacts = np.zeros(len(query_ids), np.int64)
        impacts[to_score] = np.where(
            self._keys[postings] == pivot_keys[to_score], self._impacts[postings], 0
        )
        scores = np.add.reduceat(impacts, starts)
        is_hit = scores >= threshold

        # If the block-max check fails, no document can match until a block ends or another list's cursor is reached.
        skips = np.minimum.reduceat(
            np.where(in_prefix, np.minimum(block_end + 1, self._stride - 1), doc_ids),
            starts,
        )
        targets = np.where(is_candidate, pivots[starts] + 1, skips)
        return np.repeat(targets, lengths), (
            query_ids[starts[is_hit]],
            pivots[starts[is_hit]],
            scores[is_hit],
        )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values. Values must be non-negative."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(starts, append=len(values))
