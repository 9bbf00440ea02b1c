"""The threshold algorithm (Fagin, Lotem and Naor, 2001) for inner products of integer vectors.

Each dimension has a list of the vectors sorted by that component. A query scans each list in
descending order, or ascending if its own component is negative, and scores every vector it sees.
The components at the current depth give an upper bound on the score of any unseen vector, so the
query stops as soon as that bound falls below its k-th best score. Batched queries share one scan.
"""

from typing import NamedTuple

import numpy as np

# Approximate maximum number of vectors read in one step of the scan.
VECTORS_PER_STEP = 2048

# Sums below this are exact in float64, where matrix multiplication is much faster than in int64.
_MAX_EXACT_FLOAT_INT = 2**53


class Matches(NamedTuple):
    """Parallel arrays holding each match's ``query`` index, vector ``row`` and ``score``."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray


class SortedLists:
    """An index of ``vectors``, one per row, with their ``ids`` in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._ascending = np.argsort(vectors, axis=0, kind="stable")
        self._largest = np.abs(vectors.astype(float)).max(axis=0)
        self.scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Matches:
        """Return each query's top ``k`` vectors, excluding its own id; ties go to the lower id."""
        queries = queries.astype(self._exact_type(queries))
        n_vectors, width = self.vectors.shape
        top_k = Matches(*np.empty((3, 0), np.int64))
        kth_scores = np.full(len(queries), np.iinfo(np.int64).min).astype(queries.dtype)
        active = np.arange(len(queries))
        unseen = np.ones(n_vectors, bool)
        depth, step = 0, 1
        while len(active) and unseen.any():
            active_queries = queries[active]
            end = min(depth + step, n_vectors)
            highest, lowest = (
                self._ascending[::-1][depth:end],
                self._ascending[depth:end],
            )
            scanned = np.append(
                highest[:, (active_queries >= 0).any(0)],
                lowest[:, (active_queries < 0).any(0)],
            )
            rows = np.unique(scanned[unseen[scanned]])
            unseen[rows] = False
            scores = active_queries @ self.vectors[rows].T.astype(queries.dtype)
            self.scored += scores.size
            query_idx, row_idx = np.nonzero(scores >= kth_scores[active, None])
            matches = Matches(
                active[query_idx],
                rows[row_idx],
                scores[query_idx, row_idx].astype(np.int64),
            )
            is_not_self = query_ids[matches.query] != self.ids[matches.row]
            top_k, rank = _merge_top_k(
                top_k, Matches(*(field[is_not_self] for field in matches)), k
            )
            kth_scores[top_k.query[rank == k]] = top_k.score[rank == k]
            high, low = (
                self.vectors[indices[-1], np.arange(width)]
                for indices in (highest, lowest)
            )
            upper_bound = (
                np.maximum(active_queries, 0) @ high
                + np.minimum(active_queries, 0) @ low
            )
            # An unseen vector that ties the k-th score could still win the tie-break on id.
            active = active[upper_bound >= kth_scores[active]]
            depth = end
            step = min(2 * step, max(VECTORS_PER_STEP // (2 * width), 1))
        return top_k

    def _exact_type(self, queries: np.ndarray) -> type:
        max_abs_score = (np.abs(queries.astype(float)) @ self._largest).max()
        if max_abs_score >= 2**63:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits"
            )
        return np.float64 if max_abs_score < _MAX_EXACT_FLOAT_INT else np.int64


def _merge_top_k(old: Matches, new: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Merge two sets of matches and return the top ``k`` per query with their 1-based ranks."""
    query, row, score = map(np.concatenate, zip(old, new))
    order = np.lexsort((row, -score, query))
    rank = 1 + np.arange(len(order)) - np.searchsorted(query[order], query[order])
    top_idx = order[rank <= k]
    return Matches(query[top_idx], row[top_idx], score[top_idx]), rank[rank <= k]
