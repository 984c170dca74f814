"""Exact nearest neighbour search between a query block and a candidate block, pruned by segment statistics.

When two vectors are split into the same segments, their squared distance over a segment of n components is at least
n ((mean - mean')^2 + (std - std')^2) (Hwang, Han and Ahn, 2012), and finer segments give tighter bounds.
The statistics preserve vector norms, so a lower bound on the distance also gives an upper bound on the inner product.
"""

import numpy as np

# Segment lengths from coarse to fine.
SEGMENT_LENGTHS = (16, 4, 2)
QUERIES_AT_ONCE = 128
CANDIDATES_AT_ONCE = 2048
COMPONENTS_AT_ONCE = 1 << 18
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so the distance between two results is the lower bound."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


class Block:
    """A block of vectors sorted by id, with segment statistics at every resolution."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.statistics = [
            segment_statistics(self.vectors, length) for length in SEGMENT_LENGTHS
        ]
        self.squared_norms = np.square(self.statistics[0]).sum(axis=1)


def best_matches(
    queries: Block, candidates: Block, k: int, by_distance: bool
) -> tuple[np.ndarray, ...]:
    """Return query ids, candidate ids and scores for each query's top k matches, breaking ties by smaller id.

    The score is the negative squared distance if ``by_distance`` is set, otherwise the inner product. A query never
    matches its own id.
    """
    batches = np.array_split(
        np.arange(len(queries.ids)), -(-len(queries.ids) // QUERIES_AT_ONCE)
    )
    batch_results = [
        _scan_candidates(queries, rows, candidates, k, by_distance) for rows in batches
    ]
    rows, columns, scores = map(np.concatenate, zip(*batch_results))
    return queries.ids[rows], candidates.ids[columns], scores


def _scan_candidates(
    queries: Block, rows: np.ndarray, candidates: Block, k: int, by_distance: bool
) -> tuple[np.ndarray, ...]:
    """Scan candidates in batches of increasing size, pruning against each query's k-th best score so far."""
    top_k = np.zeros(0, int), np.zeros(0, int), np.zeros(0, queries.vectors.dtype)
    thresholds = np.full(len(rows), -np.inf)
    start = 0
    while start < len(candidates.ids):
        end = min(
            len(candidates.ids), start + min(CANDIDATES_AT_ONCE, max(2 * k, start))
        )
        row, column = prune_pairs(
            queries, rows, candidates, np.arange(start, end), thresholds, by_distance
        )
        score = _exact_scores(
            queries.vectors, row, candidates.vectors, column, by_distance
        )
        meets_threshold = score >= thresholds[row - rows[0]]
        row, column, score = (
            np.append(old, new[meets_threshold])
            for old, new in zip(top_k, (row, column, score))
        )

        order = np.lexsort((column, -score, row))
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        top_k, thresholds[row[kth_idx] - rows[0]] = (
            row[top_idx],
            column[top_idx],
            score[top_idx],
        ), score[kth_idx]
        start = end
    return top_k


def prune_pairs(
    queries: Block,
    rows: np.ndarray,
    candidates: Block,
    columns: np.ndarray,
    thresholds: np.ndarray,
    by_distance: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose score upper bounds all meet the query's threshold.

    ``rows`` indexes the queries and ``columns`` the candidates. Those with no remaining pairs skip finer resolutions.
    """
    mask = queries.ids[rows, None] != candidates.ids[columns]
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        norms = queries.squared_norms[rows, None] + candidates.squared_norms[columns]
        products = query_stats[rows] @ candidate_stats[columns].T
        upper_bound = 2 * products - norms if by_distance else products
        mask &= upper_bound + ROUNDING_TOLERANCE * norms >= thresholds[:, None]
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        rows = rows[row_mask]
        thresholds = thresholds[row_mask]
        columns = columns[column_mask]
        mask = mask[row_mask][:, column_mask]
    row, column = np.nonzero(mask)
    return rows[row], columns[column]


def _exact_scores(
    queries: np.ndarray,
    row: np.ndarray,
    candidates: np.ndarray,
    column: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    scores = np.zeros(len(row), queries.dtype)
    batch_size = COMPONENTS_AT_ONCE // (queries.shape[1] + 1) + 1
    for start in range(0, len(row), batch_size):
        left = queries[row[start : start + batch_size]]
        right = candidates[column[start : start + batch_size]]
        if by_distance:
            left, right = left - right, right - left
        scores[start : start + batch_size] = np.einsum("ij,ij->i", left, right)
    return scores
