"""Per-task top-k search: score a batch of queries against candidates by inner product."""

import numpy as np
import pyarrow as pa

from clickmill.operators.arrays import flatten, lengths, positions_in_runs, to_matrix

_TILE_CANDIDATES = 1024
_TILE_QUERIES = 256

# Duplicate vectors are split into tiers at these counts; the first is slightly above a typical k.
_DUPLICATE_TIER_BOUNDS = (16, 64, 256)

# Relative tolerance for rounding error, since matrix multiplication may sum in any order.
SCORE_TOLERANCE = 1e-12

# (ascending candidate ids, vectors, max norm, min duplicate rank), where a duplicate rank counts
# the identical vectors with smaller ids. A plain tuple can be unpickled on any executor.
Tile = tuple[np.ndarray, np.ndarray, float, int]


def make_tiles(ids: np.ndarray, vectors: np.ndarray) -> list[Tile]:
    """Split candidates into tiles, sorted by descending maximum norm.

    All items clicked only by the same single account share a vector. Duplicates beyond the first
    tier go into separate tiles, which most queries can skip.
    """
    norms = np.linalg.norm(vectors, axis=1)
    fingerprints = np.sum(vectors * np.sin(np.arange(vectors.shape[1]) + 1), axis=1)
    order = np.lexsort((ids, fingerprints, -norms))
    ids = ids[order]
    vectors = vectors[order]
    norms = norms[order]
    run_starts = np.flatnonzero((vectors[1:] != vectors[:-1]).any(axis=1)) + 1
    duplicate_ranks = positions_in_runs(np.diff(run_starts, prepend=0, append=len(ids)))
    tiers = np.digitize(duplicate_ranks, _DUPLICATE_TIER_BOUNDS)
    tiles = []
    for tier in np.unique(tiers):
        tier_idx = np.flatnonzero(tiers == tier)
        for idx in np.split(
            tier_idx, range(_TILE_CANDIDATES, len(tier_idx), _TILE_CANDIDATES)
        ):
            idx = idx[np.argsort(ids[idx])]
            tiles.append(
                (ids[idx], vectors[idx], norms[idx].max(), duplicate_ranks[idx].min())
            )
    return sorted(tiles, key=lambda tile: -tile[2])


def make_candidate_tiles(candidates: pa.Table | pa.RecordBatch) -> list[Tile]:
    """Build tiles from the ``candidate`` and ``features`` columns."""
    if candidates.num_rows == 0:
        return []
    return make_tiles(
        candidates["candidate"].to_numpy(), to_matrix(candidates["features"])
    )


class TopKAccumulator:
    """Running top-k candidates for queries with ``query``, ``asker`` and ``features`` columns.

    The optional ``excluded`` column lists candidates to skip for each query, and the optional
    ``floor`` column gives a score threshold below which candidates can be pruned.
    """

    def __init__(self, queries: pa.Table | pa.RecordBatch, limit: int):
        num_queries = queries.num_rows
        self.vectors = to_matrix(queries["features"])
        self._queries = queries.select(["query", "asker"])
        self._norms = np.linalg.norm(self.vectors, axis=1)
        self._limit = limit
        self._ids = np.zeros((num_queries, limit), np.int64)
        self._scores = np.full((num_queries, limit), -np.inf)
        columns = queries.schema.names
        self._excluded = queries["excluded"] if "excluded" in columns else None
        self._useful_copies = np.full(num_queries, limit)
        if self._excluded is not None:
            self._useful_copies += lengths(self._excluded)
        self._floors = np.full(
            num_queries, queries["floor"] if "floor" in columns else -np.inf
        )

    def offer(self, tiles: list[Tile], rows: np.ndarray | None = None) -> None:
        """Update the top-k from the tiles for the queries indexed by ``rows`` (default: all).

        A query stops early once no remaining vector's norm is large enough to reach its threshold.
        """
        rows = np.arange(len(self._queries)) if rows is None else rows
        for tile in tiles:
            _, _, max_norm, min_duplicate_rank = tile
            rows = rows[
                self._norms[rows] * max_norm * (1 + SCORE_TOLERANCE) >= self._bar(rows)
            ]
            if len(rows) == 0:
                break
            active_rows = rows[self._useful_copies[rows] > min_duplicate_rank]
            for start in range(0, len(active_rows), _TILE_QUERIES):
                self._offer_tile(tile, active_rows[start : start + _TILE_QUERIES])

    def hits(self) -> pa.Table:
        """Return one row per query and top-k candidate, omitting unfilled ranks."""
        rows, ranks = np.nonzero(self._scores > -np.inf)
        return pa.table(
            {
                "query": self._queries["query"].take(rows),
                "asker": self._queries["asker"].take(rows),
                "rank": (ranks + 1).astype(np.int32),
                "candidate": self._ids[rows, ranks],
                "score": self._scores[rows, ranks],
            }
        )

    def _bar(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self._scores[rows, -1], self._floors[rows])

    def _offer_tile(self, tile: Tile, rows: np.ndarray) -> None:
        ids, vectors, _, _ = tile
        row_idx, col_idx = np.divmod(
            np.flatnonzero(self._contenders(tile, rows)), len(ids)
        )
        # Sum left to right so that identical vectors tie exactly wherever they are scored.
        products = self.vectors[rows[row_idx]] * vectors[col_idx]
        scores = np.cumsum(products, axis=1)[:, -1] + 0.0

        groups = np.concatenate([np.repeat(np.arange(len(rows)), self._limit), row_idx])
        all_ids = np.concatenate([self._ids[rows].ravel(), ids[col_idx]])
        all_scores = np.concatenate([self._scores[rows].ravel(), scores])
        order = np.lexsort((all_ids, -all_scores, groups))
        top_k = order[positions_in_runs(np.bincount(groups)) < self._limit].reshape(
            len(rows), -1
        )
        self._ids[rows], self._scores[rows] = all_ids[top_k], all_scores[top_k]

    def _contenders(self, tile: Tile, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the query-candidate pairs that could enter the top-k."""
        ids, vectors, max_norm, _ = tile
        scores = self.vectors[rows] @ vectors.T
        if self._excluded is not None:
            scores[self._excluded_pairs(ids, rows)] = -np.inf
        cutoff = self._bar(rows)
        if len(ids) > self._limit and np.isneginf(cutoff).any():
            cutoff = np.maximum(
                cutoff, np.partition(scores, -self._limit, axis=1)[:, -self._limit]
            )
        cutoff = np.nan_to_num(cutoff - self._norms[rows] * max_norm * SCORE_TOLERANCE)
        mask = scores >= cutoff[:, None]
        # All candidates tie for an all-zero query, so only the smallest ids can enter the top-k.
        is_zero_query = self._norms[rows] == 0
        mask[is_zero_query] &= np.cumsum(mask[is_zero_query], axis=1) <= self._limit
        return mask

    def _excluded_pairs(
        self, ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._excluded.take(rows)
        excluded = flatten(id_lists)
        row_idx = np.repeat(np.arange(len(rows)), lengths(id_lists))
        col_idx = np.minimum(np.searchsorted(ids, excluded), len(ids) - 1)
        in_tile = ids[col_idx] == excluded
        return row_idx[in_tile], col_idx[in_tile]
