"""An inverted file (IVF) index of k-means cells, for candidate sets too large to broadcast."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickmill.operators.arrays import to_matrix
from clickmill.operators.lookup import lookup_join
from clickmill.operators.search.frames import hits_schema
from clickmill.operators.search.leaders import (
    SCORE_TOLERANCE,
    TopKAccumulator,
    make_tiles,
)
from clickmill.operators.sizing import Sized, materialize
from clickmill.session import get_max_task_rows

_MAX_CELLS = 2048
_SAMPLE_PER_CELL = 8
_KMEANS_ITERATIONS = 4

# A vector is about as large as this many of the narrow rows that ``get_max_task_rows`` assumes.
_ROWS_PER_VECTOR = 40

_ROUTING_BATCH_SIZE = 4096

# Maps a batch of queries to a (queries x cells) boolean mask of the cells to probe.
CellRouter = Callable[[pa.RecordBatch], np.ndarray]


def sample_vectors(vectors_df: DataFrame, id_col: str, size: int) -> DataFrame:
    """Return a deterministic uniform sample of up to ``size`` rows, used only to tune the index."""
    return vectors_df.orderBy(xxhash64(id_col)).limit(size)


def assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    return np.argmax(vectors @ centroids.T - np.sum(centroids**2, axis=1) / 2, axis=1)


def fit_centroids(candidates: Sized) -> np.ndarray:
    """Fit about sqrt(n) centroids by running k-means on a bounded sample."""
    num_cells = min(_MAX_CELLS, math.isqrt(candidates.rows))
    sample_df = sample_vectors(
        candidates.frame, "candidate", _MAX_CELLS * _SAMPLE_PER_CELL
    )
    vectors = to_matrix(sample_df.toArrow()["features"])
    centroids = vectors[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids = assign_to_centroids(vectors, centroids)
        centroids = np.stack(
            [vectors[cell_ids == cell].mean(axis=0) for cell in np.unique(cell_ids)]
        )
    return centroids


def select_probe_cells(
    vectors: np.ndarray,
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    num_probes: int,
    limit: int,
) -> np.ndarray:
    """Return a mask of each query's top ``num_probes`` cells, extended to cover ``limit`` candidates."""
    order = np.argsort(-(vectors @ centroids.T), axis=1, kind="stable")
    candidates_before = np.cumsum(cell_sizes[order], axis=1) - cell_sizes[order]
    selected = (np.arange(len(centroids)) < num_probes) | (candidates_before < limit)
    mask = np.zeros(order.shape, bool)
    np.put_along_axis(mask, order, selected, axis=1)
    return mask


def select_cells_by_score_bound(
    vectors: np.ndarray,
    min_scores: np.ndarray,
    centroids: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return a mask of the cells whose score upper bound is at least each query's minimum score."""
    padded_radii = radii + SCORE_TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))
    upper_bounds = vectors @ centroids.T + np.outer(
        np.linalg.norm(vectors, axis=1), padded_radii
    )
    return upper_bounds >= min_scores[:, None]


@dataclass(frozen=True)
class CellIndex:
    """Candidates with their assigned ``cell``, and each cell's centroid, radius and size."""

    members: Sized
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, candidates: Sized, centroids: np.ndarray) -> "CellIndex":
        """Build the index by assigning each candidate to its nearest centroid."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_matrix(batch["features"])
                cell_ids = assign_to_centroids(vectors, centroids)
                distances = np.linalg.norm(vectors - centroids[cell_ids], axis=1)
                with_cell = batch.append_column("cell", pa.array(cell_ids))
                yield with_cell.append_column("distance", pa.array(distances))

        schema = f"{candidates.frame.schema.toDDL()}, cell bigint, distance double"
        members = materialize(candidates.frame.mapInArrow(assign_cells, schema))
        radii = np.zeros(len(centroids))
        cell_sizes = np.zeros(len(centroids), np.int64)
        cell_stats_df = members.frame.groupBy("cell").agg(
            F.max("distance"), F.count("*")
        )
        for cell, radius, size in cell_stats_df.collect():
            radii[cell], cell_sizes[cell] = radius, size
        return cls(members, centroids, radii, cell_sizes)

    def search(
        self,
        queries_df: DataFrame,
        router: CellRouter,
        limit: int,
        excluded_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return up to ``limit`` hits per query from each task holding cells selected by ``router``.

        Cells are bin-packed into task-sized groups (``district``), and a query is routed once per
        group, however many of its cells it probes. To handle skew, a group's candidates are split
        by ``shard`` and its queries by ``lane``, so that each shard-lane pair fits in one task.
        The queries are read twice and should be materialized; the routed copies never are.
        """
        max_vectors = max(
            1, get_max_task_rows(queries_df.sparkSession) // _ROWS_PER_VECTOR
        )
        group_ids = self._districts(max_vectors)
        group_sizes = np.bincount(group_ids, self.sizes).astype(np.int64)
        routed_df = self._visits(queries_df, router, group_ids)
        query_counts = np.zeros_like(group_sizes)
        for group_id, count in routed_df.groupBy("district").count().collect():
            query_counts[group_id] = count
        num_candidate_shards, num_query_shards = (
            _lookup_by_index("district", np.maximum(1, -(-counts // max_vectors)))
            for counts in (group_sizes, query_counts)
        )
        assigned_df = self.members.frame.withColumn(
            "district", _lookup_by_index("cell", group_ids)
        )
        assigned_df = assigned_df.withColumn(
            "shard", pmod(F.hash("candidate"), num_candidate_shards)
        )
        members = replace(self.members, frame=assigned_df)

        candidate_shards_df = members.frame.drop("distance").withColumn(
            "lane", _explode_range(num_query_shards)
        )
        query_shards_df = routed_df.withColumns(
            {
                "shard": _explode_range(num_candidate_shards),
                "lane": pmod(F.hash("query"), num_query_shards),
            }
        )
        if excluded_df is not None:
            assignments = members.select("candidate", "district", "shard")
            grouped_exclusions = lookup_join(
                excluded_df, {"candidate": assignments}
            ).groupBy("query", "district", "shard")
            exclusion_lists_df = grouped_exclusions.agg(
                collect_set("candidate").alias("excluded")
            )
            query_shards_df = query_shards_df.join(
                exclusion_lists_df, ["query", "district", "shard"], "left"
            )

        def score_group(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            return _score_cell_group(query_rows, candidate_rows, router, limit)

        keys = ("district", "shard", "lane")
        cogrouped = query_shards_df.groupBy(*keys).cogroup(
            candidate_shards_df.groupBy(*keys)
        )
        return cogrouped.applyInArrow(score_group, hits_schema(queries_df))

    def _districts(self, max_vectors: int) -> np.ndarray:
        """Bin-pack cells into groups and return each cell's group id.

        Cells with a similar centroid norm plus radius are probed about equally often, so they are
        grouped together.
        """
        group_ids = np.zeros(len(self.sizes), np.int64)
        group_id = -1
        remaining = -1
        for cell in np.argsort(np.linalg.norm(self.centres, axis=1) + self.radii):
            if self.sizes[cell] > remaining:
                group_id, remaining = group_id + 1, max_vectors
            group_ids[cell], remaining = group_id, remaining - self.sizes[cell]
        return group_ids

    def _visits(
        self, queries_df: DataFrame, router: CellRouter, group_ids: np.ndarray
    ) -> DataFrame:
        is_nonempty = self.sizes > 0
        cell_order = np.argsort(group_ids)
        group_starts = np.unique(group_ids[cell_order], return_index=True)[1]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell_mask = (router(batch) & is_nonempty)[:, cell_order]
                group_mask = np.logical_or.reduceat(cell_mask, group_starts, axis=1)
                offsets = np.append(0, np.cumsum(group_mask.sum(axis=1))).astype(
                    np.int32
                )
                group_lists = pa.ListArray.from_arrays(
                    offsets, group_mask.nonzero()[1].astype(np.int32)
                )
                yield batch.append_column("district", group_lists)

        routed_df = queries_df.mapInArrow(
            route_queries, f"{queries_df.schema.toDDL()}, district array<int>"
        )
        return routed_df.withColumn("district", explode("district"))


def _score_cell_group(
    queries: pa.Table, candidates: pa.Table, router: CellRouter, limit: int
) -> pa.Table:
    """Return each query's top candidates, probing only the cells selected by ``router``."""
    if queries.num_rows == 0 or candidates.num_rows == 0:
        return pa.table({})
    cell_ids = candidates["cell"].to_numpy()
    ids = candidates["candidate"].to_numpy()
    vectors = to_matrix(candidates["features"])
    tiles = {
        cell: make_tiles(ids[cell_ids == cell], vectors[cell_ids == cell])
        for cell in set(cell_ids)
    }
    cells_by_norm_desc = sorted(tiles, key=lambda cell: -tiles[cell][0][2])
    hits = []
    for batch in queries.to_batches(_ROUTING_BATCH_SIZE):
        top_k = TopKAccumulator(batch, limit)
        probe_mask = router(batch)
        for cell in cells_by_norm_desc:
            top_k.offer(tiles[cell], np.flatnonzero(probe_mask[:, cell]))
        hits.append(top_k.hits())
    return pa.concat_tables(hits)


def _lookup_by_index(index_col: str, values: np.ndarray) -> Column:
    """Build an expression for the element of ``values`` at the index in ``index_col``."""
    return expr(f"array({', '.join(map(str, values))})[int({index_col})]")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
