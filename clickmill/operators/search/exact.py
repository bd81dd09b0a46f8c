"""Exact top-k search, using the cheapest strategy for the measured input sizes."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from clickmill.operators.arrays import to_matrix
from clickmill.operators.lookup import lookup_join
from clickmill.operators.search.cells import (
    CellIndex,
    select_probe_cells,
    fit_centroids,
    select_cells_by_score_bound,
)
from clickmill.operators.search.frames import (
    prepare_candidates,
    prepare_queries,
    merge_top_hits,
    hits_schema,
    get_id_column,
    repartition_for_scoring,
    restore_input_columns,
)
from clickmill.operators.search.leaders import TopKAccumulator, make_candidate_tiles
from clickmill.operators.sizing import Sized
from clickmill.storage.workspace import checkpoint

# Number of top-scoring cells probed first to get a lower bound on a query's k-th best score.
_INITIAL_PROBE_CELLS = 2

# A task that emits a top-k list for every query should score at least this many candidates.
_MIN_SHARD_ROWS = 10_000


def top_scores(
    queries: Sized, candidates: Sized, limit: int, excluded_df: DataFrame | None = None
) -> DataFrame:
    """Return each query's top ``limit`` candidates, excluding the id pairs in ``excluded_df``."""
    prepared_queries = prepare_queries(queries)
    prepared_candidates = prepare_candidates(candidates)
    if excluded_df is not None:
        excluded_df = excluded_df.select(
            col(get_id_column(queries)).cast("bigint").alias("query"),
            col(get_id_column(candidates)).cast("bigint").alias("candidate"),
        )
    is_candidate_heavy = prepared_candidates.rows > max(
        _MIN_SHARD_ROWS, limit * prepared_queries.rows
    )
    if (
        prepared_queries.fits_broadcast
        and excluded_df is None
        and (is_candidate_heavy or not prepared_candidates.fits_broadcast)
    ):
        hits_df = _search_broadcast_queries(
            prepared_queries, prepared_candidates, limit
        )
    elif prepared_candidates.fits_broadcast:
        hits_df = _search_broadcast_candidates(
            prepared_queries, prepared_candidates, limit, excluded_df
        )
    else:
        hits_df = _search_with_cell_pruning(
            prepared_queries, prepared_candidates, limit, excluded_df
        )
    return restore_input_columns(hits_df, candidates)


def _search_broadcast_candidates(
    queries: Sized, candidates: Sized, limit: int, excluded_df: DataFrame | None
) -> DataFrame:
    """Broadcast the candidates so that each task computes the final top-k for its queries."""
    tiles = queries.frame.sparkSession.sparkContext.broadcast(
        make_candidate_tiles(candidates.frame.toArrow())
    )
    if excluded_df is not None:
        # Keep only known candidates, so no exclusion list is longer than the broadcast table.
        matched_df = lookup_join(
            excluded_df, {"candidate": candidates.select("candidate")}, "left_semi"
        )
        exclusion_lists_df = matched_df.groupBy("query").agg(
            collect_set("candidate").alias("excluded")
        )
        queries = replace(
            queries, frame=queries.frame.join(exclusion_lists_df, "query", "left")
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = TopKAccumulator(batch, limit)
            top_k.offer(tiles.value)
            yield from top_k.hits().to_batches()

    return repartition_for_scoring(queries, candidates).mapInArrow(
        score_partition, hits_schema(queries.frame)
    )


def _search_broadcast_queries(
    queries: Sized, candidates: Sized, limit: int
) -> DataFrame:
    """Broadcast the queries, compute the top-k per candidate partition and merge the results."""
    broadcast_queries = queries.frame.sparkSession.sparkContext.broadcast(
        queries.frame.toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if broadcast_queries.value.num_rows:
            top_k = TopKAccumulator(broadcast_queries.value, limit)
            for batch in batches:
                top_k.offer(make_candidate_tiles(batch))
            yield from top_k.hits().to_batches()

    partitioned_df = repartition_for_scoring(candidates, queries, _MIN_SHARD_ROWS)
    return merge_top_hits(
        partitioned_df.mapInArrow(score_partition, hits_schema(queries.frame)), limit
    )


def _search_with_cell_pruning(
    queries: Sized, candidates: Sized, limit: int, excluded_df: DataFrame | None
) -> DataFrame:
    """Search two large inputs, pruning the cells that cannot improve a query's top-k."""
    if excluded_df is not None:
        excluded_df = checkpoint(excluded_df)
    index = CellIndex.build(candidates, fit_centroids(candidates))
    centroids = index.centres
    radii = index.radii
    cell_sizes = index.sizes

    def route_to_top_cells(batch: pa.RecordBatch) -> np.ndarray:
        return select_probe_cells(
            to_matrix(batch["features"]),
            centroids,
            cell_sizes,
            _INITIAL_PROBE_CELLS,
            limit,
        )

    def route_by_score_bound(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["features"])
        return select_cells_by_score_bound(
            vectors, batch["floor"].to_numpy(), centroids, radii
        )

    initial_hits_df = merge_top_hits(
        index.search(queries.frame, route_to_top_cells, limit, excluded_df), limit
    )
    min_scores_df = initial_hits_df.where(col("rank") == limit).select(
        "query", col("score").alias("floor")
    )
    bounded_df = queries.frame.join(min_scores_df, "query", "left").fillna(
        {"floor": float("-inf")}
    )
    return merge_top_hits(
        index.search(checkpoint(bounded_df), route_by_score_bound, limit, excluded_df),
        limit,
    )
