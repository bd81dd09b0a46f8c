"""Approximate top-k search: each query probes only the cells whose centroids score highest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, exists

from clickmill.operators.arrays import to_matrix
from clickmill.operators.search.cells import (
    CellIndex,
    select_probe_cells,
    fit_centroids,
    assign_to_centroids,
    sample_vectors,
)
from clickmill.operators.search.exact import top_scores
from clickmill.operators.search.frames import (
    prepare_candidates,
    prepare_queries,
    merge_top_hits,
    hits_schema,
    repartition_for_scoring,
    restore_input_columns,
)
from clickmill.operators.search.leaders import TopKAccumulator, make_tiles
from clickmill.operators.sizing import Sized, materialize

_CALIBRATION_QUERIES = 1024


def approximate_top_scores(
    queries: Sized, candidates: Sized, limit: int, recall: float = 0.96
) -> DataFrame:
    """Return full-length top-k lists with exact scores, at approximately the target ``recall``.

    The number of cells to probe is calibrated against exact results for a sample of the queries,
    so poorly clustered vectors need more probes rather than losing recall.
    """
    if candidates.rows <= limit:
        return top_scores(queries, candidates, limit)
    prepared_queries = prepare_queries(queries)
    prepared_candidates = prepare_candidates(candidates)
    centres = fit_centroids(prepared_candidates)
    num_probes = _estimate_num_probes(
        prepared_queries, prepared_candidates, centres, limit, recall
    )
    search = (
        _search_broadcast_cells
        if prepared_candidates.fits_broadcast
        else _search_shuffled_cells
    )
    return restore_input_columns(
        search(prepared_queries, prepared_candidates, centres, num_probes, limit),
        candidates,
    )


def _estimate_num_probes(
    queries: Sized, candidates: Sized, centres: np.ndarray, limit: int, recall: float
) -> int:
    # All candidates tie for an all-zero query, so exclude those queries from calibration.
    nonzero_df = queries.frame.where(exists("features", lambda value: value != 0))
    sample = materialize(sample_vectors(nonzero_df, "query", _CALIBRATION_QUERIES))
    if sample.rows == 0:
        return 1
    hits_df = top_scores(
        sample.select("query", "features", asked="features"), candidates, limit
    )
    # Safe to broadcast and collect: the sample is bounded and has at most ``limit`` hits per query.
    pairs = candidates.frame.join(broadcast(hits_df), "candidate").toArrow()
    cell_scores = to_matrix(pairs["asked"]) @ centres.T
    cell_ids = assign_to_centroids(to_matrix(pairs["features"]), centres)
    required_probes = np.sum(
        cell_scores >= cell_scores[np.arange(len(cell_ids)), cell_ids][:, None], axis=1
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _search_broadcast_cells(
    queries: Sized, candidates: Sized, centres: np.ndarray, visits: int, limit: int
) -> DataFrame:
    table = candidates.frame.toArrow()
    ids = table["candidate"].to_numpy()
    vectors = to_matrix(table["features"])
    cell_ids = assign_to_centroids(vectors, centres)
    cell_sizes = np.bincount(cell_ids, minlength=len(centres))
    tiles_by_cell = queries.frame.sparkSession.sparkContext.broadcast(
        [
            make_tiles(ids[cell_ids == cell], vectors[cell_ids == cell])
            for cell in range(len(centres))
        ]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = TopKAccumulator(batch, limit)
            probe_mask = select_probe_cells(
                top_k.vectors, centres, cell_sizes, visits, limit
            )
            for cell, tiles in enumerate(tiles_by_cell.value):
                top_k.offer(tiles, np.flatnonzero(probe_mask[:, cell]))
            yield from top_k.hits().to_batches()

    return repartition_for_scoring(queries, candidates).mapInArrow(
        score_partition, hits_schema(queries.frame)
    )


def _search_shuffled_cells(
    queries: Sized, candidates: Sized, centres: np.ndarray, visits: int, limit: int
) -> DataFrame:
    index = CellIndex.build(candidates, centres)
    cell_sizes = index.sizes

    def route_to_top_cells(batch: pa.RecordBatch) -> np.ndarray:
        return select_probe_cells(
            to_matrix(batch["features"]), centres, cell_sizes, visits, limit
        )

    return merge_top_hits(index.search(queries.frame, route_to_top_cells, limit), limit)
