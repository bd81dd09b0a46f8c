"""Exact top-k inner product search by block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Vectors are split into blocks of consecutive ids. Each block stores a forward index of its vectors
and the maximum and minimum weight of each term, which give an upper bound on a query's score in
that block. Each query visits blocks in descending order of upper bound and stops at the first
bound below its current k-th best score.

Blocks are hash-partitioned into shards and queries into groups, both of bounded size, and each
task searches one shard for one group. The index is replicated to every group, so groups are about
as large as shards. Nothing is broadcast, and duplicate vectors do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
)

from clickmill.llm.hashing import run_starts
from clickmill.llm.texts import to_list_array
from clickmill.operators.arrays import (
    ListColumn,
    flatten,
    lengths,
    positions_in_runs,
    matrix_to_lists,
)
from clickmill.operators.ranking import top_n_per_group
from clickmill.operators.sizing import Sized, materialize
from clickmill.session import get_max_task_rows

_QUERIES_PER_GROUP = 32_768
_QUERY_BATCH_SIZE = 1024
_BLOCKS_PER_SHARD = 1024
_MAX_STEP_SIZE = 32
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``weights``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = forall(
        "embedding", lambda x: (F.abs(x) < float("inf")).eqNullSafe(True)
    )
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("bigint"), weights.alias("weights"))


def build_block_index(vectors: DataFrame, block_size: int = 64) -> Sized:
    """Index quantised vectors as one row per block: ``ids``, ``forward``, ``highs``, ``lows``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(
                batch["weights"], lengths(batch["weights"]).max()
            )
            starts = np.arange(0, len(batch), block_size)
            sizes = np.diff(starts, append=len(batch))
            yield pa.record_batch(
                {
                    "ids": to_list_array(batch["vec_id"], sizes),
                    "forward": to_list_array(batch["weights"], sizes),
                    "highs": matrix_to_lists(np.maximum.reduceat(matrix, starts)),
                    "lows": matrix_to_lists(np.minimum.reduceat(matrix, starts)),
                }
            )

    partitioned_df = vectors.select("vec_id", "weights").repartitionByRange("vec_id")
    schema = "ids array<bigint>, forward array<array<bigint>>, highs array<bigint>, lows array<bigint>"
    return materialize(
        partitioned_df.sortWithinPartitions("vec_id").mapInArrow(build_blocks, schema)
    )


def search_blocks(index: Sized, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries also come from ``quantise`` and never match rows with their own id. Ties are broken by
    ascending id. Shorter vectors are zero-padded, so an empty vector scores 0. Queries are
    deduplicated by id, keeping the greatest vector; duplicate candidates are ranked separately.
    The result is empty if there are no queries or no candidates. Weights that could overflow a
    64-bit score raise an error rather than produce an incorrect ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    unique_queries = materialize(
        queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.max("weights").alias("weights")
        )
    )
    num_groups = _parts(unique_queries, _QUERIES_PER_GROUP)
    num_shards = max(
        _parts(index, _BLOCKS_PER_SHARD),
        math.ceil(spark.sparkContext.defaultParallelism / num_groups),
    )

    def bucket_and_replicate(
        df: DataFrame, key: str, bucket: tuple[str, int], replica: tuple[str, int]
    ) -> DataFrame:
        bucketed_df = df.withColumn(bucket[0], pmod(F.hash(key), lit(bucket[1])))
        return bucketed_df.withColumn(
            replica[0], explode(sequence(lit(0), lit(replica[1] - 1)))
        )

    def search(group: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(group, shard, k)[0]

    left = bucket_and_replicate(
        unique_queries.frame, "query_id", ("group", num_groups), ("shard", num_shards)
    )
    right = bucket_and_replicate(
        index.frame, "ids", ("shard", num_shards), ("group", num_groups)
    )
    num_tasks = min(num_groups * num_shards, 64 * spark.sparkContext.defaultParallelism)
    left, right = (
        df.repartition(2 * num_tasks, "group", "shard").groupBy("group", "shard")
        for df in (left, right)
    )
    matches_df = left.cogroup(right).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k_df = top_n_per_group(matches_df, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _parts(table: Sized, max_rows: int) -> int:
    """Return the number of partitions needed to stay within per-task row and byte limits."""
    max_bytes = 8 * get_max_task_rows(table.frame.sparkSession)
    return max(1, math.ceil(table.rows / max_rows), math.ceil(table.bytes / max_bytes))


def _to_padded_matrix(vectors: ListColumn, num_terms: int) -> np.ndarray:
    """Convert integer lists to the rows of a zero-padded matrix."""
    matrix = np.zeros((len(vectors), num_terms), np.int64)
    matrix[np.arange(num_terms) < lengths(vectors)[:, None]] = flatten(vectors)
    return matrix


class _Shard(NamedTuple):
    """A shard's blocks as matrices. Block n spans rows ``borders[n]`` to ``borders[n + 1]``."""

    ids: np.ndarray
    borders: np.ndarray
    forward: np.ndarray
    highs: np.ndarray
    lows: np.ndarray


@dataclass
class _TopKResults:
    """The running top-k results for each query, ordered by descending score."""

    scores: np.ndarray
    ids: np.ndarray

    def would_admit(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates (one row per query) that outrank the k-th result."""
        kth_scores = self.scores[query_idx, -1:]
        kth_ids = self.ids[query_idx, -1:]
        return (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)

    def admit(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates, given as flat parallel arrays, into each query's top-k results."""
        num_queries, k = self.scores.shape
        query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
        scores = np.append(self.scores, scores)
        ids = np.append(self.ids, ids)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[positions_in_runs(np.bincount(query_idx)) < k]
        self.scores, self.ids = scores[top_idx].reshape(num_queries, k), ids[
            top_idx
        ].reshape(num_queries, k)


def search_shard(queries: pa.Table, blocks: pa.Table, k: int) -> tuple[pa.Table, int]:
    """Return each query's top-k matches in a shard and the number of query-block pairs scored."""
    num_terms = max(
        lengths(blocks["highs"]).max(initial=0),
        lengths(queries["weights"]).max(initial=0),
    )
    vectors = blocks["forward"].combine_chunks().flatten()
    matrices = [
        _to_padded_matrix(column, num_terms)
        for column in (queries["weights"], vectors, blocks["highs"], blocks["lows"])
    ]
    exact_dtype = _select_exact_dtype(*matrices[:2])
    weights, *matrices = (matrix.astype(exact_dtype) for matrix in matrices)
    offsets = np.append(0, np.cumsum(lengths(blocks["ids"])))
    shard = _Shard(flatten(blocks["ids"]), offsets, *matrices)

    query_ids = queries["query_id"].to_numpy()
    starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    batches = zip(np.split(query_ids, starts[1:]), np.split(weights, starts[1:]))
    results, visits = zip(*(_search_query_batch(*batch, shard, k) for batch in batches))
    return pa.concat_tables(results), sum(visits)


def _search_query_batch(
    query_ids: np.ndarray, weights: np.ndarray, shard: _Shard, k: int
) -> tuple[pa.Table, int]:
    """Search a shard for a query batch small enough that all its block bounds fit in memory."""
    ids, offsets, forward, highs, lows = shard
    bounds = (weights.clip(min=0) @ highs.T + weights.clip(max=0) @ lows.T).astype(
        np.int64
    )
    order = np.argsort(-bounds, axis=1)
    bounds = np.take_along_axis(bounds, order, axis=1)
    first_ids = ids[offsets[:-1]][order]
    top_k = _TopKResults(
        np.full((len(weights), k), _NO_SCORE), np.full((len(weights), k), _NO_ID)
    )

    # Advance all queries a few blocks at a time so that block scoring is vectorized across queries.
    cursor = 0
    visits = 0
    all_queries = np.arange(len(weights))
    while cursor < len(highs) and (bounds[:, cursor] >= top_k.scores[:, -1]).any():
        step = slice(cursor, cursor + min(cursor + 1, _MAX_STEP_SIZE))
        candidate_mask = top_k.would_admit(
            all_queries, bounds[:, step], first_ids[:, step]
        )
        query_idx, step_idx = candidate_mask.nonzero()
        candidates = []
        for block, block_queries in _group_by_key(
            order[:, step][query_idx, step_idx], query_idx
        ):
            rows = slice(offsets[block], offsets[block + 1])
            scores = (weights[block_queries] @ forward[rows].T).astype(np.int64)
            beats_kth = top_k.would_admit(block_queries, scores, ids[rows])
            query_pos, row_pos = (
                beats_kth & (ids[rows] != query_ids[block_queries, None])
            ).nonzero()
            candidates.append(
                (
                    block_queries[query_pos],
                    scores[query_pos, row_pos],
                    ids[rows][row_pos],
                )
            )
        if candidates:
            top_k.admit(*map(np.concatenate, zip(*candidates)))
        cursor = step.stop
        visits = visits + len(query_idx)

    has_result = top_k.scores != _NO_SCORE
    results = {
        "query_id": query_ids[has_result.nonzero()[0]],
        "vec_id": top_k.ids[has_result],
        "score": top_k.scores[has_result],
    }
    return pa.table(results), visits


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys)
    starts = np.flatnonzero(run_starts(keys[order]))
    return zip(keys[order][starts], np.split(values[order], starts[1:]))


def _select_exact_dtype(weights: np.ndarray, forward: np.ndarray) -> type:
    """Return float64, which multiplies much faster, if every possible sum is exact; else int64."""
    max_abs_weights = np.abs(forward, dtype=float).max(axis=0, initial=0)
    score_bound = (np.abs(weights, dtype=float) @ max_abs_weights).max(initial=0)
    if score_bound >= 2.0**62:
        raise OverflowError(
            "these weights can give scores beyond 64 bits; use a smaller scale"
        )
    return np.float64 if score_bound < 2.0**52 else np.int64
