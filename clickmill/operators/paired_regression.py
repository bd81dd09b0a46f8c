"""Alternating ridge regressions for the ``key`` and ``other`` ids, in one pass per iteration.

Observations are partitioned into blocks by key. Each task solves for its block's keys, then
aggregates their vectors' contributions to the other ids' normal equations. Only these partial sums
and the other ids' vectors are shuffled; key vectors stay in their task, and no vector is collected
to the driver.

This is efficient when many keys share few other ids, such as many users and a small item catalog.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from clickmill.operators.arrays import matrix_to_lists, to_matrix
from clickmill.operators.block_regression import SOLUTION_SCHEMA, Ridge, Vectors
from clickmill.operators.sizing import Sized
from clickmill.session import get_max_task_rows
from clickmill.storage.workspace import checkpoint

# An other id's partial sums are as large as six vectors, so they must aggregate several rows.
_MIN_ROWS_PER_SUM = 4

# Solving this many rows takes about as long as starting a task.
_MIN_ROWS_PER_TASK = 50_000

# The intermediate products for this many rows fit in the CPU cache.
_SLICE_ROWS = 8192

_SUMS_SCHEMA = "bucket int, block int, key bigint, sums array<double>"


@dataclass(frozen=True)
class GroupedObservations(AbstractContextManager):
    """``Ridge`` input partitioned by ``block``, with a routing table of other id to ``blocks``."""

    rows: DataFrame
    routes: DataFrame
    blocks: int
    buckets: int

    @classmethod
    def of(
        cls, pairs: Sized, anchors_df: DataFrame | None = None
    ) -> "GroupedObservations | None":
        """Partition materialized, non-empty ``pairs`` and optional key anchor rows into blocks.

        Return None if a key has too many rows for one task, or if other ids repeat too rarely
        within blocks for partial aggregation to be worthwhile.
        """
        spark = pairs.frame.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        max_block_rows = max(1, get_max_task_rows(spark) // 4)
        if pairs.rows > max_block_rows:
            (max_key_rows,) = (
                pairs.frame.groupBy("key").count().agg(F.max("count")).first()
            )
            if max_key_rows > max_block_rows:
                return None
        num_tasks = min(num_cores, math.ceil(pairs.rows / _MIN_ROWS_PER_TASK))
        num_blocks = num_tasks * math.ceil(pairs.rows / (num_tasks * max_block_rows))
        block_id = _hash_bucket("key", num_blocks)
        links_df = pairs.frame.select(
            col("other").alias("key"), block_id.alias("block")
        )
        routes_df = checkpoint(
            links_df.groupBy("key").agg(collect_set("block").alias("blocks"))
        )
        (num_sums,) = routes_df.agg(F.sum(size("blocks"))).first()
        if num_sums * _MIN_ROWS_PER_SUM > pairs.rows:
            return None

        df = pairs.frame
        if anchors_df is not None:
            df = df.unionByName(anchors_df, allowMissingColumns=True).fillna(0)
        df = df.withColumn("block", block_id).repartitionById(num_blocks, "block")
        # An id's partial sums are about as large as 64 narrow rows.
        num_buckets = max(
            math.ceil(num_tasks / 2),
            math.ceil(num_sums * 64 / get_max_task_rows(spark)),
        )
        return cls(
            df.sortWithinPartitions("block", "key"), routes_df, num_blocks, num_buckets
        )

    def __enter__(self) -> "GroupedObservations":
        # The planner uses a cache's partitioning only after the cache is materialized.
        self.rows.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.rows.unpersist()

    def alternate(
        self,
        ridge: Ridge,
        initial_df: DataFrame,
        implicit: bool,
        anchors_df: DataFrame | None = None,
    ) -> Iterator[tuple[Vectors, Vectors]]:
        """Yield the vectors of the keys and of the other ids after each iteration, indefinitely.

        ``initial_df`` has the initial ``features`` of every other id, and ``anchors_df`` has
        ``anchor`` and ``pull`` for a subset; both store the id in ``key``. If ``implicit``, each
        side uses the opposite side's Gram matrix as its background. Key vectors are computed lazily.
        """
        spark = self.rows.sparkSession
        others_df = checkpoint(initial_df.join(self.routes, "key"))
        anchor_sums_df = (
            None
            if anchors_df is None
            else checkpoint(self._anchor_sums(ridge, anchors_df))
        )
        while True:
            background = (
                Vectors(spark, others_df).gram_matrix(ridge.size) if implicit else 0.0
            )
            keys_df, sums_df = self._solve_keys(
                replace(ridge, background=background), others_df, implicit
            )
            sums_df = (
                sums_df
                if anchor_sums_df is None
                else sums_df.unionByName(anchor_sums_df)
            )
            others_df = checkpoint(self._solve_others(ridge, sums_df))
            yield Vectors(spark, keys_df), Vectors(spark, others_df.drop("blocks"))

    def _solve_keys(
        self, ridge: Ridge, others_df: DataFrame, implicit: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the keys' solutions and each block's partial ``sums`` for the other ids."""
        num_buckets = self.buckets

        def solve(observations: pa.Table, other_factors: pa.Table) -> pa.Table:
            return _solve_block(ridge, observations, other_factors)

        def compute_partial_sums(
            observations: pa.Table, other_factors: pa.Table
        ) -> pa.Table:
            return _sum_block(ridge, observations, other_factors, num_buckets, implicit)

        routed_df = others_df.select(
            explode("blocks").alias("to"),
            col("key").alias("id"),
            _hash_bucket("key", num_buckets).alias("bucket"),
            "features",
        )
        factors_by_block = routed_df.repartitionById(self.blocks, "to").groupBy("to")
        cogrouped = self.rows.groupBy("block").cogroup(factors_by_block)
        return cogrouped.applyInArrow(solve, SOLUTION_SCHEMA), cogrouped.applyInArrow(
            compute_partial_sums, _SUMS_SCHEMA
        )

    def _solve_others(self, ridge: Ridge, sums_df: DataFrame) -> DataFrame:
        def solve(partials: pa.Table) -> pa.Table:
            return _solve_normal_equations(ridge, partials)

        sums_by_bucket = sums_df.repartitionById(self.buckets, "bucket").groupBy(
            "bucket"
        )
        return sums_by_bucket.applyInArrow(
            solve, f"{SOLUTION_SCHEMA}, blocks array<int>"
        )

    def _anchor_sums(self, ridge: Ridge, anchors_df: DataFrame) -> DataFrame:
        """Return the anchors' normal equation terms as ``sums`` with a null ``block``."""
        zero_triangle = array_repeat(lit(0.0), ridge.size * (ridge.size + 1) // 2)
        rhs = transform("anchor", lambda component: col("pull") * component)
        return anchors_df.select(
            _hash_bucket("key", self.buckets).alias("bucket"),
            lit(None).cast("int").alias("block"),
            "key",
            concat(zero_triangle, rhs, array("pull")).alias("sums"),
        )


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), num_buckets).cast("int")


def _equations_by_slice(
    ridge: Ridge, observations: pa.Table, ids: pa.ChunkedArray, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ascending keys and their normal equations, in slices that never split a key."""
    observations = observations.take(np.argsort(observations["key"].to_numpy()))
    index = pd.Index(ids.to_numpy())
    keys = observations["key"].to_numpy()
    starts = np.unique(np.searchsorted(keys, keys[::_SLICE_ROWS]))
    for start, length in zip(starts, np.diff(starts, append=len(keys))):
        yield ridge.equations(observations.slice(start, length), index, vectors)


def _solve_block(
    ridge: Ridge, observations: pa.Table, other_factors: pa.Table
) -> pa.Table:
    slices = _equations_by_slice(
        ridge, observations, other_factors["id"], to_matrix(other_factors["features"])
    )
    return pa.concat_tables(ridge.solve(keys, equations) for keys, equations in slices)


def _sum_block(
    ridge: Ridge,
    observations: pa.Table,
    other_factors: pa.Table,
    num_buckets: int,
    implicit: bool,
) -> pa.Table:
    """Return partial sums per other id, plus a null-key Gram row per bucket if ``implicit``."""
    solutions = _solve_block(ridge, observations, other_factors)
    vectors = to_matrix(solutions["features"])
    value_cols = ["observations", "weight", "target"]
    transposed = observations.select(["other", "key", *value_cols]).rename_columns(
        ["key", "other", *value_cols]
    )
    slices = _equations_by_slice(ridge, transposed, solutions["key"], vectors)
    sums = matrix_to_lists(
        np.vstack([_pack_equations(equations) for _, equations in slices])
    )
    ids = other_factors.select(["bucket", "id"]).sort_by("id")
    partials = pa.table({"bucket": ids["bucket"], "key": ids["id"], "sums": sums})
    if implicit:
        gram = np.zeros((num_buckets, ridge.size, ridge.size + 2))
        gram[:, :, :-2] = vectors.T @ vectors
        gram_sums = {
            "bucket": np.arange(num_buckets, dtype=np.int32),
            "sums": matrix_to_lists(_pack_equations(gram)),
        }
        partials = pa.concat_tables(
            [partials, pa.table(gram_sums)], promote_options="default"
        )
    return partials.add_column(
        1, "block", pa.repeat(observations["block"][0], len(partials))
    )


def _solve_normal_equations(ridge: Ridge, partials: pa.Table) -> pa.Table:
    """Merge each id's partial ``sums`` and return its solution and contributing ``blocks``."""
    partials = partials.sort_by([("key", "ascending"), ("block", "ascending")])
    sums = to_matrix(partials["sums"])
    num_keyed_rows = len(partials) - partials["key"].null_count
    if num_keyed_rows == 0:
        return pa.table({})
    background = _unpack_equations(sums[num_keyed_rows:], ridge.size).sum(axis=0)[
        :, :-2
    ]
    keys, key_starts = np.unique(
        partials["key"].drop_null().to_numpy(), return_index=True
    )
    equations = _unpack_equations(
        np.add.reduceat(sums[:num_keyed_rows], key_starts), ridge.size
    )
    sources = partials.select(["key", "block"]).drop_null()
    offsets = np.append(np.searchsorted(sources["key"].to_numpy(), keys), len(sources))
    blocks = pa.ListArray.from_arrays(
        offsets.astype(np.int32), sources["block"].to_numpy()
    )
    solutions = replace(ridge, background=background).solve(keys, equations)
    return solutions.append_column("blocks", blocks)


def _pack_equations(equations: np.ndarray) -> np.ndarray:
    """Flatten each system into its upper triangle, right-hand side and diagonal increment."""
    row_idx, col_idx = np.triu_indices(equations.shape[1])
    return np.hstack(
        [equations[:, row_idx, col_idx], equations[:, :, -2], equations[:, :1, -1]]
    )


def _unpack_equations(sums: np.ndarray, dim: int) -> np.ndarray:
    row_idx, col_idx = np.triu_indices(dim)
    equations = np.empty((len(sums), dim, dim + 2))
    equations[:, row_idx, col_idx] = equations[:, col_idx, row_idx] = sums[
        :, : len(row_idx)
    ]
    equations[:, :, -2], equations[:, :, -1] = sums[:, len(row_idx) : -1], sums[:, -1:]
    return equations
