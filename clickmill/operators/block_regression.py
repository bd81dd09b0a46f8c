"""Per-key ridge regression, solved repeatedly as the input vectors change.

Observations are sorted by key once and split into blocks of bounded size. After that, only the
vectors are transferred and each key is solved within its block. Only the first and last key of a
block can span other blocks, so only their partial equations are emitted and summed. This keeps
tasks balanced under skew, even if one key has a third of all observations.

Size determines how vectors are distributed and never affects the result: a side measured as small
is sent in full through the driver to every task, and any other is shuffled to the blocks that
reference it.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_distinct, explode, expr

from clickmill.operators.arrays import (
    coalesce_batches,
    lengths,
    matrix_to_lists,
    to_matrix,
)
from clickmill.operators.least_squares import gram_matrix
from clickmill.session import get_shuffle_partitions, get_max_task_rows
from clickmill.storage.workspace import checkpoint

SOLUTION_SCHEMA = "key bigint, features array<double>, explained double"
_RESULT_SCHEMA = f"{SOLUTION_SCHEMA}, equations array<double>"


@dataclass(frozen=True)
class Vectors:
    """``features`` by ``key``, as an Arrow table on the driver if small, else as a DataFrame."""

    spark: SparkSession
    rows: pa.Table | DataFrame

    @property
    def frame(self) -> DataFrame:
        """The vectors as a DataFrame, converted from Arrow if necessary."""
        is_local = isinstance(self.rows, pa.Table)
        return self.spark.createDataFrame(self.rows) if is_local else self.rows

    def gram_matrix(self, dim: int) -> np.ndarray:
        """Return the sum of each vector's outer product with itself."""
        if isinstance(self.rows, DataFrame):
            return gram_matrix(self.rows, dim)
        matrix = to_matrix(self.rows["features"])
        return matrix.T @ matrix


@dataclass(frozen=True)
class Ridge:
    """The normal equations for one key's vector x, of length ``size``:

        (sum of weight * v * v' + background + (regularisation * n + pull) * I) x
            = sum of target * v + pull * anchor

    Each of the key's rows has the vector v of its ``other`` id, a ``weight``, a ``target``, and
    ``observations``, which sum to n. At most one row may supply a prior vector (``anchor``) and
    its strength (``pull``).
    """

    size: int
    regularisation: float
    background: np.ndarray | float = 0.0

    def equations(
        self, rows: pa.Table, ids: pd.Index, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and their partial equations. Rows must be sorted by key."""
        keys, offsets = np.unique(rows["key"].to_numpy(), return_index=True)
        features = vectors[ids.get_indexer(rows["other"].to_numpy())].T.copy()
        terms = np.vstack(
            [features * rows["weight"].to_numpy(), rows["target"].to_numpy()]
        )

        # Per-key layout: the coefficient matrix, the right-hand side, then the diagonal penalty.
        equations = np.empty((len(keys), self.size, self.size + 2))
        for i, component in enumerate(features):
            equations[:, i, :-1] = np.add.reduceat(terms * component, offsets, axis=1).T
        counts = np.add.reduceat(rows["observations"].to_numpy(), offsets)
        equations[:, :, -1] = self.regularisation * counts[:, None]
        if "anchor" in rows.column_names and (
            priors := rows.filter(lengths(rows["anchor"]) > 0)
        ):
            key_indices = np.searchsorted(keys, priors["key"])
            strengths = priors["pull"].to_numpy()
            equations[key_indices, :, -2] += strengths[:, None] * to_matrix(
                priors["anchor"]
            )
            equations[key_indices, :, -1] += strengths[:, None]
        return keys, equations

    def solve_block(
        self, rows: pa.Table, ids: pd.Index, vectors: np.ndarray
    ) -> pa.Table:
        """Solve a block's interior keys and emit partial ``equations`` for its boundary keys."""
        keys, equations = self.equations(rows.sort_by("key"), ids, vectors)
        boundaries = sorted({0, len(keys) - 1})
        flat_equations = matrix_to_lists(
            equations[boundaries].reshape(len(boundaries), -1)
        )
        partials = pa.table({"key": keys[boundaries], "equations": flat_equations})
        solved = self.solve(keys[1:-1], equations[1:-1])
        return pa.concat_tables([solved, partials], promote_options="default")

    def solve_borders(self, partials: pa.Table) -> pa.Table:
        """Sum the partial ``equations`` of each boundary key and solve them."""
        keys, key_indices = np.unique(partials["key"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(keys), self.size * (self.size + 2)))
        np.add.at(sums, key_indices, to_matrix(partials["equations"]))
        return self.solve(keys, sums.reshape(len(keys), self.size, -1))

    def solve(self, keys: np.ndarray, equations: np.ndarray) -> pa.Table:
        """Solve for x. Without a prior, ``explained`` is the reduction in total squared error."""
        rhs = equations[:, :, -2]
        penalties = equations[:, :, -1]
        lhs = (
            equations[:, :, :-2]
            + self.background
            + penalties[:, None] * np.eye(self.size)
        )
        solutions = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
        explained = np.sum(solutions * (rhs + penalties * solutions), axis=1)
        return pa.table(
            {
                "key": keys,
                "features": matrix_to_lists(solutions),
                "explained": explained,
            }
        )


class PartitionedObservations(AbstractContextManager):
    """Non-empty input for ``Ridge``, sorted by its bigint ``key`` and checkpointed.

    Per-key vectors are collected to the driver only if they fit within ``max_driver_vectors``.
    """

    def __init__(self, rows: DataFrame, max_driver_vectors: int):
        self._spark = rows.sparkSession
        self._most_held = max_driver_vectors
        # A key's equations are about as large as 64 small rows.
        self._block_rows = max(1, get_max_task_rows(self._spark) // 64)
        sorted_df = rows.repartitionByRange("key", "other").sortWithinPartitions(
            "key", "other"
        )
        block_id = expr(f"monotonically_increasing_id() div {self._block_rows}")
        self._rows = checkpoint(sorted_df.withColumn("block", block_id))
        self.keys = self._rows.select("key").distinct()
        self._key_count, row_count = self._rows.agg(
            count_distinct("key"), count("*")
        ).first()
        self._full_blocks = row_count // self._block_rows
        self._cached: list[DataFrame] = []

    def keep(self, vectors: DataFrame, dim: int) -> Vectors:
        """Materialize one vector per key: collect to the driver if they fit, else checkpoint."""
        # Each block adds two rows of equations, as large as ``dim`` vectors each.
        fits_on_driver = (
            self._key_count + 2 * dim * self._full_blocks <= self._most_held
        )
        return Vectors(
            self._spark, vectors.toArrow() if fits_on_driver else checkpoint(vectors)
        )

    def solve(self, ridge: Ridge, fixed_vectors: Vectors) -> Vectors:
        """Compute ``features`` and ``explained`` per key, given a vector for every ``other``."""
        if isinstance(fixed_vectors.rows, pa.Table):
            results = self._with_whole_side(ridge, fixed_vectors.rows)
        else:
            results = self._with_routed_side(ridge, fixed_vectors.rows)

        results = self.keep(results, ridge.size).rows
        if isinstance(results, pa.Table):
            interior = results.drop_columns("equations").drop_null()
            boundary = ridge.solve_borders(
                results.select(["key", "equations"]).drop_null()
            )
            return Vectors(
                self._spark,
                pa.concat_tables([interior, boundary.cast(interior.schema)]),
            )

        def solve_boundary_key(partials: pa.Table) -> pa.Table:
            return ridge.solve_borders(partials)

        partials_by_key = results.select("key", "equations").dropna().groupBy("key")
        boundary = checkpoint(
            partials_by_key.applyInArrow(solve_boundary_key, SOLUTION_SCHEMA)
        )
        interior = results.drop("equations").dropna(subset="features")
        return Vectors(self._spark, interior.union(boundary))

    def _with_whole_side(self, ridge: Ridge, fixed_vectors: pa.Table) -> DataFrame:
        ids = pd.Index(fixed_vectors["key"].to_numpy())
        vectors = to_matrix(fixed_vectors["features"])
        block_rows = self._block_rows

        def solve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in coalesce_batches(batches, block_rows):
                yield from ridge.solve_block(block, ids, vectors).to_batches()

        return self._rows.drop("block").mapInArrow(solve_partition, _RESULT_SCHEMA)

    def _with_routed_side(self, ridge: Ridge, fixed_vectors: DataFrame) -> DataFrame:
        def solve(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
            ids = pd.Index(block_vectors["id"].to_numpy())
            vectors = to_matrix(block_vectors["features"])
            return ridge.solve_block(block, ids, vectors)

        blocks, routes = self._blocks_and_routes
        # Force a sort-merge join, or Spark would rebroadcast a multi-megabyte side on every solve.
        routed = routes.join(
            fixed_vectors.withColumnRenamed("key", "id").hint("merge"), "id"
        )
        block_vectors = routed.select(
            explode("blocks").alias("block"), "id", "features"
        )
        return (
            blocks.groupBy("block")
            .cogroup(block_vectors.groupBy("block"))
            .applyInArrow(solve, _RESULT_SCHEMA)
        )

    @cached_property
    def _blocks_and_routes(self) -> list[DataFrame]:
        """The observations and the blocks for each ``other`` id, cached to avoid reshuffling."""
        routes = self._rows.groupBy(col("other").alias("id")).agg(
            collect_set("block").alias("blocks")
        )
        for df, key in ((self._rows, "block"), (routes, "id")):
            partitioned = df.repartition(get_shuffle_partitions(self._spark), key)
            self._cached.append(partitioned.sortWithinPartitions(key).persist())
            # The planner only uses a cache's partitioning once the cache is materialized.
            self._cached[-1].count()
        return self._cached

    def __exit__(self, *exc_info: object) -> None:
        for df in self._cached:
            df.unpersist()
