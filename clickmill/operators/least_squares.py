"""Per-key ridge regression for low-dimensional vectors.

Each key's normal equations are built with a standard aggregation. The sums are combined map-side,
so tasks stay balanced even if a skewed key has a billion rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickmill.operators.arrays import matrix_to_lists, to_matrix


def _sum_of_outer_products(dim: int, weight: str) -> str:
    """Build SQL for the upper triangle of the weighted sum of ``features`` outer products."""
    cells = zip(*np.triu_indices(dim))
    return f"array({', '.join(f'sum({weight} * features[{i}] * features[{j}])' for i, j in cells)})"


def _to_symmetric_matrices(triangles: np.ndarray, dim: int) -> np.ndarray:
    matrices = np.empty((len(triangles), dim, dim))
    rows, columns = np.triu_indices(dim)
    matrices[:, rows, columns] = matrices[:, columns, rows] = triangles
    return matrices


def gram_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Sum the outer product of ``features`` with itself over all rows. Input must be non-empty."""
    (triangle,) = vectors.agg(expr(_sum_of_outer_products(dim, "1D"))).first()
    return _to_symmetric_matrices(np.array([triangle]), dim)[0]


def solve_per_key(
    df: DataFrame, key: str, dim: int, regularisation: float
) -> DataFrame:
    """For each key, return the ``features`` vector x that solves

        (sum of weight * v * v' + regularisation * n * I) x = sum of target * v

    where each row has a vector v in ``features``, the doubles ``weight`` and ``target``, and
    ``observations``, which sum to n. The result also includes n as ``observations``.
    """
    moments = ", ".join(f"sum(target * features[{i}])" for i in range(dim))
    sums = df.groupBy(key).agg(
        F.sum("observations").alias("observations"),
        expr(_sum_of_outer_products(dim, "weight")).alias("triangle"),
        expr(f"array({moments})").alias("moments"),
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lhs = _to_symmetric_matrices(to_matrix(batch["triangle"]), dim)
            rhs = to_matrix(batch["moments"])
            penalties = regularisation * batch["observations"].to_numpy()
            lhs += penalties[:, None, None] * np.eye(dim)
            solutions = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
            yield pa.record_batch(
                [batch[key], batch["observations"], matrix_to_lists(solutions)],
                names=[key, "observations", "features"],
            )

    key_type = df.schema[key].dataType.simpleString()
    return sums.mapInArrow(
        solve, f"{key} {key_type}, observations bigint, features array<double>"
    )
