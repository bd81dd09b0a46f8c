"""Column expressions for short numeric arrays and MLlib vectors."""

import operator
from functools import reduce

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit, struct, to_json, unwrap_udt
from pyspark.sql.types import StructType


def is_finite_vector(values: Column, size: int) -> Column:
    """Check whether the array contains exactly ``size`` finite numbers; never returns null."""
    finite_checks = [F.abs(get(values, i)) < float("inf") for i in range(size)]
    return reduce(operator.and_, finite_checks, F.size(values) == size).eqNullSafe(True)


def dot(left: Column, right: Column, size: int) -> Column:
    """Compute the dot product of two arrays of length ``size``, summed left to right as doubles."""
    products = (left[i].cast("double") * right[i] for i in range(size))
    return reduce(operator.add, products)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values, keeping explicit zeros.

    Spark SQL has no vector constructor, but its JSON parser supports the type, which avoids the
    overhead of a Python UDF.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def unpack_sparse_vector(vector: Column) -> tuple[Column, Column, Column]:
    """Return the size, indices and values of an MLlib sparse vector."""
    vector_struct = unwrap_udt(vector)
    return vector_struct["size"], vector_struct["indices"], vector_struct["values"]
