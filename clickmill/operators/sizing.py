"""DataFrames with size statistics. The library only broadcasts DataFrames it has measured."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clickmill.session import get_broadcast_threshold, get_max_task_rows
from clickmill.storage.workspace import checkpoint_with_aggregates

# By default, Spark splits a table into partitions of about this size.
_PARTITION_BYTES = 128 << 20


@dataclass(frozen=True)
class Sized:
    """A DataFrame with its row count and size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the threshold."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def select(self, *columns: str, **renamed: str) -> "Sized":
        """Select columns, using keywords as aliases. The size is kept as an upper bound."""
        aliases = (col(old).alias(new) for new, old in renamed.items())
        return replace(self, frame=self.frame.select(*columns, *aliases))

    def where(self, condition: Column) -> "Sized":
        """Filter rows. The size is kept as an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def spread(self, rows_per_task: int) -> DataFrame:
        """Repartition if needed to parallelize expensive per-row work across the cluster."""
        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(cores, math.ceil(self.rows / rows_per_task))
        if num_partitions <= 1 or self.bytes >= cores * _PARTITION_BYTES:
            return self.frame
        return self.frame.repartition(num_partitions)

    def packed(self) -> "Sized":
        """Coalesce small partitions, targeting a few megabytes each.

        Iterative jobs shrink their DataFrames and would otherwise launch as many tasks for the
        last hundred rows as for the first billion.
        """
        num_partitions = math.ceil(
            self.bytes / get_max_task_rows(self.frame.sparkSession)
        )
        return replace(self, frame=self.frame.coalesce(max(1, num_partitions)))


def _value_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        sizes = (
            _value_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["8L", *sizes])
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size = _value_size_sql("element", data_type.elementType)
        if "element" not in item_size:
            return f"8L + ({item_size}) * coalesce(array_size({expr}), 0)"
        return f"8L + coalesce(aggregate({expr}, 0L, (total, element) -> total + {item_size}), 0)"
    return "8L"


def size_aggregates(schema: StructType) -> tuple[Column, Column]:
    """Build the ``rows`` and ``bytes`` aggregates for a schema of scalars, structs and arrays."""
    row_bytes = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in schema
    )
    return count("*").alias("rows"), F.expr(f"coalesce(sum({row_bytes}), 0)").alias(
        "bytes"
    )


def measure(frame: DataFrame) -> Sized:
    """Compute the size of a DataFrame that is cheap to rescan."""
    return Sized(frame, *frame.agg(*size_aggregates(frame.schema)).first())


def materialize(frame: DataFrame) -> Sized:
    """Checkpoint a DataFrame and compute its size in the same pass."""
    checkpointed_df, size_stats = checkpoint_with_aggregates(
        frame, *size_aggregates(frame.schema)
    )
    return Sized(checkpointed_df, *size_stats)
