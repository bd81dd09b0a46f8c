"""Global row numbers and prefix sums without a single-partition sort.

The table is range-partitioned and sorted. Each partition computes its local result and adds the
total of the preceding partitions, so only one value per partition is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from clickmill.operators.sizing import Sized, size_aggregates
from clickmill.storage.workspace import checkpoint_with_aggregates

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[Sized, int]:
    """Return checkpointed rows with ``_range`` and ``_position``, and the last partition id."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    # Range boundaries come from a sample, so checkpoint before anything depends on them.
    checkpointed_df, (last_partition_id, *size_stats) = checkpoint_with_aggregates(
        sorted_df.withColumns({"_range": spark_partition_id(), "_position": position}),
        F.max("_range"),
        *size_aggregates(df.withColumn("_position", position).schema),
    )
    return Sized(checkpointed_df, *size_stats), last_partition_id


def _partition_offset(
    partitioned_df: DataFrame, last_partition_id: int, agg_expr: Column
) -> Column:
    preceding = partitioned_df.where(col("_range") < last_partition_id).groupBy(
        "_range"
    )
    totals = dict(preceding.agg(agg_expr).collect()) if last_partition_id else {}
    offsets = accumulate(
        (totals.get(i, 0) for i in range(last_partition_id)), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> Sized:
    """Add consecutive row numbers from ``start`` as ``output_col``. ``order`` must have no ties."""
    partitioned, last_partition_id = _range_partition_and_sort(df, order)
    offset = _partition_offset(partitioned.frame, last_partition_id, count("*"))
    numbered_df = partitioned.frame.withColumn(
        output_col, offset + col("_position") + start
    )
    return replace(partitioned, frame=numbered_df.drop("_range", "_position"))


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], count_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``count_col`` over all preceding rows."""
    partitioned, last_partition_id = _range_partition_and_sort(df, order)
    offset = _partition_offset(partitioned.frame, last_partition_id, F.sum(count_col))
    window = Window.partitionBy("_range").orderBy("_position")
    local_sum = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(count_col)
    return partitioned.frame.withColumn(output_col, offset + local_sum).drop(
        "_range", "_position"
    )
