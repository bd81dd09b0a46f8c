"""Top-N rows overall or per group, with a 1-based ``rank``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, sort_array, struct


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group.

    For limits up to 1,000, Spark truncates each group before the shuffle (WindowGroupLimit), so
    even a very large group shuffles only ``limit`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def top_n_overall(
    df: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, applying the limit before the unpartitioned ranking window."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order)))


def collect_ranked_lists(
    ranked_df: DataFrame, keys: Sequence[str], **list_cols: str
) -> DataFrame:
    """Return one row per group, with an array ordered by ``rank`` for each ``name=column``."""
    entries = sort_array(collect_list(struct("rank", *list_cols.values())))
    arrays = (col("entries")[column].alias(name) for name, column in list_cols.items())
    return ranked_df.groupBy(*keys).agg(entries.alias("entries")).select(*keys, *arrays)
