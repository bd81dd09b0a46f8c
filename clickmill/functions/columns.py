"""Helpers for common column transformations."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter that references it, so a line can be
    parsed many times. Wrapping the expressions in a generator prevents this inlining.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum a count column over rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, prepending a label column that holds each one's mapping key."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
