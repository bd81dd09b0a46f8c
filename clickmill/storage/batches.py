"""Idempotent, append-only output with one directory per batch."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.tables import empty_table
from clickmill.storage.folders import (
    OwnFolder,
    exists,
    iterate_names,
    new_folder,
    list_visible_names,
)


def batch_folder(target: str, batch_id: int) -> str:
    """Return a batch's path, from which partition discovery infers the ``batch_id`` column."""
    return f"{target}/batch_id={batch_id}"


def next_batch_id(spark: SparkSession, target: str) -> int:
    """Return the highest batch ID in ``target`` plus one, or 0 if there are no batches."""
    batch_ids = (
        int(name.removeprefix("batch_id=")) for name in iterate_names(spark, target)
    )
    return max(batch_ids, default=-1) + 1


def append_batch(
    df: DataFrame, target: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Write a batch to ``<target>/batch_id=<n>`` unless that directory already exists."""
    spark = df.sparkSession
    batch_path = batch_folder(target, batch_id)
    if not exists(spark, batch_path):
        with new_folder(spark, batch_path) as staging:
            df.write.save(staging.path, file_format)


def append_partitioned_batch(
    df: DataFrame, target: str, batch_id: int, partition_col: str
) -> None:
    """Write a batch to ``<target>/<partition_col>=<value>/batch_id=<n>``.

    Partitions that already contain this batch are skipped.
    """
    spark = df.sparkSession
    staging = OwnFolder(spark, target)
    try:
        df.write.partitionBy(partition_col).parquet(staging.path)
        for partition in list_visible_names(spark, staging.path):
            batch_path = batch_folder(f"{target}/{partition}", batch_id)
            if not exists(spark, batch_path):
                staging.publish_child(partition, batch_path)
    finally:
        staging.remove()


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from all Parquet batches written so far."""
    empty_df = empty_table(spark, schema)
    if not exists(spark, target):
        return empty_df
    return spark.read.schema(schema).parquet(target).select(empty_df.columns)
