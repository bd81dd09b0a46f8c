"""Ingest raw input into the data directory's Parquet tables, which all named queries read."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordering import with_exclusive_prefix_sum
from clickmill.operators.sizing import Sized, materialize
from clickmill.sources.documents import read_event_documents
from clickmill.sources.lines import file_modification_time, file_name
from clickmill.sources.tables import table_path
from clickmill.storage.folders import new_folder
from clickmill.storage.workspace import checkpoint


def land_documents(spark: SparkSession, source: str, data_dir: str) -> str:
    """Ingest event documents from a document store or a dump into a new ``event_docs`` table.

    Rows are range-partitioned and sorted by ``received_at`` to enable data skipping by date.
    """
    with new_folder(spark, table_path(data_dir, "event_docs")) as folder:
        events = read_event_documents(spark, source).repartitionByRange(
            "received_at", "event_time"
        )
        events.sortWithinPartitions("received_at").write.parquet(folder.path)
    return folder.path


def land_lines(spark: SparkSession, source: str, data_dir: str, table: str) -> str:
    """Ingest text files into a new line table, such as ``rating_lines``, and return its path.

    Lines are numbered from 1: ``line_no`` within each file, and ``line_id`` across all files in
    file name order. The same files therefore produce the same ids on any cluster.
    """
    with new_folder(spark, table_path(data_dir, table)) as folder:
        read_numbered_lines(spark, source).write.parquet(folder.path)
    return folder.path


def read_numbered_lines(
    spark: SparkSession, source: str, file_filter: Column | None = None
) -> DataFrame:
    """Return the rows that ``land_lines`` writes, optionally filtering files on ``_metadata``."""
    raw_lines = spark.read.text(source).where(
        lit(True) if file_filter is None else file_filter
    )
    lines = checkpoint(
        raw_lines.select(
            struct(file_name(spark, source), "_metadata.file_block_start").alias(
                "piece"
            ),
            monotonically_increasing_id().alias("counter"),
            file_modification_time().alias("arrived_at"),
            col("value").alias("line"),
        )
    )
    return lookup_join(lines, {"piece": _compute_line_offsets(lines)}).select(
        (col("counter") + col("id_shift")).alias("line_id"),
        "piece.file_name",
        (col("counter") + col("number_shift")).alias("line_no"),
        "arrived_at",
        "line",
    )


def _compute_line_offsets(lines: DataFrame) -> Sized:
    """Compute each file split's offsets from ``counter`` to ``line_id`` and ``line_no``.

    A task numbers the lines of a split consecutively, so the lines themselves need no sorting.
    """
    splits = lines.groupBy("piece").agg(
        count("*").alias("size"), F.min("counter").alias("first")
    )
    prefix_sums = with_exclusive_prefix_sum(splits, ["piece"], "size", "before")
    id_offset = col("before") - col("first") + 1
    file_offset = F.min("before").over(Window.partitionBy("piece.file_name"))
    offsets = id_offset.alias("id_shift"), (id_offset - file_offset).alias(
        "number_shift"
    )
    return materialize(prefix_sums.select("piece", *offsets))
