"""Read text lines from raw files or from a Parquet landing table (a line table)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, substring_index

from clickmill.functions.times import as_utc
from clickmill.sources.tables import is_table, repartition_for_parsing
from clickmill.storage.folders import common_root

# A line table needs only the columns that its job uses; missing columns are read as null.
LINE_TABLE_SCHEMA = "line_id bigint, file_name string, line_no bigint, arrived_at timestamp_ntz, line string"


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return as_utc(col("_metadata.file_modification_time"))


def file_name(spark: SparkSession, source: str) -> Column:
    """Return each row's file path relative to ``source``.

    The relative path distinguishes files with the same name in different subdirectories.
    """
    root = common_root(spark, source).rstrip("/")
    return substring_index("_metadata.file_path", f"{root}/", -1).alias("file_name")


def line_source_columns(spark: SparkSession, source: str) -> tuple[Column, Column]:
    """Return the ``line_id`` (unique within one read) and ``file_name`` columns for raw files."""
    return monotonically_increasing_id().alias("line_id"), file_name(spark, source)


def read_line_table(
    spark: SparkSession, source: str, file_filter: Column | None = None
) -> DataFrame:
    """Read all columns of a line table, with enough partitions for downstream parsing.

    ``file_filter`` is a predicate on the ``_metadata`` of the table's Parquet files.
    """
    lines = spark.read.schema(LINE_TABLE_SCHEMA).parquet(source)
    return repartition_for_parsing(
        lines if file_filter is None else lines.where(file_filter), source
    )


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line`` from text files or a line table."""
    if is_table(source):
        return read_line_table(spark, source).select("line_id", "file_name", "line")
    return spark.read.text(source).select(
        *line_source_columns(spark, source), col("value").alias("line")
    )
