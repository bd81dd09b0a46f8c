"""Read the Parquet tables in a data directory with explicit schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.jvm import get_parquet_file_stats
from clickmill.storage.folders import is_file

SCHEMAS = {
    "event_docs": (
        "doc_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, "
        "login_user_id string, event_name string, "
        "event_variable struct<commodity_no: string, video_no: string, keyword: string>"
    ),
    "topic_records": (
        "topic string, partition_no bigint, msg_offset bigint, appended_at timestamp_ntz, "
        "msg_key string, msg_value string"
    ),
    "labeled_points": (
        "point_id bigint, data_set string, class_label double, features array<double>"
    ),
    "saved_users": "user_id bigint, user_code string",
    "saved_goods": "item_id bigint, item_code string",
    "user_factors": "user_id bigint, features array<float>",
    "goods_factors": "item_id bigint, features array<float>",
}

_MIN_BYTES_PER_TASK = 1 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def is_table(source: str) -> bool:
    """Return whether the path refers to a Parquet table rather than raw files."""
    return source.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_for_parsing(df: DataFrame, source: str) -> DataFrame:
    """Repartition a table if its scan would leave most cores idle.

    This only applies to a single file with very few row groups, which Spark cannot split further.
    """
    spark = df.sparkSession
    if not is_table(source) or not is_file(spark, source):
        return df
    size_bytes, num_row_groups = get_parquet_file_stats(spark, source)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_row_groups else df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from unions and joins."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small JVM-backed DataFrame from local rows, without needing a Python worker."""
    if not rows:
        return empty_table(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), struct_type.names), struct_type
    )
