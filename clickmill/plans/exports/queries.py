"""Export queries over the ``export_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.exports.column_types import infer_types_by_file
from clickmill.plans.exports.jobs import (
    load_exports,
    report_on_exports,
    to_typed_events,
)
from clickmill.sources.documents import USER_VIDEO
from clickmill.sources.exports import read_export_records
from clickmill.sources.tables import table_path
from clickmill.storage.workspace import make_scratch_path


def _source_path(data_dir: str) -> str:
    return table_path(data_dir, "export_lines")


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users and event names, plus heavy user and video event counts."""
    return report_on_exports(
        spark, _source_path(data_dir), make_scratch_path(spark, "export-report")
    ).summary


def typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its parsed timestamp and goods code, as written to Parquet."""
    return load_exports(
        spark, _source_path(data_dir), make_scratch_path(spark, "export-table")
    )


def video_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-generated video events, including those from anonymous users."""
    return to_typed_events(
        read_export_records(spark, _source_path(data_dir), USER_VIDEO)
    )


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types per file and overall, to show which files force a fallback to string."""
    return infer_types_by_file(read_export_records(spark, _source_path(data_dir)))
