"""Report on a folder of CSV event exports, or load it into a typed table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, count, count_if, desc, lit

from clickmill.functions.columns import union_with_label, sum_where
from clickmill.functions.json_values import get_string_field, with_json
from clickmill.functions.text import to_time
from clickmill.operators.ranking import top_n_overall
from clickmill.plans.events.counts import HEAVY_USER_MIN_EVENTS
from clickmill.plans.exports.column_types import compatible_type_mask, resolve_type_name
from clickmill.sources.documents import USER_VIDEO
from clickmill.sources.exports import EXPORT_FIELDS, read_export_records
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import checkpoint


class ExportReport(NamedTuple):
    """Published report tables, read back from storage."""

    summary: DataFrame
    column_types: DataFrame
    video_events: DataFrame


def to_typed_events(records: DataFrame) -> DataFrame:
    """Parse timestamps and rename the export columns to match the event tables."""
    return records.select(
        "line_id",
        to_time(col("time")).alias("event_time"),
        col("loginUserId").alias("login_user_id"),
        col("eventName").alias("event_name"),
        col("eventVariable").alias("event_variable"),
    )


def with_commodity(events: DataFrame) -> DataFrame:
    """Add the goods code ``commodity_no`` from the JSON string in ``event_variable``."""
    parsed = with_json(events, col("event_variable"), "variable")
    commodity_no = get_string_field(col("variable"), "commodity_no")
    return parsed.select(*events.columns, commodity_no.alias("commodity_no"))


def load_exports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load CSV event exports into the Parquet table ``events``, replacing any previous load."""
    events = with_commodity(to_typed_events(read_export_records(spark, source)))
    return publish_tables(spark, target, {"events": events})["events"]


def report_on_exports(
    spark: SparkSession,
    source: str,
    target: str,
    top: int = 100,
    heavy_user_events: int = HEAVY_USER_MIN_EVENTS,
) -> ExportReport:
    """Publish the top users and events, inferred column types and video events from CSV exports.

    Null user IDs are grouped as one user, and null event names as one event name.
    """
    records = read_export_records(spark, source)
    mask_exprs = (
        compatible_type_mask(field).alias(f"{field}_mask") for field in EXPORT_FIELDS
    )
    # Pre-aggregate so that all counts and types come from a single scan of the files.
    aggregates = checkpoint(
        records.groupBy("loginUserId", "eventName").agg(
            count("*").alias("total"), *mask_exprs
        )
    )
    type_exprs = (
        resolve_type_name(bit_and(f"{field}_mask")).alias(field)
        for field in EXPORT_FIELDS
    )
    tables = {
        "summary": _build_summary(aggregates, top, heavy_user_events),
        "column_types": aggregates.agg(*type_exprs).unpivot(
            [], None, "field", "inferred_type"
        ),
        "video_events": to_typed_events(read_export_records(spark, source, USER_VIDEO)),
    }
    return ExportReport(**publish_tables(spark, target, tables))


def _build_summary(
    aggregates: DataFrame, top: int, heavy_user_events: int
) -> DataFrame:
    def count_events_by(field: str) -> DataFrame:
        return aggregates.groupBy(col(field).alias("label")).agg(
            F.sum("total").alias("total")
        )

    user_counts = count_events_by("loginUserId")
    name_counts = count_events_by("eventName")
    heavy_user_count = count_if(col("total") >= heavy_user_events)
    video_count = sum_where(col("eventName") == USER_VIDEO, "total")
    sections = {
        "top_users": top_n_overall(user_counts, [desc("total"), "label"], top),
        "top_events": top_n_overall(name_counts, [desc("total"), "label"], top),
        "heavy_users": user_counts.agg(
            heavy_user_count.alias("total"), lit(1).alias("rank")
        ),
        "video_events": aggregates.agg(
            video_count.alias("total"), lit(1).alias("rank")
        ),
    }
    return union_with_label("section", sections).select(
        "section", "rank", "label", "total"
    )
