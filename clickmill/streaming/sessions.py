"""Sessionize streaming events by user, allowing late events to extend or merge sessions.

Spark's session windows require a watermark and drop late data. Here each event is a zero-length
session that is merged with nearby sessions on upsert, so the result is independent of arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.group import GroupedData
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import floor_time
from clickmill.sources.documents import GOODS_CLICK
from clickmill.sources.streams import read_event_document_stream
from clickmill.storage.folders import list_visible_names
from clickmill.storage.upserts import UpsertTable
from clickmill.streaming.runner import BATCH_INTERVAL, start_stream

GAP_SECONDS = 30 * 60

_SCHEMA = (
    "login_user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "event_count bigint, goods_clicks bigint"
)
_FOLDER_PREFIX = "gap-seconds-"


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("goods_clicks").alias("goods_clicks"),
    ).drop("part")


def join_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's sessions that are at most ``gap_seconds`` apart.

    Sessions starting in the same gap-sized time bucket always merge. They are pre-aggregated
    map-side, so even the most active user contributes only a few rows per day to the sort.
    """
    time_bucket = floor_time(col("session_start"), gap_seconds).alias("part")
    partial_sessions = _aggregate_sessions(
        sessions.groupBy("login_user_id", time_bucket)
    )
    user_window = Window.partitionBy("login_user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") - previous_end > expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    flagged = partial_sessions.withColumn("opens", is_new_session)
    numbered = flagged.withColumn("part", count_if("opens").over(user_window))
    return _aggregate_sessions(numbered.groupBy("login_user_id", "part"))


def _session_table(spark: SparkSession, target: str, gap_seconds: int) -> UpsertTable:
    merge_sessions = partial(join_sessions, gap_seconds=gap_seconds)
    return UpsertTable(
        spark, f"{target}/{_FOLDER_PREFIX}{gap_seconds}", _SCHEMA, merge_sessions
    )


def _get_stored_gap_seconds(spark: SparkSession, target: str, default: int) -> int:
    names = (
        name
        for name in list_visible_names(spark, target)
        if name.startswith(_FOLDER_PREFIX)
    )
    return next((int(name.removeprefix(_FOLDER_PREFIX)) for name in names), default)


def track_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    gap_seconds: int = GAP_SECONDS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of user sessions whose consecutive events are at most ``gap_seconds`` apart.

    Events with a null user or event time are dropped. Late-arriving events are always included.
    """
    if gap_seconds < 1 or gap_seconds != _get_stored_gap_seconds(
        spark, target, gap_seconds
    ):
        raise ValueError(
            f"the gap must be positive and the one that {target} was started with"
        )
    events = read_event_document_stream(spark, source).dropna(
        subset=["login_user_id", "event_time"]
    )
    single_event_sessions = events.select(
        "login_user_id",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).cast("bigint").alias("event_count"),
        col("event_name").eqNullSafe(GOODS_CLICK).cast("bigint").alias("goods_clicks"),
    )
    table = _session_table(spark, target, gap_seconds)
    return start_stream(
        single_event_sessions, table.upsert, target, checkpoint, interval
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read the current sessions from the table maintained by ``track_sessions``."""
    return _session_table(
        spark, target, _get_stored_gap_seconds(spark, target, GAP_SECONDS)
    ).read()
