"""Exact counts over event documents. Null names, users and days are valid grouping keys.

Distinct users are aggregated in two stages, per user and then per group, so both stages use
map-side aggregation and avoid skew from shared accounts or dominant event names.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from clickmill.functions.columns import sum_where
from clickmill.operators.ordering import number_rows
from clickmill.sources.documents import GOODS_CLICK, USER_VIDEO, read_event_documents
from clickmill.storage.versions import publish_tables

HEAVY_USER_MIN_EVENTS = 10


class EventReport(NamedTuple):
    """Published report tables, read back from storage."""

    name_counts: DataFrame
    variable_coverage: DataFrame
    heavy_users: DataFrame
    daily_activity: DataFrame


def count_by_name(events: DataFrame) -> DataFrame:
    """Count events per name and rank the names by ascending count."""
    counts = events.groupBy("event_name").agg(count("*").alias("event_count"))
    return number_rows(counts, ["event_count", "event_name"], "rank", start=1).frame


def count_populated_variables(events: DataFrame) -> DataFrame:
    """Count the non-null values of each ``event_variable`` field per event name."""
    variable = col("event_variable")
    commodity = variable["commodity_no"]
    video = variable["video_no"]
    keyword = variable["keyword"]
    is_empty = variable.isNotNull() & coalesce(commodity, video, keyword).isNull()
    return events.groupBy("event_name").agg(
        count("*").alias("docs"),
        count_if(variable.isNull()).alias("no_variable"),
        count_if(is_empty).alias("empty_variable"),
        count(commodity).alias("with_commodity"),
        count(video).alias("with_video"),
        count(keyword).alias("with_keyword"),
    )


def find_heavy_users(
    events: DataFrame, min_events: int = HEAVY_USER_MIN_EVENTS
) -> DataFrame:
    """Return heavy users with their counts of goods clicks, videos and distinct goods clicked."""
    is_click = col("event_name") == GOODS_CLICK
    clicked_item = when(is_click, col("event_variable.commodity_no")).alias("clicked")
    user_item_counts = events.groupBy("login_user_id", clicked_item).agg(
        count("*").alias("event_count"),
        count_if(is_click).alias("goods_clicks"),
        count_if(col("event_name") == USER_VIDEO).alias("video_events"),
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("event_count", "goods_clicks", "video_events")
    )
    user_counts = user_item_counts.groupBy("login_user_id").agg(
        *sum_exprs, count("clicked").alias("distinct_goods")
    )
    return user_counts.where(col("event_count") >= min_events)


def count_daily_activity(
    events: DataFrame, min_events: int = HEAVY_USER_MIN_EVENTS
) -> DataFrame:
    """Count events, anonymous events, known users and heavy users per day and event name."""
    event_day = col("event_time").cast("date").alias("event_day")
    user_counts = events.groupBy(event_day, "event_name", "login_user_id").count()
    return user_counts.groupBy("event_day", "event_name").agg(
        F.sum("count").alias("event_count"),
        sum_where(isnull("login_user_id"), "count").alias("anonymous_events"),
        count("login_user_id").alias("user_count"),
        count_if(col("count") >= min_events).alias("heavy_users"),
    )


def report_on_events(
    spark: SparkSession,
    source: str,
    target: str,
    heavy_user_events: int = HEAVY_USER_MIN_EVENTS,
) -> EventReport:
    """Publish the event name count, field coverage, heavy user and daily activity tables."""
    events = read_event_documents(spark, source)
    tables = EventReport(
        count_by_name(events),
        count_populated_variables(events),
        find_heavy_users(events, heavy_user_events),
        count_daily_activity(events, heavy_user_events),
    )
    return EventReport(**publish_tables(spark, target, tables._asdict()))
