"""Compute hourly counts and flag heavy users from a stream of event documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    get,
    isnotnull,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import floor_time
from clickmill.operators.ranking import top_n_per_group
from clickmill.plans.events.counts import HEAVY_USER_MIN_EVENTS
from clickmill.sources.streams import read_event_document_stream
from clickmill.storage.upserts import UpsertTable
from clickmill.streaming.runner import BATCH_INTERVAL, start_aggregation, start_stream

_PROGRESS_SCHEMA = (
    "login_user_id string, earliest array<struct<received_at: timestamp_ntz, doc_id: bigint>>, "
    "tenth_doc_id bigint, reached_at timestamp_ntz"
)


def hourly_count_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the table of event counts by event-time hour and event name.

    ``late_events`` counts the events received more than an hour after their event time.
    """

    def merge_max_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "event_name").agg(
            F.max("event_count").alias("event_count"),
            F.max("late_events").alias("late_events"),
        )

    schema = "hour_start timestamp_ntz, event_name string, event_count bigint, late_events bigint"
    return UpsertTable(spark, target, schema, merge_max_counts)


def count_hourly_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of hourly event counts, updating earlier hours when late events arrive."""
    is_late = col("received_at") - col("event_time") > expr("INTERVAL 1 HOUR")
    counts = (
        read_event_document_stream(spark, source)
        .groupBy(floor_time(col("event_time"), 3600).alias("hour_start"), "event_name")
        .agg(count("*").alias("event_count"), count_if(is_late).alias("late_events"))
    )
    table = hourly_count_table(spark, target)
    return start_aggregation(counts, table.upsert, target, checkpoint, interval)


def _progress_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the table of each user's ten earliest events, flagged once the user reaches ten."""

    def merge_progress(progress: DataFrame) -> DataFrame:
        sorted_events = sort_array(flatten(collect_list("earliest")))
        users = progress.groupBy("login_user_id").agg(
            F.slice(sorted_events, 1, HEAVY_USER_MIN_EVENTS).alias("earliest")
        )
        tenth_event = get("earliest", HEAVY_USER_MIN_EVENTS - 1)
        return users.withColumns(
            {
                "tenth_doc_id": tenth_event["doc_id"],
                "reached_at": tenth_event["received_at"],
            }
        )

    return UpsertTable(spark, target, _PROGRESS_SCHEMA, merge_progress)


def flag_heavy_users(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Flag each user at their tenth event, ordered by ``received_at``.

    Anonymous events count as a single user. If earlier events arrive out of order, the flag is
    updated to the actual tenth event.
    """
    table = _progress_table(spark, target)
    order_by = ["received_at", "doc_id"]

    def upsert_progress(events: DataFrame, batch_id: int) -> None:
        earliest_events = top_n_per_group(
            events, ["login_user_id"], order_by, HEAVY_USER_MIN_EVENTS
        )
        events_by_user = earliest_events.groupBy("login_user_id").agg(
            collect_list(struct(order_by)).alias("earliest")
        )
        table.upsert(events_by_user, batch_id)

    events = read_event_document_stream(spark, source).select(
        "login_user_id", *order_by
    )
    return start_stream(events, upsert_progress, target, checkpoint, interval)


def read_heavy_user_flags(spark: SparkSession, target: str) -> DataFrame:
    """Read the users flagged by ``flag_heavy_users``, each with their tenth event."""
    return (
        _progress_table(spark, target)
        .read()
        .drop("earliest")
        .where(isnotnull("tenth_doc_id"))
    )
