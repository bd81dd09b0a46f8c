"""Metrics for known users, computed from bounded-size sketches and histograms."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from clickmill.sources.documents import read_event_documents
from clickmill.storage.versions import publish_tables

# A sketch keeps the 2**14 smallest hashes: 128 KiB, with a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14
_DAYS_PER_WEEK = 7

# Pre-merge frequent-items sketches in this many groups so no single task receives them all.
_MERGE_GROUPS = 512


def _filter_known_users(events: DataFrame) -> DataFrame:
    return events.where(isnotnull("login_user_id"))


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Count each day's events by known users and build a theta sketch of those users.

    A theta sketch depends only on the set of users, not on duplicates or input order.
    """
    valid_events = _filter_known_users(events).where(isnotnull("event_time"))
    # Hash the user ID first because the sketch ignores empty strings.
    user_sketch = theta_sketch_agg(xxhash64("login_user_id"), _SKETCH_LOG_SIZE)
    return valid_events.groupBy(col("event_time").cast("date").alias("event_day")).agg(
        count("*").alias("event_count"), user_sketch.alias("users")
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users using only the daily sketches."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
    )
    is_same_day = col("age") == 0
    estimates = exploded.groupBy(date_add("event_day", "age").alias("event_day")).agg(
        F.max(when(is_same_day, col("event_count"))).alias("event_count"),
        F.max(when(is_same_day, theta_sketch_estimate("users"))).alias("day_users"),
        theta_sketch_estimate(theta_union_agg("users", _SKETCH_LOG_SIZE)).alias(
            "week_users"
        ),
    )
    return estimates.where(isnotnull("event_count"))


def estimate_active_users(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish daily sketches and use them to estimate daily and weekly active users."""
    sketches = build_daily_sketches(read_event_documents(spark, source))
    published = publish_tables(spark, target, {"day_summaries": sketches})
    return active_users(published["day_summaries"])


def find_frequent_users(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all users with at least ``min_share`` of known-user events, and none below half that.

    A frequent-items sketch tracking m items has an error below 3 / m of all events. The sketch is
    sized for an error of ``min_share / 4``, and the cutoff is halfway between the two bounds.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        _filter_known_users(events)
        .select(
            "login_user_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k_accumulate(login_user_id, {max_items_tracked})").alias(
                "summary"
            ),
        )
    )
    # Combining sketches fails on empty input; grouping by a constant returns no rows instead.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        F.sum("events").alias("events"),
        expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary"),
    )
    return (
        merged_sketch.select(
            "events", inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
        )
        .where(col("count") >= 0.75 * min_share * col("events"))
        .select(
            col("item").alias("login_user_id"), col("count").alias("estimated_events")
        )
    )


def compute_activity_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the event count per known user, for each event name.

    Percentiles come from an exact histogram of these counts. It stays small because n events
    produce fewer than sqrt(2 * n) distinct counts.
    """
    user_counts = (
        _filter_known_users(events).groupBy("event_name", "login_user_id").count()
    )
    histogram = user_counts.groupBy("event_name", "count").agg(
        count("*").alias("users")
    )
    name_window = Window.partitionBy("event_name")
    cumulative = histogram.select(
        "*",
        F.sum("users").over(name_window).alias("user_count"),
        F.sum("users").over(name_window.orderBy("count")).alias("users_so_far"),
    )
    return (
        cumulative.withColumn("percentile", explode(lit(list(percentiles))))
        .where(100 * col("users_so_far") >= col("percentile") * col("user_count"))
        .groupBy("event_name", "percentile", "user_count")
        .agg(F.min("count").alias("events_per_user"))
    )
