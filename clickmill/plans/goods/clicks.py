"""Extract goods page clicks and aggregate them into ratings (click counts per user and item)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
)

from clickmill.functions.columns import union_with_label, sum_where
from clickmill.operators.ranking import top_n_per_group
from clickmill.plans.exports.jobs import to_typed_events, with_commodity
from clickmill.sources.documents import GOODS_CLICK, read_event_documents
from clickmill.sources.exports import read_export_records

PAIR_KEYS = ("user_code", "item_code")


def all_clicks(events: DataFrame) -> DataFrame:
    """Return all goods clicks, including those with a null user or item code."""
    return events.where(col("event_name") == GOODS_CLICK).select(
        "doc_id",
        col("login_user_id").alias("user_code"),
        col("event_variable.commodity_no").alias("item_code"),
        "event_time",
        "received_at",
    )


def has_both_codes() -> Column:
    """Return a predicate that is true when both the user and item codes are non-null."""
    return isnotnull("user_code") & isnotnull("item_code")


def usable_clicks(events: DataFrame) -> DataFrame:
    """Return the goods clicks with non-null user and item codes."""
    return all_clicks(events).where(has_both_codes())


def count_clicks_per_pair(clicks: DataFrame) -> DataFrame:
    """Count the clicks of each user-item pair as ``rating``."""
    return clicks.groupBy(*PAIR_KEYS).agg(count("*").alias("rating"))


def audit_pairs(
    pairs: DataFrame, code_counts: tuple[int, int] | None = None
) -> DataFrame:
    """Summarize training input size and missing codes in one row, given unfiltered pair counts.

    Pass the distinct user and item counts as ``code_counts``, if known, to avoid a shuffle.
    """
    n_users, n_items = (
        map(lit, code_counts) if code_counts else map(count_distinct, PAIR_KEYS)
    )
    return pairs.agg(
        sum_where(lit(True), "rating").alias("click_count"),
        sum_where(isnull("user_code"), "rating").alias("no_user"),
        sum_where(isnull("item_code"), "rating").alias("no_item"),
        sum_where(has_both_codes(), "rating").alias("usable_clicks"),
        n_users.cast("bigint").alias("user_count"),
        n_items.cast("bigint").alias("item_count"),
        count_if(has_both_codes()).alias("rating_count"),
    )


def top_clicked_per_day(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return each day's most clicked items, with click counts and distinct non-null user counts."""
    clicks = all_clicks(events).where(isnotnull("event_time") & isnotnull("item_code"))
    day = col("event_time").cast("date").alias("event_day")
    counts = clicks.groupBy(day, "item_code").agg(
        count("*").alias("click_count"), count_distinct("user_code").alias("user_count")
    )
    ranked = top_n_per_group(
        counts, ["event_day"], [desc("click_count"), "item_code"], limit
    )
    return ranked.select("event_day", "rank", "item_code", "click_count", "user_count")


def combine_ratings(spark: SparkSession, exports: str, documents: str) -> DataFrame:
    """Count clicks per pair across CSV exports and event documents, in total and per source."""
    exported = with_commodity(
        to_typed_events(read_export_records(spark, exports, GOODS_CLICK))
    )
    sources = {
        "export": exported.select("login_user_id", "commodity_no").toDF(*PAIR_KEYS),
        "doc": all_clicks(read_event_documents(spark, documents)).select(*PAIR_KEYS),
    }
    source_counts = (
        count_if(col("source") == name).alias(f"{name}_clicks") for name in sources
    )
    clicks = union_with_label("source", sources).where(has_both_codes())
    return clicks.groupBy(*PAIR_KEYS).agg(*source_counts, count("*").alias("rating"))
