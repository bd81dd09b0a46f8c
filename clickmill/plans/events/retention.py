"""Weekly user retention, with cohorts defined by first active week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, trunc

from clickmill.plans.exports.jobs import to_typed_events
from clickmill.sources.documents import read_event_documents
from clickmill.sources.exports import read_export_records
from clickmill.storage.versions import publish_at_fixed_path


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention rate per cohort and week offset.

    Weeks start on Monday. Events are deduplicated by user and week before the shuffle, so even the
    busiest account has at most one row per week.
    """
    week_start = trunc(col("event_time").cast("date"), "week").alias("week")
    user_weeks = events.select("login_user_id", week_start).dropna().distinct()
    cohort_week = F.min("week").over(Window.partitionBy("login_user_id"))
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_activity = (
        user_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("active_users"))
    )
    # Every member is active in the first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def publish_retention(
    spark: SparkSession, exports: str, documents: str, target: str
) -> DataFrame:
    """Publish weekly retention over CSV exports and event documents as JSON at a fixed path.

    ``<target>/current`` contains exactly the current rows and works with any JSON reader.
    """
    export_events = to_typed_events(read_export_records(spark, exports))
    events = read_event_documents(spark, documents).select(
        "login_user_id", "event_time"
    )
    report = weekly_retention(events.union(export_events.select(events.columns)))
    return publish_at_fixed_path(report, target, "json")
