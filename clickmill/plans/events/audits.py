"""Data quality checks for event document issues that silently distort counts and ratings."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lower,
    regexp_replace,
    struct,
    trim,
)

from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import materialize
from clickmill.sources.documents import read_event_documents
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import checkpoint


class EventAudit(NamedTuple):
    """Published audit tables, read back from storage."""

    lateness: DataFrame
    spelling_variants: DataFrame


def profile_lateness(events: DataFrame) -> DataFrame:
    """Count late events, future-dated events and missing timestamps per day received.

    ``earliest_event_day`` is the earliest date whose daily metrics that day's documents affect.
    """
    delay = col("received_at") - col("event_time")
    return events.groupBy(col("received_at").cast("date").alias("received_day")).agg(
        count("*").alias("docs"),
        count_if(isnull("event_time")).alias("no_time"),
        count_if(col("event_time") > col("received_at")).alias("clock_ahead"),
        count_if(delay > expr("INTERVAL 1 HOUR")).alias("over_an_hour_late"),
        count_if(delay > expr("INTERVAL 1 DAY")).alias("over_a_day_late"),
        F.min("event_time").cast("date").alias("earliest_event_day"),
    )


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Find variants of names and codes that differ only by case, padding or leading zeros.

    All jobs use exact string matching, so clicks with a variant name are missed and a variant code
    gets a separate ID. The canonical spelling is the most frequent; ties go to the first in sort order.
    """
    normalized = regexp_replace(lower(trim("spelling")), r"(?s)\A0+(.)", "$1")
    spelling_counts = checkpoint(
        events.select("event_name", "login_user_id", "event_variable.commodity_no")
        .unpivot([], None, "field", "spelling")
        .where(isnotnull("spelling"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("event_count"))
        .withColumn("family", concat_ws(":", "field", normalized))
    )
    canonical_spelling = F.min(struct(-col("event_count"), "spelling"))["spelling"]
    groups = spelling_counts.groupBy("family").agg(
        count("*").alias("members"),
        canonical_spelling.alias("usual_spelling"),
        F.max("event_count").alias("usual_count"),
    )
    joined = lookup_join(
        spelling_counts, {"family": materialize(groups.where(col("members") > 1))}
    )
    return joined.where(col("spelling") != col("usual_spelling")).drop(
        "family", "members"
    )


def audit_events(spark: SparkSession, source: str, target: str) -> EventAudit:
    """Publish the lateness and spelling-variant audits for the event documents."""
    events = read_event_documents(spark, source)
    tables = EventAudit(profile_lateness(events), find_spelling_variants(events))
    return EventAudit(**publish_tables(spark, target, tables._asdict()))
