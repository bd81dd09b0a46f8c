"""Event queries over the ``event_docs`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.events import audits, counts, estimates, funnel, retention
from clickmill.sources.tables import read_table, table_path
from clickmill.storage.workspace import make_scratch_path


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_docs")


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by name, ranking the rarest first to surface misspelt names."""
    return counts.count_by_name(_read_events(spark, data_dir))


def variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nested field coverage per event name, to show which fields jobs can rely on."""
    return counts.count_populated_variables(_read_events(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least ten events; all anonymous events count as one user."""
    return counts.find_heavy_users(_read_events(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and heavy users per day and event name."""
    return counts.count_daily_activity(_read_events(spark, data_dir))


def lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving events per day, to show how far back daily metrics still change."""
    return audits.profile_lateness(_read_events(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of names and codes that differ only by case, padding or leading zeros."""
    return audits.find_spelling_variants(_read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users from stored daily sketches."""
    source = table_path(data_dir, "event_docs")
    target = make_scratch_path(spark, "active-users")
    return estimates.estimate_active_users(spark, source, target)


def approx_frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users have at least 0.1% of known-user events, without counting every user."""
    return estimates.find_frequent_users(_read_events(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 of events per user, to help set a heavy-user threshold."""
    return estimates.compute_activity_quantiles(_read_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-item purchase funnel (click, cart, order) using SQL views."""
    paths = (table_path(data_dir, name) for name in ("event_docs", "saved_goods"))
    return funnel.follow_purchases(spark, *paths)


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention rates, as published in JSON."""
    paths = (table_path(data_dir, name) for name in ("export_lines", "event_docs"))
    return retention.publish_retention(
        spark, *paths, make_scratch_path(spark, "retention")
    )
