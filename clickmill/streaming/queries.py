"""Run each streaming job over a table in the data directory until all input is processed."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from clickmill.plans.census.classifiers import EmptyTrainingSetError, train_income_model
from clickmill.plans.census.features import BASE_FILE_PREFIX
from clickmill.sources.tables import table_path
from clickmill.storage.workspace import make_scratch_path
from clickmill.streaming import (
    archive,
    events,
    logs,
    scoring,
    sessions,
    topic_clicks,
    topic_landing,
    topic_monitoring,
)
from clickmill.streaming.runner import DRAIN, await_termination


def _folders(spark: SparkSession, data_dir: str, table_name: str) -> dict[str, str]:
    run_dir = make_scratch_path(spark, "stream")
    source = table_path(data_dir, table_name)
    return {
        "source": source,
        "target": f"{run_dir}/output",
        "checkpoint": f"{run_dir}/checkpoint",
    }


def _run_to_completion(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    **options: Any,
) -> str:
    """Run the job until the table is fully processed and return its target directory."""
    paths = _folders(spark, data_dir, table_name)
    await_termination(job(spark, **paths, interval=DRAIN, **options))
    return paths["target"]


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both event topics as text and count the occurrences of each distinct line."""
    target = _run_to_completion(
        archive.archive_topics, spark, data_dir, "topic_records"
    )
    return (
        archive.read_archive(spark, target)
        .groupBy("line")
        .agg(count("*").alias("copies"))
    )


def topic_live_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and archived lines per ten-second trigger, stopping at an empty batch."""
    paths = _folders(spark, data_dir, "topic_records")
    archive.stop_when_idle(archive.archive_topics(spark, **paths))
    record_counts = archive.read_archive_counts(spark, paths["target"])
    lines_by_batch = archive.read_archive(spark, paths["target"]).groupBy("batch_id")
    line_counts = lines_by_batch.agg(count("*").alias("archived_lines"))
    return (
        record_counts.drop("archived_at")
        .join(line_counts, "batch_id", "left")
        .fillna(0)
    )


def topic_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per ten-second window of broker time to show bursts and idle periods."""
    target = _run_to_completion(
        topic_monitoring.count_records, spark, data_dir, "topic_records"
    )
    return topic_monitoring.read_record_counts(spark, target)


def topic_offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's consumed offset range with redelivery and missing offset counts."""
    target = _run_to_completion(
        topic_monitoring.track_offsets, spark, data_dir, "topic_records"
    )
    return topic_monitoring.read_offset_progress(spark, target)


def topic_valid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, accepting JSON object or array payloads and rejecting the rest."""
    target = _run_to_completion(
        topic_landing.sort_out_invalid_json, spark, data_dir, "topic_records"
    )
    return topic_landing.read_sorted_records(spark, target)


def topic_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics' JSON events into a typed table, writing each record exactly once."""
    target = _run_to_completion(
        topic_landing.land_events, spark, data_dir, "topic_records"
    )
    return topic_landing.read_landed_events(spark, target)


def topic_from_latest(
    spark: SparkSession, data_dir: str, since: str = "2024-04-02 00:00:00"
) -> DataFrame:
    """Return the records read by a consumer starting from the latest offsets as of ``since``."""
    target = _run_to_completion(
        topic_landing.consume_from_latest, spark, data_dir, "topic_records", since=since
    )
    return topic_landing.read_consumed_records(spark, target)


def topic_click_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the goods clicks in the broker stream into a rating table."""
    target = _run_to_completion(
        topic_clicks.rate_clicks, spark, data_dir, "topic_records"
    )
    return topic_clicks.streamed_rating_table(spark, target).read()


def topic_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goods click with the saved recommender's top item, excluding the clicked one."""
    target = _run_to_completion(
        topic_clicks.answer_clicks,
        spark,
        data_dir,
        "topic_records",
        model_folder=data_dir,
    )
    return topic_clicks.read_answers(spark, target)


def log_first_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by first token per ten-second arrival window; counts are not cumulative."""
    target = _run_to_completion(logs.count_first_tokens, spark, data_dir, "log_lines")
    return logs.read_first_token_counts(spark, target)


def log_running_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent first tokens across all batches."""
    target = _run_to_completion(logs.rank_first_tokens, spark, data_dir, "log_lines")
    return logs.read_leading_tokens(spark, target)


def log_approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log line count and approximate distinct first-token count for each hour."""
    target = _run_to_completion(
        logs.estimate_distinct_tokens, spark, data_dir, "log_lines"
    )
    return logs.distinct_token_table(spark, target).read()


def event_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by name and event-time hour, including all late-arriving events."""
    target = _run_to_completion(
        events.count_hourly_events, spark, data_dir, "event_docs"
    )
    return events.hourly_count_table(spark, target).read()


def event_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with at least ten events, along with their tenth event."""
    target = _run_to_completion(events.flag_heavy_users, spark, data_dir, "event_docs")
    return events.read_heavy_user_flags(spark, target)


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, including late arrivals, with a 30-minute inactivity gap."""
    target = _run_to_completion(sessions.track_sessions, spark, data_dir, "event_docs")
    return sessions.read_sessions(spark, target)


def census_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the base census files and score the later files as a stream."""
    source = table_path(data_dir, "census_lines")
    model_folder = make_scratch_path(spark, "income-model")
    try:
        train_income_model(spark, source, model_folder)
    except EmptyTrainingSetError:
        model_folder = None
    options = {"model_folder": model_folder, "skip_prefix": BASE_FILE_PREFIX}
    target = _run_to_completion(
        scoring.score_census_files, spark, data_dir, "census_lines", **options
    )
    return scoring.read_scores(spark, target).drop("file_name", "line")
