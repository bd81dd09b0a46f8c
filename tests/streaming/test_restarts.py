"""Streaming results are unaffected by out-of-order data, crashes after writes and batch replays."""

import itertools
import random
import shutil
from collections import namedtuple
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count

from clickmill.plans.census.classifiers import train_income_model
from clickmill.sources.tables import table_path
from clickmill.storage.folders import OwnFolder
from clickmill.streaming import (
    archive,
    events,
    logs,
    scoring,
    sessions,
    sql,
    topic_clicks,
    topic_landing,
    topic_monitoring,
)
from clickmill.streaming.runner import DRAIN, await_termination
from tests.support import assert_same_rows, run_sql

Case = namedtuple("Case", "job table read sql")

MODEL_TABLES = ("saved_users", "saved_goods", "user_factors", "goods_factors")

# Token cardinality is low enough for the sketch to be exact.
TOKENS_PER_HOUR_SQL = """
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS line_count,
       count(DISTINCT split_part(line, ' ', 1)) AS distinct_tokens
FROM log_lines GROUP BY ALL
"""
LINES_TO_SCORE_SQL = (
    "SELECT line_id, line FROM census_lines WHERE trim(line, ' ') <> ''"
)


def answered_lines(spark, target):
    scores_df = scoring.read_scores(spark, target)
    return scores_df.where("status = 'incomplete' OR probability >= 0").select(
        "line_id", "line"
    )


def make_table_reader(table_factory):
    return lambda spark, target: table_factory(spark, target).read()


def archived_lines(spark, target):
    return (
        archive.read_archive(spark, target)
        .groupBy("line")
        .agg(count("*").alias("copies"))
    )


TOPIC_JOBS = [
    (archive.archive_topics, archived_lines, sql.ARCHIVED_LINES),
    (
        topic_monitoring.count_records,
        topic_monitoring.read_record_counts,
        sql.RECORDS_PER_PERIOD,
    ),
    (
        topic_monitoring.track_offsets,
        topic_monitoring.read_offset_progress,
        sql.OFFSET_PROGRESS,
    ),
    (topic_landing.land_events, topic_landing.read_landed_events, sql.LANDED_EVENTS),
    (
        topic_landing.sort_out_invalid_json,
        topic_landing.read_sorted_records,
        sql.RECORD_DESTINATIONS,
    ),
    (
        topic_landing.consume_from_latest,
        topic_landing.read_consumed_records,
        sql.RECORDS_AFTER_BACKLOG,
    ),
    (
        topic_clicks.rate_clicks,
        make_table_reader(topic_clicks.streamed_rating_table),
        sql.CLICK_RATINGS,
    ),
    (topic_clicks.answer_clicks, topic_clicks.read_answers, sql.CLICK_ANSWERS),
]
LOG_JOBS = [
    (
        logs.count_first_tokens,
        logs.read_first_token_counts,
        sql.FIRST_TOKENS_PER_PERIOD,
    ),
    (logs.rank_first_tokens, logs.read_leading_tokens, sql.TOP_TOKENS),
    (
        logs.estimate_distinct_tokens,
        make_table_reader(logs.distinct_token_table),
        TOKENS_PER_HOUR_SQL,
    ),
]
EVENT_JOBS = [
    (
        events.count_hourly_events,
        make_table_reader(events.hourly_count_table),
        sql.HOURLY_EVENT_COUNTS,
    ),
    (events.flag_heavy_users, events.read_heavy_user_flags, sql.TENTH_EVENTS),
    (sessions.track_sessions, sessions.read_sessions, sql.SESSIONS),
]
JOBS_BY_TABLE = {
    "topic_records": TOPIC_JOBS,
    "log_lines": LOG_JOBS,
    "event_docs": EVENT_JOBS,
    "census_lines": [(scoring.score_census_files, answered_lines, LINES_TO_SCORE_SQL)],
}
CASES = [
    Case(job, table, reader, expected_sql)
    for table, jobs in JOBS_BY_TABLE.items()
    for job, reader, expected_sql in jobs
]


def deliveries(data_dir, table_name):
    """Split a table into three random batches, duplicating 20% of topic records as redeliveries."""
    table = pq.read_table(table_path(data_dir, table_name))
    indices = [
        *range(len(table)),
        *(range(0, len(table), 5) if table_name == "topic_records" else ()),
    ]
    random.Random(1).shuffle(indices)
    return [table.take(indices[i::3]) for i in range(3)]


def crash_after_each_write(patch, batch_id):
    """Raise after each of the batch's folders is published, before the next or Spark's commit."""
    original_rename = OwnFolder._rename

    def rename_and_crash(folder, source, target):
        original_rename(folder, source, target)
        if target.endswith((f"={batch_id}", f"-{batch_id}")):
            raise OSError("crashed")

    patch.setattr(OwnFolder, "_rename", rename_and_crash)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_restarted_stream_matches_batch_result(
    spark, small_dir, tmp_path, monkeypatch, case
):
    source = tmp_path / f"{case.table}.parquet"
    source.mkdir()
    for name in MODEL_TABLES:
        shutil.copy(table_path(small_dir, name), tmp_path)
    options = {
        topic_landing.consume_from_latest: {"since": "2024-04-02 00:00:00"},
        topic_clicks.answer_clicks: {"model_folder": small_dir},
    }.get(case.job, {})
    if case.job is scoring.score_census_files:
        training_path = table_path(small_dir, case.table)
        options = {
            "model_folder": train_income_model(
                spark, training_path, str(tmp_path / "model")
            )
        }
    folders = {name: str(tmp_path / name) for name in ("target", "checkpoint")}

    def run_stream():
        await_termination(
            case.job(spark, str(source), **folders, interval=DRAIN, **options)
        )

    first_batch, second_batch, third_batch = deliveries(small_dir, case.table)
    if case.job is topic_landing.consume_from_latest:
        backlog_sql = (
            f"SELECT * FROM topic_records WHERE appended_at < '{options['since']}'"
        )
        pq.write_table(run_sql(backlog_sql, small_dir), source / "backlog.parquet")
    pq.write_table(first_batch, source / "c.parquet")
    run_stream()

    pq.write_table(second_batch, source / "b.parquet")
    with monkeypatch.context() as patch:
        crash_after_each_write(patch, batch_id=1)
        for crash_count in itertools.count():
            assert crash_count < 5
            with suppress(StreamingQueryException):
                run_stream()
                break
    assert crash_count > 0

    pq.write_table(third_batch, source / "a.parquet")
    run_stream()
    assert_same_rows(case.read(spark, folders["target"]), run_sql(case.sql, tmp_path))
