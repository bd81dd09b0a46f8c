import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clickmill.plans.census.classifiers import train_income_model
from clickmill.sources.tables import table_path
from clickmill.streaming import (
    archive,
    logs,
    queries,
    scoring,
    sessions,
    topic_clicks,
    topic_landing,
    topic_monitoring,
)
from clickmill.streaming.runner import DRAIN, await_termination
from tests.support import (
    NOON,
    add_lines,
    add_rows,
    assert_rows,
    make_event_row,
    run_sql,
    write_text,
)


def record(offset, value="{}", topic="spark-topic-1", appended_at=NOON):
    return topic, 0, offset, appended_at, None, value


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "target"), str(tmp_path / "checkpoint")


def test_archive_writes_directory_and_count_for_empty_batches(spark, tmp_path, folders):
    rows = [
        record(0, "a\nb\r"),
        record(1, None),
        record(2, ""),
        record(3, "x", topic="other"),
    ]
    source = add_rows(tmp_path, "topic_records", rows)
    archive.stop_when_idle(archive.archive_topics(spark, source, *folders, interval=1))
    counts = (
        archive.read_archive_counts(spark, folders[0])
        .where("batch_id < 2")
        .drop("archived_at")
    )
    assert_rows(counts, [(0, 3), (1, 0)])
    assert (tmp_path / "target" / "payloads" / "batch_id=1").is_dir()
    assert_rows(
        archive.read_archive(spark, folders[0]), [(0, "a"), (0, "b\r"), (0, "")]
    )


def test_first_batch_failure_is_logged_and_recovered_on_restart(
    spark, tmp_path, folders, caplog
):
    source = add_rows(tmp_path, "topic_records", [record(0, "a")])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(archive, "as_utc", None)
        await_termination(
            archive.archive_topics(spark, source, *folders, interval=DRAIN)
        )
    assert "start it again" in caplog.text
    await_termination(archive.archive_topics(spark, source, *folders, interval=DRAIN))
    assert_rows(archive.read_archive(spark, folders[0]), [(0, "a")])
    assert_rows(
        archive.read_archive_counts(spark, folders[0]).groupBy().sum("record_count"),
        [(1,)],
    )


def test_rejects_new_checkpoint_for_existing_target(spark, tmp_path, folders):
    source = add_rows(tmp_path, "topic_records", [record(0)])
    await_termination(
        topic_monitoring.count_records(spark, source, *folders, interval=DRAIN)
    )
    with pytest.raises(FileExistsError):
        topic_monitoring.count_records(
            spark, source, folders[0], str(tmp_path / "another")
        )


def test_offsets_at_bitmap_word_boundaries_do_not_collide(spark, tmp_path, folders):
    for offsets in ([0, 63, -1, 2**40], [0, 63, 64, 127, -64, 2**40 + 64]):
        source = add_rows(
            tmp_path, "topic_records", [record(offset) for offset in offsets]
        )
        await_termination(
            topic_monitoring.track_offsets(spark, source, *folders, interval=DRAIN)
        )
    progress = topic_monitoring.read_offset_progress(spark, folders[0])
    assert_rows(progress.select("record_count", "redelivered"), [(8, 2)])


def test_click_filter_matches_event_name_regardless_of_json_escaping(
    spark, tmp_path, folders
):
    def make_payload(name, user):
        event_variable = '{"commodity_no":"i"}'
        return f'{{"eventName":"{name}","loginUserId":"{user}","eventVariable":{event_variable}}}'

    payloads = [
        make_payload("\\u0063lick_goodsDetails", "u"),
        make_payload("open", "click_goodsDetails"),
    ]
    source = add_rows(
        tmp_path, "topic_records", [record(*row) for row in enumerate(payloads)]
    )
    await_termination(topic_clicks.rate_clicks(spark, source, *folders, interval=DRAIN))
    assert_rows(
        topic_clicks.streamed_rating_table(spark, folders[0]).read(),
        [("u", "i", 1, NOON)],
    )


def test_batch_without_subscribed_records_is_noop(spark, tmp_path, folders):
    for topic in ("spark-topic-1", "other", "spark-topic-1"):
        source = add_rows(tmp_path, "topic_records", [record(0, topic=topic)])
        await_termination(
            topic_monitoring.track_offsets(spark, source, *folders, interval=DRAIN)
        )
    progress = topic_monitoring.read_offset_progress(spark, folders[0])
    assert_rows(progress.select("record_count", "redelivered"), [(1, 1)])


def test_starting_offsets_are_fixed_on_first_run(spark, tmp_path, folders):
    for offsets in ([1, 5], [3, 6, 7]):
        source = add_rows(
            tmp_path, "topic_records", [record(offset) for offset in offsets]
        )
        await_termination(
            topic_landing.consume_from_latest(spark, source, *folders, interval=DRAIN)
        )
    consumed = topic_landing.read_consumed_records(spark, folders[0])
    assert_rows(consumed.select("msg_offset"), [(6,), (7,)])


def test_text_files_are_ingested_on_arrival(spark, tmp_path, folders):
    def write_and_ingest_file(name, lines, mtime):
        write_text(tmp_path, name, lines)
        os.utime(tmp_path / name, (mtime, mtime))
        (tmp_path / name).rename(tmp_path / "watched" / name)
        query.processAllAvailable()

    (tmp_path / "watched").mkdir()
    query = logs.count_first_tokens(
        spark, str(tmp_path / "watched"), *folders, interval=1
    )
    try:
        write_and_ingest_file("b.log", ["INFO a", "INFO", " x", ""], 30 * 86_400 + 19)
        write_and_ingest_file("a.log", ["INFO a month late"], 5)
    finally:
        query.stop()
    late_window = datetime(1970, 1, 1)
    on_time_window = datetime(1970, 1, 31, 0, 0, 10)
    assert_rows(
        logs.read_first_token_counts(spark, folders[0]),
        [
            (on_time_window, "INFO", 2),
            (on_time_window, "", 2),
            (late_window, "INFO", 1),
        ],
    )


def test_state_is_updated_only_for_tokens_in_batch(spark, tmp_path, folders):
    for lines in (
        ["a", "a", "b", "b", *map(str, range(5000))],
        ["4999", "4999", "new"],
    ):
        source = add_lines(tmp_path, "log_lines", lines)
        query = logs.rank_first_tokens(spark, source, *folders, interval=DRAIN, limit=2)
        await_termination(query)
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (2, 5003)
    assert "rocksdbPutCount" in state.customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    top_tokens = logs.read_leading_tokens(spark, folders[0])
    assert_rows(top_tokens, [(1, "4999", 3, NOON), (2, "a", 2, NOON)])


def test_hourly_state_stays_bounded_as_token_cardinality_grows(
    spark, tmp_path, folders
):
    for start in (0, 100_000):
        source = add_lines(
            tmp_path, "log_lines", map(str, range(start, start + 200_000))
        )
        await_termination(
            logs.estimate_distinct_tokens(spark, source, *folders, interval=DRAIN)
        )
    (row,) = logs.distinct_token_table(spark, folders[0]).read().collect()
    assert row.line_count == 400_000 and row.distinct_tokens == pytest.approx(
        300_000, rel=0.05
    )
    state_files = tmp_path.glob("checkpoint/state/**/*.delta")
    assert sum(file.stat().st_size for file in state_files) < 50_000


def test_census_scoring_returns_one_row_per_nonblank_streamed_line(spark, data_dir):
    rows = queries.census_scoring(spark, data_dir).toPandas()
    streamed_sql = (
        "FROM census_lines WHERE file_name NOT LIKE 'base%' AND trim(line, ' ') <> ''"
    )
    assert sorted(rows.line_id) == sorted(
        run_sql(streamed_sql, data_dir)["line_id"].to_pylist()
    )
    assert ((rows.status == "incomplete") == rows.probability.isna()).all()
    assert (rows.label.isna() == rows.probability.isna()).all()
    means = rows.groupby("label").probability.mean()
    assert means[1] > means[0]


def test_score_is_independent_of_label_and_batch(spark, small_dir, tmp_path, folders):
    model_dir = str(tmp_path / "model")
    train_income_model(spark, table_path(small_dir, "census_lines"), model_dir)
    for i, label in enumerate(["<=50K", ">50K"]):
        lines = [
            f"50, new, 1, new, 12, new, new, new, new, new, 0, 0, 40, new, {label}",
            "50",
            "",
        ]
        source = write_text(tmp_path / "watched", f"{i}.csv", lines)
        await_termination(
            scoring.score_census_files(
                spark, source, model_dir, *folders, interval=DRAIN
            )
        )
    rows = scoring.read_scores(spark, folders[0]).toPandas()
    assert sorted(rows.status) == ["incomplete", "incomplete", "scored", "scored"]
    assert set(rows.label.dropna()) == {0, 1} and rows.probability.nunique() == 1


def test_census_probabilities_are_null_without_valid_training_rows(spark, tmp_path):
    lines = ["50, w, 1, e, 12, m, o, r, w, s, 0, 0, 40, c, >50K", "50", ""]
    add_lines(tmp_path, "census_lines", lines, "followup.csv")
    scores = queries.census_scoring(spark, str(tmp_path))
    assert_rows(scores, [(0, "scored", 1.0, None), (1, "incomplete", None, None)])


def test_archive_preserves_leading_byte_order_mark(spark, tmp_path):
    add_rows(
        tmp_path, "topic_records", [record(offset, "\ufeffx") for offset in range(3)]
    )
    assert_rows(queries.topic_archive(spark, str(tmp_path)), [("\ufeffx", 3)])


def test_late_event_merges_two_existing_sessions(spark, tmp_path, folders):
    gap = timedelta(minutes=7)
    epsilon = timedelta(microseconds=1)
    # These timestamps run into a DST gap in the test time zone, which must not affect the result.
    start = datetime(2024, 3, 10, 1, 55)

    def sessionize(*timestamps, gap_seconds=420):
        source = add_rows(
            tmp_path,
            "event_docs",
            [make_event_row(1, "u", happened=ts) for ts in timestamps],
        )
        await_termination(
            sessions.track_sessions(spark, source, *folders, gap_seconds, DRAIN)
        )
        return sessions.read_sessions(spark, folders[0]).drop(
            "login_user_id", "goods_clicks"
        )

    timestamps = start, start + 2 * gap, start + 3 * gap + epsilon
    assert_rows(sessionize(*timestamps, None), [(ts, ts, 1) for ts in timestamps])
    assert_rows(
        sessionize(start + gap),
        [(*timestamps[:2], 3), (timestamps[2], timestamps[2], 1)],
    )
    with pytest.raises(ValueError):
        sessionize(start, gap_seconds=60)
