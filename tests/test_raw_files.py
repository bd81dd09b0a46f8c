"""Jobs produce the same results from raw files as from the corresponding landing tables."""

import json
import os
from datetime import UTC

import pytest

from clickmill.plans.census import sql as census_sql
from clickmill.plans.census.features import encode_later_files, save_base_dictionary
from clickmill.plans.exports import sql as exports_sql
from clickmill.plans.exports.jobs import load_exports, report_on_exports
from clickmill.plans.goods import sql as goods_sql
from clickmill.plans.goods.clicks import combine_ratings
from clickmill.plans.movies import sql as movies_sql
from clickmill.plans.movies.loading import load_flawless_files
from clickmill.plans.people import sql as people_sql
from clickmill.plans.people.jobs import publish_age_report
from clickmill.streaming import sql as streams_sql
from clickmill.streaming.logs import count_first_tokens, read_first_token_counts
from clickmill.streaming.runner import DRAIN, await_termination
from tests.support import assert_rows, assert_same_rows, run_sql, write_text


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def files_of(data_dir, tmp_path):
    def write_raw_files(table_name, file_name_expr="file_name"):
        lines_sql = f"SELECT {file_name_expr} AS name, list(line ORDER BY line_id) AS lines FROM {table_name}"
        for row in run_sql(f"{lines_sql} GROUP BY ALL", data_dir).to_pylist():
            write_text(tmp_path / table_name, row["name"], row["lines"])
        return str(tmp_path / table_name)

    return write_raw_files


def test_age_report_from_json_lines(spark, data_dir, files_of, target):
    report = publish_age_report(
        spark, files_of("people_lines", "'people.json'"), target
    )
    assert_same_rows(report.age_counts, run_sql(people_sql.PEOPLE_BY_AGE, data_dir))
    assert_same_rows(report.schema, run_sql(people_sql.MEMBER_TYPES, data_dir))


def test_csv_exports(spark, data_dir, files_of, target):
    source = files_of("export_lines")
    summary_df = report_on_exports(spark, source, target).summary
    assert_same_rows(summary_df, run_sql(exports_sql.REPORT_SUMMARY, data_dir))
    expected_events = run_sql(exports_sql.TYPED_EVENTS, data_dir).drop_columns(
        "line_id"
    )
    assert_same_rows(
        load_exports(spark, source, target).drop("line_id"), expected_events
    )


def test_ratings_from_event_document_dump(spark, data_dir, files_of, tmp_path):
    documents = run_sql(
        "SELECT login_user_id AS loginUserId, event_name AS eventName, "
        "event_variable AS eventVariable FROM event_docs",
        data_dir,
    )
    dump_dir = write_text(
        tmp_path / "dump", "events.json", map(json.dumps, documents.to_pylist())
    )
    ratings_df = combine_ratings(spark, files_of("export_lines"), dump_dir)
    assert_same_rows(ratings_df, run_sql(goods_sql.RATINGS_FROM_BOTH_SOURCES, data_dir))


def test_rating_files(spark, data_dir, files_of, target):
    expected = run_sql(movies_sql.FILE_LOAD_OUTCOMES, data_dir).drop_columns(
        "first_bad_line_id"
    )
    outcomes_df = load_flawless_files(spark, files_of("rating_lines"), target)
    assert_same_rows(outcomes_df.drop("first_bad_line_id"), expected)


def test_files_with_same_name_in_different_subfolders_load_separately(
    spark, tmp_path, target
):
    for day in ("monday", "tuesday"):
        write_text(tmp_path / "the files" / day, "part-0.txt", ["1::1::1::1"])
        outcomes_df = load_flawless_files(spark, f"{tmp_path}/the files/*", target)
    assert_rows(
        outcomes_df.select("file_name", "loaded_rows"),
        [("monday/part-0.txt", 1), ("tuesday/part-0.txt", 1)],
    )


def test_census_files(spark, data_dir, files_of, target):
    source = f"{files_of('census_lines')}/*.csv"
    save_base_dictionary(spark, source, target)
    expected = run_sql(census_sql.ENCODED_LATER_FILES, data_dir).drop_columns("line_id")
    encoded_df = encode_later_files(spark, source, target)
    assert_same_rows(encoded_df.select(expected.column_names), expected)


def test_token_counts_from_log_file_stream(spark, data_dir, files_of, target, tmp_path):
    source = files_of("log_lines")
    arrival_times = run_sql(
        "SELECT DISTINCT file_name, arrived_at FROM log_lines", data_dir
    )
    for row in arrival_times.to_pylist():
        mtime = row["arrived_at"].replace(tzinfo=UTC).timestamp()
        os.utime(f"{source}/{row['file_name']}", (mtime, mtime))
    await_termination(
        count_first_tokens(spark, source, target, str(tmp_path / "checkpoint"), DRAIN)
    )
    expected = run_sql(streams_sql.FIRST_TOKENS_PER_PERIOD, data_dir)
    assert_same_rows(read_first_token_counts(spark, target), expected)
