from datetime import datetime

import pytest

from clickmill.plans.exports.column_types import infer_types_by_file
from clickmill.plans.exports.jobs import load_exports, report_on_exports
from clickmill.sources.exports import EXPORT_FIELDS, read_export_records
from clickmill.storage.versions import read_published_table
from tests.support import assert_rows, write_text

HEADER = ",".join(EXPORT_FIELDS)
VIDEO_CSV_LINE = '2024-02-01 10:00:00,007,ugc_video,"{\\"commodity_no\\":\\"G1\\"}"'
PARSED_VIDEO_ROW = (
    datetime(2024, 2, 1, 10),
    "007",
    "ugc_video",
    '{"commodity_no":"G1"}',
)


@pytest.fixture
def source(tmp_path):
    write_text(tmp_path / "in", "a.csv", [HEADER, VIDEO_CSV_LINE])
    write_text(tmp_path / "in", "only-header.csv", [HEADER])
    return write_text(
        tmp_path / "in", "b.csv", [HEADER, ",4294967296,open,7", *["1.5,,open"] * 10]
    )


def test_report_aggregates_all_files_in_directory(spark, source, tmp_path):
    report = report_on_exports(spark, source, str(tmp_path / "out"), top=2)
    assert_rows(
        report.summary,
        [
            ("top_users", 1, None, 10),
            ("top_users", 2, "007", 1),
            ("top_events", 1, "open", 11),
            ("top_events", 2, "ugc_video", 1),
            ("heavy_users", 1, None, 1),
            ("video_events", 1, None, 1),
        ],
    )
    assert_rows(
        report.column_types,
        zip(EXPORT_FIELDS, ["string", "bigint", "string", "string"]),
    )
    assert_rows(report.video_events.drop("line_id"), [PARSED_VIDEO_ROW])


def test_types_are_inferred_per_file(spark, source):
    types_df = infer_types_by_file(read_export_records(spark, source)).where(
        "field != 'eventName'"
    )
    assert_rows(
        types_df,
        [
            ("a.csv", "time", 1, "timestamp", "string"),
            ("b.csv", "time", 10, "double", "string"),
            ("a.csv", "loginUserId", 1, "int", "bigint"),
            ("b.csv", "loginUserId", 1, "bigint", "bigint"),
            ("a.csv", "eventVariable", 1, "string", "string"),
            ("b.csv", "eventVariable", 1, "int", "string"),
        ],
    )


def test_load_exports_is_idempotent(spark, source, tmp_path):
    expected = [(*PARSED_VIDEO_ROW, "G1"), (None, "4294967296", "open", "7", None)]
    for _ in range(2):
        load_exports(spark, source, str(tmp_path / "out"))
        events_df = read_published_table(spark, str(tmp_path / "out"), "events").drop(
            "line_id"
        )
        assert_rows(events_df, expected + [(None, None, "open", None, None)] * 10)
