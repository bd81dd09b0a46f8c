from clickmill.plans.people import queries
from clickmill.plans.people.jobs import publish_age_report
from clickmill.storage.versions import read_published_table
from tests.support import add_lines, assert_rows, write_text

# The person records and malformed lines are synthetic test data.
LINES = [
    '{"name":"Ana","age":30,"height":170,"tags":[1],"home":{},"none":null}',
    '{"name":"\\u0041na","age":30,"height":1.5e2,"Age":true}',
    '{"name":"","age":9223372036854775807,"height":99999999999999999999}',
    '{"name":7,"age":"30"}',
    '{"age":1,"age":-1}',
    '[{"age":5},{"age":6}]',
    '{"name":"cut',
    "   ",
]


def test_age_report_reads_raw_files_and_overwrites_on_rerun(spark, tmp_path):
    source = write_text(tmp_path / "in", "people.json", LINES)
    target = str(tmp_path / "out")
    for _ in range(2):
        report = publish_age_report(spark, source, target)
        published_df = read_published_table(spark, target, "age_counts", "json")
        assert_rows(published_df, [(30, 2), (2**63 - 1, 1), (-1, 1), (None, 3)])
    assert_rows(
        report.schema,
        [
            ("name", "string", 4, 4),
            ("age", "string", 5, 5),
            ("Age", "boolean", 1, 1),
            ("height", "double", 3, 3),
            ("tags", "array", 1, 1),
            ("home", "struct", 1, 1),
            ("none", "string", 1, 0),
            ("_corrupt_record", "string", 2, 2),
        ],
    )


def test_age_next_year_is_null_on_bigint_overflow(spark, tmp_path):
    add_lines(tmp_path, "people_lines", LINES)
    assert_rows(
        queries.age_next_year(spark, str(tmp_path)).drop("line_id"),
        [("Ana", 31), ("Ana", 31), ("", None), (None, 0), *[(None, None)] * 3],
    )


def test_empty_json_object_counts_as_record_but_adds_no_schema_field(spark, tmp_path):
    source = write_text(tmp_path / "in", "people.json", ["{}", '{"":1,"age":2}'])
    report = publish_age_report(spark, source, str(tmp_path / "out"))
    assert_rows(report.age_counts, [(None, 1), (2, 1)])
    assert_rows(report.schema, [("", "bigint", 1, 1), ("age", "bigint", 1, 1)])
