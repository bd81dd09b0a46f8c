import itertools
import os
import random
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import DataSource, DataSourceReader

from clickmill.sources.documents import read_event_documents
from clickmill.sources.exports import EXPORT_FIELDS, read_export_records
from clickmill.sources.lines import read_lines
from clickmill.sources.streams import from_kafka, kafka_options
from clickmill.sources.tables import create_local_dataframe
from tests.support import add_lines, assert_rows, get_physical_plan, write_text

HEADER = ",".join(EXPORT_FIELDS)
CSV_FIELD_PATTERN = re.compile(r'(?:"((?:\\["\\]|[^"])*+)"?|([^,]*))(,|$)')


def split_record(line):
    """Parse the first four CSV fields; return None if text follows a closing quote (undefined)."""
    fields, position, separator = [], 0, ","
    while separator:
        match = CSV_FIELD_PATTERN.match(line, position)
        quoted, unquoted, separator = match.groups()
        if unquoted and unquoted.startswith('"'):
            return None
        fields.append(
            (unquoted if quoted is None else re.sub(r'\\(["\\])', r"\1", quoted))
            or None
        )
        position = match.end()
    return (*fields, None, None, None)[:4]


def test_short_csv_lines_match_reference_parser(spark, tmp_path):
    candidates = (
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\\ ', repeat=n)
    )
    lines = [line for line in candidates if split_record(line)]
    records = read_export_records(
        spark, add_lines(tmp_path, "export_lines", [HEADER, *lines])
    )
    expected = [
        (i, *split_record(line)) for i, line in enumerate(lines, 1) if line.strip()
    ]
    assert_rows(records.drop("file_name"), expected)
    csv_records = read_export_records(
        spark, write_text(tmp_path / "in", "a.csv", [HEADER, *lines])
    )
    assert_rows(csv_records.select(*EXPORT_FIELDS), [row[1:] for row in expected])


def test_special_characters_are_parsed_literally(spark, tmp_path):
    candidates = itertools.product('a,"#\t\r\0\ufeff\u2028🙂', repeat=4)
    lines = [line for line in map("".join, candidates) if split_record(line)]
    records = read_export_records(
        spark, add_lines(tmp_path, "export_lines", [HEADER, *lines])
    )
    expected = [(i, *split_record(line)) for i, line in enumerate(lines, 1)]
    assert_rows(records.drop("file_name"), expected)


def test_very_wide_line_keeps_first_four_fields(spark, tmp_path):
    lines = [HEADER, "t,u,e,v" + ",x" * 600_000]
    records = read_export_records(spark, add_lines(tmp_path, "export_lines", lines))
    assert_rows(records.select(*EXPORT_FIELDS), [("t", "u", "e", "v")])


def test_oversized_line_is_truncated_only_outside_quotes(spark, tmp_path):
    prefixes = map("".join, itertools.product('a,"\\', repeat=4))
    lines = [line for prefix in prefixes if split_record(line := prefix + "," * 21_000)]
    lines.append('t,u,e,"' + '\\",' * 100_000 + '",extra')
    records = read_export_records(
        spark, add_lines(tmp_path, "export_lines", [HEADER, *lines])
    )
    expected = [(i, *split_record(line)) for i, line in enumerate(lines, 1)]
    assert_rows(records.drop("file_name"), expected)


def test_header_is_skipped_once_per_csv_file(spark, tmp_path):
    write_text(
        tmp_path, "a.csv", [HEADER, 't,007,e,"{\\"k\\":\\"a,b\\"}",extra', "", HEADER]
    )
    write_text(tmp_path, "b.csv", ["other,header", "  ", "#t, u"])
    assert_rows(
        read_export_records(spark, str(tmp_path)).drop("line_id"),
        [
            ("a.csv", "t", "007", "e", '{"k":"a,b"}'),
            ("a.csv", *EXPORT_FIELDS),
            ("b.csv", "#t", " u", None, None),
        ],
    )


def test_event_name_filter_matches_only_name_field(spark, tmp_path):
    lines = [
        HEADER,
        '1,u,"say \\"hi\\""',
        '2,u,say "hi"',
        '3,say "hi",other',
        '4,u,say "hi"!',
    ]
    csv_dir = write_text(tmp_path / "files", "a.csv", lines)
    for source in (csv_dir, add_lines(tmp_path, "export_lines", lines)):
        assert_rows(
            read_export_records(spark, source, 'say "hi"').select("time"),
            [("1",), ("2",)],
        )


def test_read_lines_assigns_unique_ids_across_files(spark, tmp_path):
    write_text(tmp_path, "a.txt", ["x", "", "x"])
    lines = read_lines(spark, write_text(tmp_path, "b.txt", ["x"]))
    assert_rows(
        lines.drop("line_id"),
        [("a.txt", "x"), ("a.txt", ""), ("a.txt", "x"), ("b.txt", "x")],
    )
    assert lines.select("line_id").distinct().count() == 4


def test_read_lines_repartitions_only_single_unsplittable_file(spark, tmp_path):
    rng = random.Random(1)
    folder = tmp_path / "lines.parquet"
    lines = {
        "line_id": range(4000),
        "line": [rng.randbytes(500).hex() for _ in range(4000)],
    }
    folder.mkdir()
    pq.write_table(pa.table(lines), folder / "lone.parquet")
    df = read_lines(spark, str(folder / "lone.parquet"))
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 4000 and len(counts) == min(
        3, spark.sparkContext.defaultParallelism
    )
    pq.write_table(pa.table(lines), folder / "splittable.parquet", row_group_size=500)
    for source in (folder, folder / "splittable.parquet"):
        assert "Exchange" not in get_physical_plan(read_lines(spark, str(source)))


def test_json_dump_is_converted_to_table_schema(spark, tmp_path):
    document = (
        '{"time":"2024-03-01 10:00:00","loginUserId":"u","eventName":"e",'
        '"eventVariable":{"commodity_no":"G1","other":1}}'
    )
    write_text(tmp_path, "dump.json", [document, '{"eventName":"bare"}'])
    os.utime(tmp_path / "dump.json", (86_400, 86_400))
    event_variable = {"commodity_no": "G1", "video_no": None, "keyword": None}
    assert_rows(
        read_event_documents(spark, str(tmp_path)).drop("doc_id"),
        [
            (datetime(1970, 1, 2), datetime(2024, 3, 1, 10), "u", "e", event_variable),
            (datetime(1970, 1, 2), None, None, "bare", None),
        ],
    )


def test_mongodb_received_at_is_derived_from_object_id(spark):
    # The URI is a placeholder; the classes below stub the MongoDB connector.
    uri = "mongodb://store.example/shop.events"

    class FakeMongoReader(DataSourceReader):
        def read(self, partition):
            yield "00015180" + "ab" * 8, None, "u", "e", ("G1", None, None)
            yield "an id of the app's own", None, None, "e", None

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            assert self.options["connection.uri"] == uri
            return FakeMongoReader()

    spark.dataSource.register(FakeMongoDataSource)
    events = read_event_documents(spark, uri)
    assert_rows(
        events.select("received_at", "login_user_id", "event_variable.commodity_no"),
        [(datetime(1970, 1, 2), "u", "G1"), (None, None, None)],
    )


def test_kafka_uri_sets_bootstrap_servers_and_options():
    # The URI is a placeholder.
    uri = (
        "kafka://a.example:9092,b.example:9092?startingOffsets=latest&minPartitions=64"
    )
    options = kafka_options(uri, ["one", "two"], None)
    assert options["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    assert (options["subscribe"], options["minPartitions"]) == ("one,two", "64")
    assert options["startingOffsets"] == "latest"


def test_kafka_starting_timestamp_replaces_starting_offsets():
    options = kafka_options("kafka://a.example:9092", ["one"], datetime(1970, 1, 2))
    assert (
        options["startingTimestamp"] == "86400000" and "startingOffsets" not in options
    )


def test_kafka_records_are_converted_to_table_schema(spark):
    df = create_local_dataframe(
        spark,
        [(None, "é".encode(), "t", 3, 17, datetime(2024, 4, 1, 5, tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert_rows(from_kafka(df), [("t", 3, 17, datetime(2024, 4, 1, 5), None, "é")])
