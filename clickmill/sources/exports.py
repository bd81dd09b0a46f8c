"""Read app events from CSV exports, each with a header row."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    rtrim,
    when,
)

from clickmill.functions.columns import with_columns_once
from clickmill.functions.text import is_blank
from clickmill.sources.lines import line_source_columns, read_line_table
from clickmill.sources.tables import is_table

# The export's columns in file order.
EXPORT_FIELDS = ("time", "loginUserId", "eventName", "eventVariable")

_SCHEMA = ", ".join(f"`{field}` string" for field in EXPORT_FIELDS)

_CSV_OPTIONS = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

# The CSV parser fails on more than 20,480 fields, so lines long enough to hit that limit are
# truncated after the last expected field. Possessive quantifiers avoid a regex stack overflow.
_SAFE_LINE_BYTES = 20_000
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?!"))[^,]*+'
_LEADING_FIELDS_PATTERN = rf"(?s)\A((?:{_FIELD_PATTERN},){{{len(EXPORT_FIELDS)}}}).*"


def read_export_records(
    spark: SparkSession, source: str, event_name: str | None = None
) -> DataFrame:
    """Read records with their ``line_id`` and ``file_name`` from CSV files or a line table.

    Fields are read as strings to preserve leading zeros in codes. Empty and missing fields become
    null, extra fields are ignored, and headers and blank lines are skipped. If ``event_name`` is
    given, only matching records are returned.
    """
    lines = _read_data_lines(spark, source).where(~is_blank(col("line")))
    # Pre-filter lines before parsing. This is safe because quoting never changes word characters.
    for word in re.findall(r"\w+", event_name or ""):
        lines = lines.where(col("line").contains(word))
    records = _parse_lines(lines)
    return (
        records if event_name is None else records.where(col("eventName") == event_name)
    )


def _read_data_lines(spark: SparkSession, source: str) -> DataFrame:
    if is_table(source):
        return read_line_table(spark, source).where(col("line_no") != 1)
    # Only the CSV reader can skip each file's header. Use a delimiter that never occurs in a line
    # to read lines unsplit, so that files and tables go through the same parser.
    raw_lines = spark.read.csv(source, "line string", sep="\r", quote="", header=True)
    return raw_lines.select(*line_source_columns(spark, source), "line")


def _parse_lines(lines: DataFrame) -> DataFrame:
    truncated = regexp_replace("line", _LEADING_FIELDS_PATTERN, "$1")
    line = when(octet_length("line") > _SAFE_LINE_BYTES, truncated).otherwise(
        col("line")
    )
    # Append a newline, or the parser would drop the trailing backslash of an incomplete line.
    record = from_csv(
        concat(line, lit("\n")), _SCHEMA, {**_CSV_OPTIONS, "lineSep": "\n"}
    )
    fields = (
        nullif(rtrim(col("record")[field], lit("\n")), lit("")).alias(field)
        for field in EXPORT_FIELDS
    )
    return with_columns_once(lines, {"record": record}).select(
        "line_id", "file_name", *fields
    )
