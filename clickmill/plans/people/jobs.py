"""Parse person records from JSON Lines, infer their schema and publish counts by age."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    every,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from clickmill.functions.columns import sum_where
from clickmill.functions.json_values import (
    get_top_level_fields,
    get_integer_field,
    get_string_field,
    json_type,
    with_json,
)
from clickmill.functions.text import is_blank
from clickmill.sources.lines import read_lines
from clickmill.storage.versions import publish_at_fixed_path, publish_tables
from clickmill.storage.workspace import checkpoint

CORRUPT_FIELD = "_corrupt_record"


class AgeReport(NamedTuple):
    """Published age counts and inferred schema, read back from storage."""

    age_counts: DataFrame
    schema: DataFrame


def _parse_documents(lines: DataFrame) -> DataFrame:
    return with_json(lines.where(~is_blank(col("line"))), col("line"), "document")


def _extract_age() -> Column:
    return get_integer_field(col("document"), "age").alias("age")


def parse_people(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``name`` and ``age`` for each non-blank line; missing values are null."""
    name = get_string_field(col("document"), "name").alias("name")
    return _parse_documents(lines).select("line_id", name, _extract_age())


def _count_field_types_by_age(lines: DataFrame) -> DataFrame:
    """Count field occurrences (``members``) by age, field name and JSON type.

    Each line counts once in ``people``: under its first field, or a null field if it has none.
    """
    corrupt_record = create_map(lit(CORRUPT_FIELD), lit("").cast("variant"))
    fields = coalesce(get_top_level_fields(col("document")), corrupt_record)
    return (
        _parse_documents(lines)
        .select(_extract_age(), fields.alias("members"))
        .select("age", posexplode_outer("members").alias("position", "field", "value"))
        .groupBy("age", "field", json_type(col("value")).alias("kind"))
        .agg(
            count("field").alias("members"),
            count_if(coalesce("position", lit(0)) == 0).alias("people"),
        )
    )


def _infer_schema_from_counts(type_counts: DataFrame) -> DataFrame:
    value_type = col("kind")
    inferred_type = (
        when(F.min(value_type) == F.max(value_type), F.min(value_type))
        .when(every(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    fields = type_counts.where(isnotnull("field")).groupBy("field")
    return fields.agg(
        inferred_type.alias("inferred_type"),
        F.sum("members").alias("present"),
        sum_where(value_type.isNotNull(), "members").alias("filled"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer each top-level field's type across all lines, with occurrence and non-null counts.

    Mixed numeric types widen to double; any other mix falls back to string. A line that is not a
    JSON object is treated as a record with the single string field ``_corrupt_record``.
    """
    return _infer_schema_from_counts(_count_field_types_by_age(lines))


def publish_age_report(spark: SparkSession, source: str, target: str) -> AgeReport:
    """Count the people in JSON Lines files by age and publish the counts and schema as JSON.

    The files are read once. The result becomes the current version of ``target``. The counts are
    also published to ``<target>/current`` for plain JSON readers.
    """
    type_counts = checkpoint(_count_field_types_by_age(read_lines(spark, source)))
    age_counts = type_counts.groupBy("age").agg(F.sum("people").alias("people"))
    tables = {
        "age_counts": age_counts,
        "schema": _infer_schema_from_counts(type_counts),
    }
    report = AgeReport(**publish_tables(spark, target, tables, "json"))
    publish_at_fixed_path(report.age_counts, target, "json")
    return report
