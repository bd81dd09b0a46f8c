"""Entry points that run the people jobs on the ``people_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_add

from clickmill.plans.people.jobs import infer_schema, parse_people, publish_age_report
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import table_path
from clickmill.storage.workspace import make_scratch_path


def _source_path(data_dir: str) -> str:
    return table_path(data_dir, "people_lines")


def age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of people by age as JSON and return the counts, including null ages."""
    return publish_age_report(
        spark, _source_path(data_dir), make_scratch_path(spark, "ages")
    ).age_counts


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names deduplicated by exact match; a missing name is returned as null."""
    return (
        parse_people(read_lines(spark, _source_path(data_dir)))
        .select("name")
        .distinct()
    )


def age_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's name and age plus one (null if age is missing or on 64-bit overflow)."""
    people = parse_people(read_lines(spark, _source_path(data_dir)))
    return people.select("line_id", "name", try_add("age", lit(1)).alias("next_age"))


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type across all lines, with occurrence and non-null counts."""
    return infer_schema(read_lines(spark, _source_path(data_dir)))
