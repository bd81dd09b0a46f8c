"""Data quality audits for census files: missing values, value distributions and drift."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from clickmill.functions.columns import sum_where
from clickmill.plans.census.cleaning import (
    CATEGORICAL_FIELDS,
    FIELD_TYPES,
    NUMERIC_FIELDS,
    WEIGHT_FIELD,
    clean_rows,
    missing_count,
    parse_lines,
)
from clickmill.plans.census.features import is_base_file
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import checkpoint_with_aggregates

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


class CensusAudit(NamedTuple):
    """The audit tables, read back after publishing."""

    missing_values: DataFrame
    label_spellings: DataFrame
    bin_edges: DataFrame
    drift: DataFrame


def count_missing_values(lines: DataFrame) -> DataFrame:
    """Count how often each field is null and how often it is the only missing required field."""
    nulls = array(*map(isnull, FIELD_TYPES)).alias("gaps")
    patterns = (
        parse_lines(lines)
        .groupBy(nulls, (missing_count() == 1).alias("lacks_one"))
        .count()
    )
    # A zero-count placeholder keeps every field in the result even when the input is empty.
    placeholder = [([False] * len(FIELD_TYPES), False, 0)]
    patterns = patterns.union(
        create_local_dataframe(lines.sparkSession, placeholder, patterns.schema.toDDL())
    )
    fields = explode(map_from_arrays(lit(list(FIELD_TYPES)), "gaps")).alias(
        "field", "gap"
    )
    is_sole_cause = col("gap") & col("lacks_one") & (col("field") != WEIGHT_FIELD)
    return (
        patterns.select("*", fields)
        .groupBy("field")
        .agg(
            F.sum("count").alias("line_count"),
            sum_where(col("gap"), "count").alias("missing_count"),
            sum_where(is_sole_cause, "count").alias("sole_cause"),
        )
    )


def audit_labels(df: DataFrame) -> DataFrame:
    """Count rows per label spelling, flagging low-income labels encoded as 1 as ``suspect``."""
    counts = df.groupBy("label_text", "label").agg(count("*").alias("row_count"))
    spellings, (total,) = checkpoint_with_aggregates(counts, F.sum("row_count"))
    return spellings.withColumns(
        {
            "row_share": col("row_count") / total,
            "suspect": (col("label") == 1) & col("label_text").startswith("<="),
        }
    )


def estimate_bin_edges(df: DataFrame, num_bins: int = 32) -> DataFrame:
    """Estimate equal-frequency bin edges for each numeric field."""
    quantiles = [i / num_bins for i in range(1, num_bins)]
    field_stats = (
        df.unpivot([], list(NUMERIC_FIELDS), "field", "value")
        .groupBy("field")
        .agg(
            percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias("edges"),
            count("*").alias("row_count"),
        )
    )
    edges = field_stats.select("*", posexplode("edges").alias("position", "edge"))
    return edges.select(
        "field", (col("position") + 1).alias("edge_no"), "edge", "row_count"
    )


def _truncate_to_leading_digit(field: str) -> Column:
    number = col(field).cast("bigint")
    magnitude = F.pow(10, length(F.abs(number)) - 1).cast("bigint")
    return (number - number % magnitude).cast("string").alias(field)


def measure_drift(df: DataFrame) -> DataFrame:
    """Measure distribution drift from the base files to later files for each feature and the label.

    ``distance`` is the total variation distance, or null if either dataset is empty. Numeric
    values are bucketed by truncating to the leading digit, so 37 becomes 30 and 450 becomes 400.
    """
    columns = [
        *map(_truncate_to_leading_digit, (*NUMERIC_FIELDS, "label")),
        *CATEGORICAL_FIELDS,
    ]
    is_base = col("is_base")
    counts, totals = checkpoint_with_aggregates(
        df.select(is_base_file().alias("is_base"), *columns)
        .unpivot("is_base", None, "field", "value")
        .groupBy("field", "value")
        .agg(count_if(is_base).alias("base"), count_if(~is_base).alias("later")),
        F.sum("base"),
        F.sum("later"),
    )
    base_count, later_count = (lit(total // len(columns)) for total in totals)
    freq_delta = try_divide("later", later_count) - try_divide("base", base_count)
    max_increase_value = F.min(when(freq_delta > 0, struct(-freq_delta, "value")))[
        "value"
    ]
    is_new = col("base") == 0
    return counts.groupBy("field").agg(
        (F.sum(F.abs(freq_delta)) / 2).alias("distance"),
        max_increase_value.alias("most_grown_value"),
        count_if(is_new).alias("new_values"),
        sum_where(is_new, "later").alias("rows_with_new_value"),
    )


def audit_census_files(spark: SparkSession, source: str, target: str) -> CensusAudit:
    """Publish the missing values, label spellings, numeric bins and drift of census CSV files."""
    lines = read_lines(spark, source)
    clean_df = clean_rows(lines)
    tables = CensusAudit(
        count_missing_values(lines),
        audit_labels(clean_df),
        estimate_bin_edges(clean_df),
        measure_drift(clean_df),
    )
    return CensusAudit(**publish_tables(spark, target, tables._asdict()))
