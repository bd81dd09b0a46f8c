"""Parse headerless census CSV with a declared schema and drop incomplete rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, get, isnull, lit, split, trim, when

from clickmill.functions.columns import with_columns_once
from clickmill.functions.text import is_blank, to_integer

# Field names and SQL types, in CSV column order.
FIELD_TYPES = {
    "age": "int",
    "workclass": "string",
    "fnlwgt": "int",
    "education": "string",
    "education_num": "int",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "int",
    "capital_loss": "int",
    "hours_per_week": "int",
    "native_country": "string",
    "label": "string",
}
NULL_TOKEN = "?"
LOW_INCOME = "<=50K"

# The sampling weight does not describe the person, so it is not a feature and may be null.
WEIGHT_FIELD = "fnlwgt"
FEATURE_FIELDS = tuple(
    field for field in FIELD_TYPES if field not in (WEIGHT_FIELD, "label")
)
NUMERIC_FIELDS = tuple(field for field in FEATURE_FIELDS if FIELD_TYPES[field] == "int")
CATEGORICAL_FIELDS = tuple(
    field for field in FEATURE_FIELDS if field not in NUMERIC_FIELDS
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line, adding the fifteen typed columns.

    Fields are assumed to be unquoted and are trimmed of spaces and tabs. Values that are missing,
    empty, ``?`` or invalid for their type become null. Extra fields are ignored.
    """

    def parse_field(text: Column, sql_type: str) -> Column:
        return (
            to_integer(text)
            if sql_type == "int"
            else when(~text.isin("", NULL_TOKEN), text)
        )

    def trim_field(text: Column) -> Column:
        # Trimming a set of characters costs several times as much as trimming spaces.
        return when(col("_has_tab"), btrim(text, lit(" \t"))).otherwise(trim(text))

    temp_cols = {"_fields": split("line", ","), "_has_tab": col("line").contains("\t")}
    # Trim in a separate projection to keep the generated code small enough for the JVM to compile.
    trimmed = {
        f"_{name}": trim_field(get("_fields", i)) for i, name in enumerate(FIELD_TYPES)
    }
    split_df = lines.where(~is_blank(col("line"))).withColumns(temp_cols)
    fields = {
        name: parse_field(col(f"_{name}"), dtype) for name, dtype in FIELD_TYPES.items()
    }
    return with_columns_once(split_df.withColumns(trimmed), fields).drop(
        *temp_cols, *trimmed
    )


def missing_count() -> Column:
    """Count the required fields that are null in a parsed row."""
    null_flags = (isnull(field).cast("int") for field in (*FEATURE_FIELDS, "label"))
    return reduce(operator.add, null_flags)


def encode_income_label(label_text: Column) -> Column:
    """Encode an exact match of ``<=50K`` as 0 and any other value as 1."""
    return when(label_text == LOW_INCOME, 0).otherwise(1)


def clean_rows(lines: DataFrame) -> DataFrame:
    """Return complete rows with their features, binary ``label`` and original ``label_text``."""
    complete_df = parse_lines(lines).where(missing_count() == 0)
    return complete_df.select(
        "line_id",
        "file_name",
        *FEATURE_FIELDS,
        col("label").alias("label_text"),
        encode_income_label(col("label")).alias("label"),
    )
