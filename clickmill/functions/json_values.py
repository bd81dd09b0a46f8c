"""Strict JSON parsing with type-checked field extraction.

Spark's JSON reader coerces numbers to strings, expands arrays into rows and ignores trailing
content. Parsing to a variant preserves value types but also ignores trailing content. A *document*
is therefore represented as the variant ``[<text>, <checksum of text>]``: the checksum is the
second element only if the text is exactly one JSON value.

Spark's parser also rejects valid JSON that exceeds its size limits. Only long inputs that it
rejects go to a fallback parser without those limits; all other inputs stay in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from clickmill.functions.columns import with_columns_once
from clickmill.functions.oversized_json import MIN_OVERSIZED_LENGTH, parse_oversized

_VALUE_PATH, _CHECKSUM_PATH = "$[0]", "$[1]"

# Maps each variant base type to the type name returned by json_type.
_JSON_TYPE_NAMES = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "struct",
}


def with_json(
    df: DataFrame, text: Column, output_col: str, arrays: bool = False
) -> DataFrame:
    """Parse ``text`` into a document column that is null unless it is exactly one JSON object.

    If ``arrays`` is set, a single JSON array is also accepted. Duplicate keys keep the last value,
    which requires ``spark.sql.variant.allowDuplicateKeys``. Spark reads that setting at execution
    time, so it is enabled for the session and must stay enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid_start = text.rlike(r"\A[ \t\r\n]*" + (r"[{\[]" if arrays else r"\{"))
    checksum = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    parsed_df = df.withColumn("_framed", when(valid_start, wrapped))
    checksum_matches = try_variant_get("_framed", _CHECKSUM_PATH, "bigint") == checksum
    parsed_df = with_columns_once(
        parsed_df, {"_parsed": when(checksum_matches, col("_framed"))}
    )
    use_fallback = (
        isnull("_parsed") & (octet_length(text) >= MIN_OVERSIZED_LENGTH) & valid_start
    )
    document = coalesce(
        "_parsed", parse_oversized(when(use_fallback, make_valid_utf8(text)))
    )
    return with_columns_once(parsed_df, {output_col: document}).drop(
        "_framed", "_parsed"
    )


def may_contain_string(text: Column, value: str) -> Column:
    """Prefilter JSON without parsing: a string can only appear verbatim or with escapes."""
    return text.contains(value) | text.contains("\\")


def get_string_field(document: Column, path: str) -> Column:
    """Return the string at a dotted path, or null if it is missing or has another type."""
    # Any JSON value can be cast to string, but only strings can be cast to binary.
    return try_variant_get(document, f"{_VALUE_PATH}.{path}", "binary").cast("string")


def get_integer_field(document: Column, path: str) -> Column:
    """Return the 64-bit integer at a dotted path, or null if it is missing or has another type."""
    field = try_variant_get(document, f"{_VALUE_PATH}.{path}", "variant")
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))


def get_top_level_fields(document: Column) -> Column:
    """Return an object's top-level fields as a map from name to variant."""
    return try_variant_get(document, _VALUE_PATH, "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the type (bigint, double, string, boolean, array or struct), or null for JSON null."""
    base_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    type_map = create_map(
        *(lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair)
    )
    return try_element_at(type_map, base_type)
