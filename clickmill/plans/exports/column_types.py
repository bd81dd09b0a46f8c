"""Infer the types of string columns from all their values.

Each value maps to a bitmask of compatible types. The mask for a file or folder is the bitwise AND
of its values' masks, so partial results merge like any other aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from clickmill.functions.text import is_decimal, to_integer, to_time
from clickmill.sources.exports import EXPORT_FIELDS
from clickmill.storage.workspace import checkpoint

_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8

# Types in order of preference; string is the fallback.
_TYPE_NAMES = {
    _INT: "int",
    _BIGINT: "bigint",
    _DOUBLE: "double",
    _TIMESTAMP: "timestamp",
}


def compatible_type_mask(field: str) -> Column:
    """Aggregate a bitmask of types compatible with all non-null values; null if all are null."""
    value = col(field)
    numeric_mask = (
        when(to_integer(value).isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(to_integer(value, "bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return bit_and(
        when(is_decimal(value), numeric_mask)
        .when(to_time(value).isNotNull(), _TIMESTAMP)
        .when(value.isNotNull(), 0)
    )


def resolve_type_name(mask: Column) -> Column:
    """Return the name of the most preferred type in ``mask``, defaulting to string."""
    candidates = (
        when(mask.bitwiseAND(bit) != 0, name) for bit, name in _TYPE_NAMES.items()
    )
    return coalesce(*candidates, lit("string"))


def infer_types_by_file(records: DataFrame) -> DataFrame:
    """Infer each field's type per file and across all files."""
    stat_exprs = (
        struct(
            lit(field).alias("field"),
            count(field).alias("filled"),
            compatible_type_mask(field).alias("mask"),
        )
        for field in EXPORT_FIELDS
    )
    file_stats = records.groupBy("file_name").agg(array(*stat_exprs).alias("fields"))
    field_stats = checkpoint(file_stats.select("file_name", inline("fields")))
    folder_types = field_stats.groupBy("field").agg(
        resolve_type_name(bit_and("mask")).alias("folder_type")
    )
    # Safe to broadcast: there is only one row for each of the four fields.
    return field_stats.join(broadcast(folder_types), "field").select(
        "file_name",
        "field",
        "filled",
        resolve_type_name(col("mask")).alias("file_type"),
        "folder_type",
    )
