"""Encode numeric and categorical columns as one sparse vector.

Numeric columns occupy the first slots (vector indices), followed by one block per categorical
column with a slot per value, in code point order. The dictionary is a DataFrame, so it scales to
any cardinality.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    from_json,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from clickmill.functions.columns import with_columns_once
from clickmill.functions.vectors import sparse_vector
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordering import number_rows
from clickmill.operators.sizing import Sized

# Sentinel for null, since Spark supports codegen for array_remove but not for array_compact.
_UNSEEN_SLOT = -1

# A dictionary of a few hundred values is inlined as a map literal to avoid a join per column.
# Spark's map lookup is a linear scan, so larger dictionaries are joined instead.
_INLINE_BYTES = 32 << 10


@dataclass(frozen=True)
class SlotLayout:
    """The ordered input columns of the feature vector."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def fit(self, df: DataFrame, *aggregates: Column) -> "SlotEncoder":
        """Assign a slot to each distinct category, in one pass for all columns.

        ``aggregates`` are computed per category and stored in the dictionary.
        """
        exploded = df.select(
            "*", posexplode(array(*self.categorical)).alias("block", "category")
        )
        entries = exploded.groupBy("block", "category").agg(
            count("*").alias("row_count"), *aggregates
        )
        with_field = entries.withColumn(
            "field", lit(list(self.categorical))[col("block")]
        )
        indexed = number_rows(
            with_field, ["block", "category"], "slot", start=len(self.numeric)
        )
        return SlotEncoder(
            self, indexed.select("field", "category", "slot", *entries.columns[2:])
        )


@dataclass(frozen=True)
class SlotEncoder:
    """A fitted encoder whose dictionary maps each ``field`` and ``category`` to a ``slot``."""

    layout: SlotLayout
    dictionary: Sized

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return len(self.layout.numeric) + self.dictionary.rows

    def encode(self, df: DataFrame, mark_with_position: bool = False) -> DataFrame:
        """Add the sparse vector ``features``, its ascending ``slots`` and their ``slot_values``.

        Categories missing from the dictionary set no slot and are counted in ``unseen``. Known
        categories are encoded as 1 or, with ``mark_with_position``, as their column's position
        among all encoded columns.
        """
        numeric = self.layout.numeric
        categorical = self.layout.categorical
        slot_columns = [f"_slot_of_{field}" for field in categorical]
        slots = (coalesce(slot, lit(_UNSEEN_SLOT)).cast("int") for slot in slot_columns)
        slot_values = (
            when(isnull(slot), _UNSEEN_SLOT).otherwise(
                position if mark_with_position else 1
            )
            for position, slot in enumerate(slot_columns, start=len(numeric))
        )
        arrays = {
            "slots": concat(lit(list(range(len(numeric)))), _drop_unseen_slots(slots)),
            "slot_values": concat(array(*numeric), _drop_unseen_slots(slot_values)),
        }
        encoded = with_columns_once(
            self._look_up(df, dict(zip(categorical, slot_columns))), arrays
        )
        return encoded.drop(*slot_columns).withColumns(
            {
                "features": sparse_vector(self.width, col("slots"), col("slot_values")),
                "slot_values": col("slot_values").cast("array<double>"),
                "unseen": len(numeric) + len(categorical) - size("slots"),
            }
        )

    def _look_up(self, df: DataFrame, slot_columns: Mapping[str, str]) -> DataFrame:
        """Add a slot column for each field, which is null for unseen categories."""
        if self.dictionary.fits_broadcast and self.dictionary.bytes <= _INLINE_BYTES:
            return df.withColumns(
                {
                    slot: self._inline[field][col(field)]
                    for field, slot in slot_columns.items()
                }
            )
        lookup_tables = {
            field: self.dictionary.where(col("field") == field).select(
                **{field: "category", slot: "slot"}
            )
            for field, slot in slot_columns.items()
        }
        return lookup_join(df, lookup_tables, "left")

    @cached_property
    def _inline(self) -> dict[str, Column]:
        """A category-to-slot map literal per field, for dictionaries small enough to inline."""
        slot_maps = {field: {} for field in self.layout.categorical}
        for entry in self.dictionary.frame.collect():
            slot_maps[entry.field][entry.category] = entry.slot
        return {
            field: from_json(lit(json.dumps(slot_map)), "map<string, bigint>")
            for field, slot_map in slot_maps.items()
        }


def _drop_unseen_slots(entries: Iterable[Column]) -> Column:
    return array_remove(array(*entries), _UNSEEN_SLOT)
