"""A keyed Parquet table with batch upserts and incremental compaction."""

import re
from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import run_concurrently
from clickmill.sources.tables import empty_table
from clickmill.storage.folders import (
    OwnFolder,
    new_folder,
    total_bytes,
    list_visible_names,
)

_DELIVERY_SCHEMA = "delivery string"
_PART_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)")

# Retain this many directories superseded by compaction so that in-flight reads can finish.
_SUPERSEDED_FOLDERS_KEPT = 64


class _BatchRange(NamedTuple):
    """A table part: a directory with the merged changes of batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}"


def _list_batch_ranges(spark: SparkSession, path: str) -> list[_BatchRange]:
    matches = map(_PART_NAME_PATTERN.fullmatch, list_visible_names(spark, path))
    return [_BatchRange(*map(int, match.groups())) for match in matches if match]


def _select_active_ranges(parts: Sequence[_BatchRange]) -> list[_BatchRange]:
    """Return the fewest ranges that cover every batch exactly once, oldest first."""
    active_parts: list[_BatchRange] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not active_parts or part.first > active_parts[-1].last:
            active_parts.append(part)
    return active_parts


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories of an ``UpsertTable`` that have been compacted into newer ones."""
    parts = _list_batch_ranges(spark, path)
    return [
        f"{path}/{part.name}"
        for part in sorted(set(parts) - set(_select_active_ranges(parts)))
    ]


class UpsertTable:
    """A single-writer table with one row per key.

    ``merge`` reduces rows with the same key to one row and must be associative and commutative.
    Each upsert atomically adds a part directory, then compacts it with the preceding parts as long
    as each is at most twice the combined size of the newer ones. A small batch therefore never
    rewrites a large table, and both read amplification (parts merged per read) and write
    amplification (rewrites per row) grow logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._written: dict[_BatchRange, OwnFolder] = {}
        self._superseded: deque[OwnFolder] = deque()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        parts = self._parts()
        rows = self._load(parts, "rows", self._schema)
        return self._merge(rows) if len(parts) > 1 else rows

    def next_batch_id(self) -> int:
        """Return the last applied batch ID plus one, or 0 if no batch has been applied."""
        parts = self._parts()
        return parts[-1].last + 1 if parts else 0

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, skipping it if it has already been applied."""
        if batch_id >= self.next_batch_id():
            self._add_part(changes, batch_id)

    def applied_deliveries(self) -> DataFrame:
        """Return the delivery names recorded by ``upsert_deliveries`` in a ``delivery`` column."""
        return self._load(self._parts(), "deliveries", _DELIVERY_SCHEMA)

    def upsert_deliveries(self, changes: DataFrame, deliveries: DataFrame) -> None:
        """Atomically upsert changes and record the names of the deliveries they came from."""
        self._add_part(changes, self.next_batch_id(), deliveries)

    def _parts(self) -> list[_BatchRange]:
        return _select_active_ranges(_list_batch_ranges(self._spark, self._path))

    def _load(
        self, parts: Sequence[_BatchRange], table_name: str, schema: str
    ) -> DataFrame:
        if not parts:
            return empty_table(self._spark, schema)
        paths = (f"{self._path}/{part.name}/{table_name}" for part in parts)
        return self._spark.read.schema(schema).parquet(*paths)

    def _add_part(
        self, changes: DataFrame, batch_id: int, deliveries: DataFrame | None = None
    ) -> None:
        self._write(_BatchRange(batch_id, batch_id), changes, deliveries)
        to_compact = self._due_for_merging()
        if len(to_compact) == 1:
            return
        if deliveries is not None:
            deliveries = self._load(to_compact, "deliveries", _DELIVERY_SCHEMA)
        rows = self._load(to_compact, "rows", self._schema)
        self._write(_BatchRange(to_compact[-1].first, batch_id), rows, deliveries)
        self._superseded.extend(
            self._written.pop(part) for part in to_compact if part in self._written
        )
        while len(self._superseded) > _SUPERSEDED_FOLDERS_KEPT:
            self._superseded.popleft().remove()

    def _due_for_merging(self) -> list[_BatchRange]:
        """Select the latest part and similarly sized predecessors for compaction, newest first."""
        to_compact, cumulative_bytes = [], 0
        for part in reversed(self._parts()):
            part_bytes = total_bytes(self._spark, f"{self._path}/{part.name}")
            if to_compact and part_bytes > 2 * cumulative_bytes:
                break
            to_compact.append(part)
            cumulative_bytes += part_bytes
        return to_compact

    def _write(
        self, part: _BatchRange, rows: DataFrame, deliveries: DataFrame | None
    ) -> None:
        tables = {"rows": self._merge(rows), "deliveries": deliveries}
        with new_folder(self._spark, f"{self._path}/{part.name}") as folder:
            writes = (
                partial(df.write.parquet, f"{folder.path}/{name}")
                for name, df in tables.items()
                if df is not None
            )
            run_concurrently(self._spark, *writes)
        self._written[part] = folder
