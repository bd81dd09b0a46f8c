"""Exactly-once merging of named deliveries, such as files or daily batches, into a table."""

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordering import number_rows
from clickmill.operators.sizing import measure
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage.upserts import UpsertTable
from clickmill.storage.workspace import checkpoint

# SQL expression that fingerprints a row's source file and changes whenever the file does.
FILE_VERSION = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class UnreadFiles(NamedTuple):
    """Source files that are new or modified since a table last ingested the source.

    ``receipts`` holds the delivery records that mark the files as processed, and ``tag`` is a
    hash identifying this exact set of files.
    """

    versions: list[str]
    receipts: DataFrame
    tag: str


def file_version_filter(versions: Iterable[str]) -> Column:
    """Build a predicate that prunes a scan to the files with these versions."""
    literals = ", ".join(f"{version}L" for version in versions)
    return expr(f"{FILE_VERSION} IN ({literals or 'NULL'})")


def find_unread_files(table: UpsertTable, source: str) -> UnreadFiles:
    """List source files that the table has not recorded as processed, without opening them."""
    applied = table.applied_deliveries()
    spark = applied.sparkSession
    listing = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    versions = listing.select(expr(FILE_VERSION).cast("string").alias("delivery"))
    unprocessed = versions.join(applied, "delivery", "left_anti")
    # Safe to collect: one value per new file, and the driver already holds the full listing.
    unread = sorted(row.delivery for row in unprocessed.collect())
    receipts = create_local_dataframe(spark, list(zip(unread)), "delivery string")
    return UnreadFiles(
        unread, receipts, hashlib.sha256(repr(unread).encode()).hexdigest()[:16]
    )


def merge_deliveries(
    table: UpsertTable,
    changes: DataFrame,
    steps: int,
    receipts: DataFrame | None = None,
) -> None:
    """Upsert the rows of every ``delivery`` that has not been applied to the table yet.

    The backlog is merged in name order, in at most ``steps`` upserts. Each commits independently,
    so the next run resumes where a failed one stopped. The last also records the ``receipts``.
    """
    applied = measure(table.applied_deliveries())
    new_changes = checkpoint(lookup_join(changes, {"delivery": applied}, "left_anti"))
    pending = number_rows(
        new_changes.select("delivery").distinct(), ["delivery"], "position"
    )
    steps = max(min(steps, pending.rows), int(receipts is not None))
    for step in range(steps):
        in_batch = expr(f"position * {steps} div {max(1, pending.rows)}") == step
        batch = pending.where(in_batch).select("delivery")
        updates_df = lookup_join(new_changes, {"delivery": batch}, "left_semi").drop(
            "delivery"
        )
        include_receipts = receipts is not None and step == steps - 1
        table.upsert_deliveries(
            updates_df, batch.frame.union(receipts) if include_receipts else batch.frame
        )
