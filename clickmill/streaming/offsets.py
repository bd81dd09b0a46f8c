"""Deduplicate redelivered broker records using offset bitmaps, with one bit of state per record.

``dropDuplicates`` would either keep one state row per record indefinitely or require a watermark,
which would drop records from lagging partitions. Offsets are nearly consecutive, so 64 of them are
packed into each bitmap word. A redelivered record keeps its broker timestamp, so a batch only needs
to read the words for the minutes it spans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, expr, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import epoch_minutes
from clickmill.storage.upserts import UpsertTable
from clickmill.storage.workspace import cached
from clickmill.streaming.runner import BatchHandler, start_stream

RECORD_KEY = ("topic", "partition_no", "msg_offset")
RECORD_KEY_SCHEMA = "topic string, partition_no bigint, msg_offset bigint"

_BITMAP_KEY = ["minute", "topic", "partition_no", "word"]
_BITMAP_SCHEMA = (
    "minute bigint, topic string, partition_no bigint, word bigint, seen bigint"
)


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    merged = words.groupBy(_BITMAP_KEY).agg(bit_or("seen").alias("seen"))
    return merged.sortWithinPartitions("minute")


def _with_bitmap_position(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "minute": epoch_minutes(col("appended_at")),
            "word": shiftright("msg_offset", 6),
            "bit": expr("shiftleft(1L, int(msg_offset & 63))"),
        }
    )


def _flag_new_records(batch: DataFrame, seen_offsets: UpsertTable) -> DataFrame:
    records = batch.groupBy(batch.columns).agg(count("*").alias("copies"))
    if seen_offsets.next_batch_id() == 0:
        return records.withColumn("is_new", lit(True))
    min_minute, max_minute = (
        _with_bitmap_position(batch).agg(F.min("minute"), F.max("minute")).first()
    )
    bitmaps = seen_offsets.read().where(col("minute").between(min_minute, max_minute))
    is_new = coalesce("seen", lit(0)).bitwiseAND(col("bit")) == 0
    joined = _with_bitmap_position(records).join(bitmaps, _BITMAP_KEY, "left")
    return joined.select(*records.columns, is_new.alias("is_new"))


def start_stream_with_duplicate_flags(
    records: DataFrame,
    handler: BatchHandler,
    target: str,
    checkpoint: str,
    interval: int,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch's distinct records to ``handler``.

    Adds ``copies`` (occurrences in the batch) and ``is_new`` (not seen in any previous batch).
    The input must contain the ``RECORD_KEY`` columns and ``appended_at``.
    """
    seen_offsets = UpsertTable(
        records.sparkSession,
        f"{checkpoint}/seen_offsets",
        _BITMAP_SCHEMA,
        _merge_bitmaps,
    )

    def process_and_commit(batch: DataFrame, batch_id: int) -> None:
        # Offsets are committed last, so any batch already recorded has been fully processed.
        if batch_id >= seen_offsets.next_batch_id():
            with cached(batch):
                handler(_flag_new_records(batch, seen_offsets), batch_id)
                bitmaps = _with_bitmap_position(batch).select(
                    *_BITMAP_KEY, col("bit").alias("seen")
                )
                seen_offsets.upsert(bitmaps, batch_id)

    return start_stream(records, process_and_commit, target, checkpoint, interval)


def start_deduplicated_stream(
    records: DataFrame,
    handler: BatchHandler,
    target: str,
    checkpoint: str,
    interval: int,
) -> StreamingQuery:
    """Pass each record to ``handler`` in exactly one batch, even if the broker redelivers it."""

    def process_new_records(flagged_records: DataFrame, batch_id: int) -> None:
        handler(flagged_records.where("is_new").drop("copies", "is_new"), batch_id)

    return start_stream_with_duplicate_flags(
        records, process_new_records, target, checkpoint, interval
    )
