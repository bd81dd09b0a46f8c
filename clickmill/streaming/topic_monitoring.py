"""Monitor broker record throughput and offset progress per partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import floor_time, seconds_between
from clickmill.operators.ordering import number_rows
from clickmill.sources.streams import EVENT_TOPICS, subscribe
from clickmill.storage.upserts import UpsertTable
from clickmill.streaming.offsets import RECORD_KEY, start_stream_with_duplicate_flags
from clickmill.streaming.runner import BATCH_INTERVAL, start_stream

_PROGRESS_SCHEMA = (
    "topic string, partition_no bigint, first_offset bigint, last_offset bigint, "
    "record_count bigint, redelivered bigint"
)


def _count_table(spark: SparkSession, target: str) -> UpsertTable:
    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("batch_start").agg(
            F.sum("record_count").alias("record_count")
        )

    return UpsertTable(
        spark, target, "batch_start timestamp_ntz, record_count bigint", merge_counts
    )


def count_records(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of record counts per ten-second window of broker time."""
    increments = subscribe(spark, source, topics).select(
        floor_time(col("appended_at"), BATCH_INTERVAL).alias("batch_start"),
        lit(1).alias("record_count"),
    )
    return start_stream(
        increments, _count_table(spark, target).upsert, target, checkpoint, interval
    )


def read_record_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the ``count_records`` table, adding the number of empty windows just before each row."""
    counts = number_rows(
        _count_table(spark, target).read(), ["batch_start"], "position"
    ).frame
    previous_starts = counts.select(col("position") + 1, "batch_start").toDF(
        "position", "previous"
    )
    periods = floor(
        seconds_between(col("previous"), col("batch_start")) / BATCH_INTERVAL
    )
    return counts.join(previous_starts, "position", "left").select(
        "batch_start",
        "record_count",
        coalesce(periods - 1, lit(0)).alias("empty_before"),
    )


def _progress_table(spark: SparkSession, target: str) -> UpsertTable:
    def merge_progress(progress: DataFrame) -> DataFrame:
        return progress.groupBy("topic", "partition_no").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("record_count").alias("record_count"),
            F.sum("redelivered").alias("redelivered"),
        )

    return UpsertTable(spark, target, _PROGRESS_SCHEMA, merge_progress)


def track_offsets(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of each partition's offset range, record count and redelivery count."""
    table = _progress_table(spark, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_deliveries = col("is_new").cast("bigint")
        updates = batch_df.select(
            "topic",
            "partition_no",
            col("msg_offset").alias("first_offset"),
            col("msg_offset").alias("last_offset"),
            first_deliveries.alias("record_count"),
            (col("copies") - first_deliveries).alias("redelivered"),
        )
        table.upsert(updates, batch_id)

    records = subscribe(spark, source, topics).select(*RECORD_KEY, "appended_at")
    return start_stream_with_duplicate_flags(
        records, upsert_batch, target, checkpoint, interval
    )


def read_offset_progress(spark: SparkSession, target: str) -> DataFrame:
    """Read the ``track_offsets`` table, adding the number of missing offsets in each range."""
    missing_offsets = (
        col("last_offset") - col("first_offset") - (col("record_count") - 1)
    )
    return (
        _progress_table(spark, target)
        .read()
        .withColumn("missing_offsets", missing_offsets)
    )
