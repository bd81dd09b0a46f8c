"""Archive broker topic payloads as text, with one directory and one record count per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import as_utc
from clickmill.sources.streams import EVENT_TOPICS, subscribe
from clickmill.storage.batches import append_batch, read_batches
from clickmill.storage.workspace import cached
from clickmill.streaming.runner import BATCH_INTERVAL, start_stream

_POLL_SECONDS = 1
_BYTE_ORDER_MARK = "\ufeff"


def _with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger.

    Spark skips triggers with no new input, so add a rate source whose rows are all filtered out.
    """
    heartbeat = stream.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream.unionByName(
        heartbeat.where(col("value") < 0).select(), allowMissingColumns=True
    )


def _escape_leading_bom(payloads: DataFrame) -> DataFrame:
    """Prepend a byte order mark (BOM) if a file's first payload starts with U+FEFF.

    Readers strip a leading U+FEFF as a BOM, so the payload would otherwise lose that character.
    """
    payload = col("msg_value")
    # The low 33 bits of this ID are the row index within a partition, which is written as one file.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    bom = when(is_first_row & payload.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    return payloads.select(concat_ws("", bom, payload).alias("msg_value"))


def archive_topics(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Write each micro-batch's payloads as text and store its record count.

    Payloads go to ``<target>/payloads/batch_id=<n>``. Every trigger produces a batch, even with no
    new input. Null payloads are counted but not written.
    """

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(
                _escape_leading_bom(batch.dropna()),
                f"{target}/payloads",
                batch_id,
                "text",
            )
            record_count = batch.agg(count("*").alias("record_count"))
            batch_stats = record_count.withColumn(
                "archived_at", as_utc(current_timestamp())
            )
            append_batch(batch_stats, f"{target}/counts", batch_id)

    payloads = _with_heartbeat(subscribe(spark, source, topics).select("msg_value"))
    return start_stream(payloads, archive_batch, target, checkpoint, interval)


def stop_when_idle(query: StreamingQuery) -> None:
    """Wait until an archive query completes a trigger with no new input, then stop it."""
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            progress = query.lastProgress
            if (
                progress
                and progress.sources[0].startOffset == progress.sources[0].endOffset
            ):
                return
    finally:
        query.stop()


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Read the archive as ``batch_id`` and ``line`` columns, splitting on line feeds only."""
    lines = spark.read.schema("line string, batch_id bigint").text(
        f"{target}/payloads", lineSep="\n"
    )
    return lines.select("batch_id", "line")


def read_archive_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read each batch's record count and UTC archive timestamp."""
    schema = "batch_id bigint, archived_at timestamp_ntz, record_count bigint"
    return read_batches(spark, f"{target}/counts", schema)
