"""Ingest broker records into tables with exactly-once semantics."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.json_values import with_json
from clickmill.operators.sizing import measure
from clickmill.sources.streams import (
    EVENT_TOPICS,
    is_kafka_source,
    subscribe,
    subscribe_to_kafka,
)
from clickmill.sources.tables import SCHEMAS
from clickmill.sources.topic_events import subscribe_to_events
from clickmill.storage.batches import (
    append_batch,
    append_partitioned_batch,
    read_batches,
)
from clickmill.storage.folders import exists, new_folder
from clickmill.streaming.offsets import RECORD_KEY_SCHEMA, start_deduplicated_stream
from clickmill.streaming.runner import BATCH_INTERVAL

_PARTITION_KEY = ["topic", "partition_no"]


def land_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append the topics' JSON events to a typed table partitioned by broker append date."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_events = batch_df.withColumn(
            "appended_day", col("appended_at").cast("date")
        )
        append_partitioned_batch(dated_events, target, batch_id, "appended_day")

    events = subscribe_to_events(spark, source, topics)
    return start_deduplicated_stream(events, write_batch, target, checkpoint, interval)


def read_landed_events(spark: SparkSession, target: str) -> DataFrame:
    """Read the events written by ``land_events``."""
    schema = (
        f"{RECORD_KEY_SCHEMA}, appended_day date, event_time timestamp_ntz, "
        "login_user_id string, event_name string, commodity_no string"
    )
    return read_batches(spark, target, schema)


def sort_out_invalid_json(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Accept records whose payload is a single JSON object or array and quarantine the rest.

    The two outputs are ``<target>/destination=accepted`` and ``<target>/destination=rejected``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = with_json(batch_df, col("msg_value"), "payload", arrays=True)
        destination = when(isnull("payload"), "rejected").otherwise("accepted")
        routed = parsed.withColumn("destination", destination).drop("payload")
        append_partitioned_batch(routed, target, batch_id, "destination")

    records = subscribe(spark, source, topics)
    return start_deduplicated_stream(records, write_batch, target, checkpoint, interval)


def read_sorted_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the accepted and rejected records written by ``sort_out_invalid_json``."""
    return read_batches(
        spark, target, f"{RECORD_KEY_SCHEMA}, msg_value string, destination string"
    )


def _skip_backlog(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    since: datetime,
    offsets_dir: str,
) -> DataFrame:
    """Stream the records that follow each partition's last offset before ``since``.

    These offsets are computed on the first run and stored permanently in ``offsets_dir``.
    """
    if not exists(spark, offsets_dir):
        records = spark.read.schema(SCHEMAS["topic_records"]).parquet(source)
        is_backlog = col("appended_at") < lit(since.isoformat()).cast("timestamp_ntz")
        partitions = records.where(col("topic").isin(*topics) & is_backlog).groupBy(
            _PARTITION_KEY
        )
        with new_folder(spark, offsets_dir) as staging:
            partitions.agg(F.max("msg_offset").alias("backlog_end")).write.parquet(
                staging.path
            )
    schema = "topic string, partition_no bigint, backlog_end bigint"
    end_offsets = measure(spark.read.schema(schema).parquet(offsets_dir))
    joined = subscribe(spark, source, topics).join(
        end_offsets.hinted, _PARTITION_KEY, "left"
    )
    is_after_backlog = isnull("backlog_end") | (col("msg_offset") > col("backlog_end"))
    return joined.where(is_after_backlog).drop("backlog_end")


def consume_from_latest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
    since: str | None = None,
) -> StreamingQuery:
    """Skip the backlog and write subsequent records, resuming from the checkpoint on restart.

    The backlog is everything appended before ``since`` (UTC), by default the job's first start time.
    """
    start_time = datetime.fromisoformat(since) if since else datetime.now(UTC)
    if start_time.tzinfo is not None:
        start_time = start_time.astimezone(UTC).replace(tzinfo=None)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, target, batch_id)

    if is_kafka_source(source):
        records = subscribe_to_kafka(spark, source, topics, start_time)
    else:
        records = _skip_backlog(
            spark, source, topics, start_time, f"{checkpoint}/backlog_ends"
        )
    return start_deduplicated_stream(records, write_batch, target, checkpoint, interval)


def read_consumed_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the records written by ``consume_from_latest``."""
    return read_batches(
        spark, target, f"{RECORD_KEY_SCHEMA}, msg_key string, msg_value string"
    )
