"""Streaming readers for Kafka topics, monitored directories and append-only tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from clickmill.functions.times import as_utc
from clickmill.sources.lines import LINE_TABLE_SCHEMA, file_modification_time, file_name
from clickmill.sources.tables import SCHEMAS, is_table
from clickmill.storage.folders import is_file

# Topics the app publishes its events to.
EVENT_TOPICS = ("spark-topic-1", "spark-topic-2")

# Cap the micro-batch size so that a failure while processing a backlog loses little work.
_MAX_BATCH_BYTES = 256 << 30
_MAX_BATCH_RECORDS = 1_000_000_000

# Sets maxFileAge: a stream tracks files within this age of its newest file and skips older ones.
MAX_FILE_AGE_KEY = "spark.clickmill.fileMemory"
_UNLIMITED_FILE_AGE = "36500d"


def _file_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark skips files a week older than the newest, but late files must be processed.
    max_file_age = spark.conf.get(MAX_FILE_AGE_KEY, _UNLIMITED_FILE_AGE)
    return spark.readStream.options(
        maxBytesPerTrigger=_MAX_BATCH_BYTES, maxFileAge=max_file_age
    )


def _read_table_stream(spark: SparkSession, source: str, schema: str) -> DataFrame:
    if is_file(spark, source):
        # The file source requires a directory or glob, so express a single file as a glob.
        source = f"{source[:-1]}[{source[-1]}]"
    return _file_stream_reader(spark).schema(schema).parquet(source)


def read_event_document_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read an append-only ``event_docs`` table as a stream."""
    return _read_table_stream(spark, source, SCHEMAS["event_docs"])


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines from a monitored directory or a line table.

    Returns the columns ``line_id``, ``file_name``, ``arrived_at`` and ``line``. Each file is read
    once, including files that exist when the stream first starts. ``line_id`` is null for raw files.
    """
    if is_table(source):
        return _read_table_stream(spark, source, LINE_TABLE_SCHEMA).drop("line_no")
    raw_lines = _file_stream_reader(spark).text(source)
    return raw_lines.select(
        lit(None).cast("bigint").alias("line_id"),
        file_name(spark, source),
        file_modification_time().alias("arrived_at"),
        col("value").alias("line"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_records`` schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        as_utc(col("timestamp")).alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def is_kafka_source(source: str) -> bool:
    """Return whether the source is a Kafka URL rather than a ``topic_records`` table."""
    return source.startswith("kafka://")


def kafka_options(
    source: str, topics: Sequence[str], since: datetime | None
) -> dict[str, str]:
    """Build connector options from ``kafka://host:port,host:port?option=value&option=value``."""
    url = urlsplit(source)
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": ",".join(topics),
        "maxOffsetsPerTrigger": str(_MAX_BATCH_RECORDS),
    }
    if since is None:
        options["startingOffsets"] = "earliest"
    else:
        options["startingTimestamp"] = str(
            round(since.replace(tzinfo=UTC).timestamp() * 1000)
        )
        options["startingOffsetsByTimestampStrategy"] = "latest"
    return {**options, **dict(parse_qsl(url.query))}


def subscribe_to_kafka(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    since: datetime | None = None,
) -> DataFrame:
    """Stream Kafka topics from the earliest offsets or from the UTC timestamp ``since``.

    Requires the Spark Kafka connector.
    """
    options = kafka_options(source, topics, since)
    return from_kafka(spark.readStream.load(format="kafka", **options))


def subscribe(spark: SparkSession, source: str, topics: Sequence[str]) -> DataFrame:
    """Read topics from Kafka or an append-only ``topic_records`` table as a single stream."""
    if is_kafka_source(source):
        return subscribe_to_kafka(spark, source, topics)
    return _read_table_stream(spark, source, SCHEMAS["topic_records"]).where(
        col("topic").isin(*topics)
    )
