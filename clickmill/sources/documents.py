"""Read app events stored as nested documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    timestamp_seconds,
)

from clickmill.functions.text import to_time
from clickmill.functions.times import as_utc
from clickmill.sources.lines import file_modification_time
from clickmill.sources.tables import SCHEMAS, is_table

# Event names for an item detail page view and a user-generated video.
GOODS_CLICK = "click_goodsDetails"
USER_VIDEO = "ugc_video"

_DOCUMENT_SCHEMA = (
    "`time` string, loginUserId string, eventName string, "
    "eventVariable struct<commodity_no: string, video_no: string, keyword: string>"
)


def is_document_store(source: str) -> bool:
    """Return whether ``source`` is a MongoDB URI rather than a file path."""
    return source.startswith(("mongodb://", "mongodb+srv://"))


def read_event_documents(
    spark: SparkSession, source: str, file_filter: Column | None = None
) -> DataFrame:
    """Read events in the ``event_docs`` schema from a Parquet table, MongoDB or a JSON Lines dump.

    MongoDB sources have the form ``mongodb://host/database.collection`` and require the MongoDB
    Spark connector. The schema is explicit rather than inferred by sampling, so sparse fields are
    never missed. For dumps, ``received_at`` is the file modification time. ``file_filter`` is a
    predicate on a file's ``_metadata``; files that do not match are not opened.
    """
    predicate = lit(True) if file_filter is None else file_filter
    if is_table(source):
        return spark.read.schema(SCHEMAS["event_docs"]).parquet(source).where(predicate)
    if is_document_store(source):
        reader = spark.read.format("mongodb").option("connection.uri", source)
        return _documents_to_events(
            reader.load(schema=f"_id string, {_DOCUMENT_SCHEMA}"),
            _object_id_timestamp(),
        )
    return _documents_to_events(
        spark.read.json(source, _DOCUMENT_SCHEMA).where(predicate),
        file_modification_time(),
    )


def _object_id_timestamp() -> Column:
    """Extract an ObjectId's creation time from its first eight hex digits (Unix epoch seconds)."""
    hex_seconds = regexp_substr("_id", lit("[0-9a-f]{24}")).substr(1, 8)
    return as_utc(timestamp_seconds(conv(hex_seconds, 16, 10).cast("bigint")))


def _documents_to_events(documents: DataFrame, received_at: Column) -> DataFrame:
    return documents.select(
        monotonically_increasing_id().alias("doc_id"),
        received_at.alias("received_at"),
        to_time(col("time")).alias("event_time"),
        col("loginUserId").alias("login_user_id"),
        col("eventName").alias("event_name"),
        col("eventVariable").alias("event_variable"),
    )
