"""Update ratings and generate recommendations from the goods clicks in the broker stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from clickmill.models.recommender import Recommender
from clickmill.operators.lookup import lookup_join, narrowed
from clickmill.operators.sizing import Sized, materialize
from clickmill.plans.goods.clicks import PAIR_KEYS, has_both_codes
from clickmill.plans.serving.lists import best_goods_by_code
from clickmill.sources.documents import GOODS_CLICK
from clickmill.sources.streams import EVENT_TOPICS
from clickmill.sources.topic_events import subscribe_to_events
from clickmill.storage.batches import append_batch, read_batches
from clickmill.storage.upserts import UpsertTable
from clickmill.storage.versions import make_latest_version_loader
from clickmill.streaming.offsets import (
    RECORD_KEY,
    RECORD_KEY_SCHEMA,
    start_deduplicated_stream,
)
from clickmill.streaming.runner import BATCH_INTERVAL

_CODES_SCHEMA = "user_code string, item_code string"


def _subscribe_to_clicks(
    spark: SparkSession, source: str, topics: Sequence[str]
) -> DataFrame:
    events = subscribe_to_events(spark, source, topics, GOODS_CLICK)
    code_cols = col("login_user_id").alias("user_code"), col("commodity_no").alias(
        "item_code"
    )
    return events.select(*RECORD_KEY, "appended_at", *code_cols).where(has_both_codes())


def streamed_rating_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the table holding the click count and latest broker timestamp per user-item pair."""

    def merge_ratings(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy(*PAIR_KEYS).agg(
            F.sum("rating").alias("rating"),
            F.max("last_appended_at").alias("last_appended_at"),
        )

    schema = f"{_CODES_SCHEMA}, rating bigint, last_appended_at timestamp_ntz"
    return UpsertTable(spark, target, schema, merge_ratings)


def rate_clicks(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of click ratings, counting redelivered records only once."""
    table = streamed_rating_table(spark, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_appended_at = col("appended_at").alias("last_appended_at")
        table.upsert(
            batch_df.select(*PAIR_KEYS, lit(1).alias("rating"), last_appended_at),
            batch_id,
        )

    clicks = _subscribe_to_clicks(spark, source, topics)
    return start_deduplicated_stream(clicks, upsert_batch, target, checkpoint, interval)


def _load_top_two_items(spark: SparkSession, model_folder: str) -> Sized:
    """Return each known user's ``best`` and ``second`` items; a click excludes at most one."""
    top_items = best_goods_by_code(Recommender.load(spark, model_folder), limit=2)
    candidate = struct("item_id", "item_code", "score")
    best, second = (F.max(when(col("rank") == rank, candidate)) for rank in (1, 2))
    return materialize(
        top_items.groupBy("user_code").agg(best.alias("best"), second.alias("second"))
    )


def answer_clicks(
    spark: SparkSession,
    source: str,
    model_folder: str,
    target: str,
    checkpoint: str,
    topics: Sequence[str] = EVENT_TOPICS,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Recommend the user's top item for each goods click, excluding the clicked item.

    Scores are computed once per version of the saved model, so each batch needs only one lookup.
    A newly published version is used from the next batch onward.
    """
    load_latest_candidates = make_latest_version_loader(
        spark, model_folder, _load_top_two_items
    )

    def write_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        is_top_item = col("best.item_code") == col("item_code")
        recommendation = when(is_top_item, col("second")).otherwise(col("best"))
        with narrowed(
            load_latest_candidates(), batch_df, "user_code"
        ) as batch_candidates:
            recommendations = lookup_join(
                batch_df, {"user_code": batch_candidates}, "left"
            ).select(
                *RECORD_KEY,
                *PAIR_KEYS,
                recommendation["item_id"].alias("next_item_id"),
                recommendation["score"].alias("score"),
            )
            append_batch(recommendations, target, batch_id)

    clicks = _subscribe_to_clicks(spark, source, topics)
    return start_deduplicated_stream(
        clicks, write_recommendations, target, checkpoint, interval
    )


def read_answers(spark: SparkSession, target: str) -> DataFrame:
    """Read the recommendations from ``answer_clicks``; item and score are null for unknown users."""
    schema = f"{RECORD_KEY_SCHEMA}, {_CODES_SCHEMA}, next_item_id bigint, score double"
    return read_batches(spark, target, schema)
