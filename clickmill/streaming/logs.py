"""Count lines in a monitored directory by their first token (the text before the first space)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    max_by,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.text import first_token
from clickmill.functions.times import floor_time
from clickmill.operators.ranking import top_n_overall
from clickmill.sources.streams import read_line_stream
from clickmill.storage.batches import (
    append_batch,
    batch_folder,
    next_batch_id,
    read_batches,
)
from clickmill.storage.upserts import UpsertTable
from clickmill.streaming.runner import BATCH_INTERVAL, start_aggregation, start_stream

_TOP_TOKENS_SCHEMA = (
    "rank int, token string, line_count bigint, last_arrived_at timestamp_ntz"
)

# Each HyperLogLog sketch has 2**14 registers: 16 KiB, with a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def _read_token_stream(spark: SparkSession, source: str) -> DataFrame:
    return read_line_stream(spark, source).select(
        "arrived_at", first_token(col("line")).alias("token")
    )


def count_first_tokens(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Write each micro-batch's line counts by first token and ten-second arrival window."""

    def append_counts(tokens: DataFrame, batch_id: int) -> None:
        window_start = floor_time(col("arrived_at"), BATCH_INTERVAL).alias(
            "batch_start"
        )
        counts = tokens.groupBy(window_start, "token").agg(
            count("*").alias("line_count")
        )
        append_batch(counts, target, batch_id)

    return start_stream(
        _read_token_stream(spark, source), append_counts, target, checkpoint, interval
    )


def read_first_token_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the counts from ``count_first_tokens``, summing windows that span multiple batches."""
    counts = read_batches(
        spark, target, "batch_start timestamp_ntz, token string, line_count bigint"
    )
    return counts.groupBy("batch_start", "token").agg(
        F.sum("line_count").alias("line_count")
    )


def rank_first_tokens(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: int = BATCH_INTERVAL,
    limit: int = 100,
) -> StreamingQuery:
    """Maintain exact totals per first token and write the top ``limit`` after every micro-batch.

    Totals are kept in the state store, so a batch's cost depends on the tokens it contains rather
    than on all tokens seen so far.
    """
    order_by = [desc("line_count"), "token"]

    def update_top_tokens(updated_totals: DataFrame, batch_id: int) -> None:
        # Totals only increase, so a top token was either already ranked or updated in this batch.
        previous_top = read_batches(
            spark, batch_folder(target, batch_id - 1), _TOP_TOKENS_SCHEMA
        )
        candidates = (
            updated_totals.orderBy(*order_by)
            .limit(limit)
            .unionByName(previous_top.drop("rank"))
            .groupBy("token")
            .agg(
                *(F.max(name).alias(name) for name in ("line_count", "last_arrived_at"))
            )
        )
        append_batch(top_n_overall(candidates, order_by, limit), target, batch_id)

    totals = (
        _read_token_stream(spark, source)
        .groupBy("token")
        .agg(
            count("*").alias("line_count"), F.max("arrived_at").alias("last_arrived_at")
        )
    )
    return start_aggregation(
        totals, update_top_tokens, target, checkpoint, interval, large_state=True
    )


def read_leading_tokens(spark: SparkSession, target: str) -> DataFrame:
    """Read the top tokens from the latest batch written by ``rank_first_tokens``."""
    latest_batch_path = batch_folder(target, next_batch_id(spark, target) - 1)
    return read_batches(spark, latest_batch_path, _TOP_TOKENS_SCHEMA)


def distinct_token_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the table of hourly line counts and approximate distinct first-token counts."""

    def merge_by_max_line_count(hourly_counts: DataFrame) -> DataFrame:
        return hourly_counts.groupBy("hour_start").agg(
            F.max("line_count").alias("line_count"),
            max_by("distinct_tokens", "line_count").alias("distinct_tokens"),
        )

    schema = "hour_start timestamp_ntz, line_count bigint, distinct_tokens bigint"
    return UpsertTable(spark, target, schema, merge_by_max_line_count)


def estimate_distinct_tokens(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: int = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain approximate distinct first-token counts, using one small HLL sketch per hour."""
    # Hash the tokens first because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("token"), _SKETCH_LOG_SIZE)
    hourly_counts = (
        _read_token_stream(spark, source)
        .groupBy(floor_time(col("arrived_at"), 3600).alias("hour_start"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_estimate(sketch).alias("distinct_tokens"),
        )
    )
    table = distinct_token_table(spark, target)
    return start_aggregation(hourly_counts, table.upsert, target, checkpoint, interval)
