"""Score census files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickmill.plans.census.classifiers import load_income_model
from clickmill.plans.census.cleaning import (
    NUMERIC_FIELDS,
    encode_income_label,
    missing_count,
    parse_lines,
)
from clickmill.sources.streams import read_line_stream
from clickmill.storage.batches import append_batch, read_batches
from clickmill.storage.versions import make_latest_version_loader
from clickmill.streaming.runner import BATCH_INTERVAL, start_stream

SCORES_SCHEMA = "line_id bigint, file_name string, line string, status string, label double, probability double"


def score_census_files(
    spark: SparkSession,
    source: str,
    model_folder: str | None,
    target: str,
    checkpoint: str,
    interval: int = BATCH_INTERVAL,
    skip_prefix: str | None = None,
) -> StreamingQuery:
    """Predict the probability of high income for each incoming census line using a saved model.

    Incomplete lines are kept with a null probability. Files whose names start with ``skip_prefix``,
    such as the training files, are skipped. A newly published model is used from the next batch
    onward. Without a model, lines are only validated and labelled.
    """
    load_latest_model = model_folder and make_latest_version_loader(
        spark, model_folder, load_income_model
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = parse_lines(batch_df).withColumn("complete", missing_count() == 0)
        is_complete = col("complete")
        if load_latest_model:
            # Fill numeric nulls with placeholders so complete and incomplete lines share one scan.
            records = load_latest_model().score(records.fillna(0, list(NUMERIC_FIELDS)))
        else:
            records = records.withColumn("probability", lit(None).cast("double"))
        scores = records.select(
            "line_id",
            "file_name",
            "line",
            when(is_complete, "scored").otherwise("incomplete").alias("status"),
            when(is_complete, encode_income_label(col("label")).cast("double")).alias(
                "label"
            ),
            when(is_complete, col("probability")).alias("probability"),
        )
        append_batch(scores, target, batch_id)

    lines = read_line_stream(spark, source).drop("arrived_at")
    if skip_prefix is not None:
        lines = lines.where(~col("file_name").startswith(skip_prefix))
    return start_stream(lines, score_batch, target, checkpoint, interval)


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    """Read the scores written by ``score_census_files``."""
    return read_batches(spark, target, SCORES_SCHEMA)
