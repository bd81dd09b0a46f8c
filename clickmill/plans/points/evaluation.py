"""Evaluate a logistic regression model on labelled points."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    posexplode,
    try_divide,
)

from clickmill.functions.columns import sum_where
from clickmill.functions.splits import TEST
from clickmill.models.classification import quality_by_group
from clickmill.models.logistic import LinearClassifier
from clickmill.plans.points.training import read_points, filter_valid_points
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage.versions import publish_tables


class EvaluationReport(NamedTuple):
    """Published evaluation tables, read back from storage."""

    scores: DataFrame
    quality: DataFrame
    thresholds: DataFrame
    calibration: DataFrame


def score_points(model: LinearClassifier, points: DataFrame) -> DataFrame:
    """Return each point's probability and prediction, or nulls if its features are invalid."""
    return model.score(points).select("point_id", "probability", "prediction")


def measure_quality(model: LinearClassifier, points: DataFrame) -> DataFrame:
    """Compute accuracy, unclipped log loss and exact ROC AUC for each data set."""
    metrics = quality_by_group(model.score(points), "data_set", "class_label")
    return metrics.withColumnRenamed("row_count", "point_count")


def measure_calibration(
    model: LinearClassifier, points: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and fraction of positives in equal-width probability bins."""
    bin_no = least(floor(col("probability") * num_bins) + 1, lit(num_bins)).cast("int")
    binned = model.score(points).groupBy(bin_no.alias("bin_no"))
    return binned.agg(
        count("*").alias("point_count"),
        avg("probability").alias("mean_probability"),
        avg("class_label").alias("positive_share"),
    )


def sweep_thresholds(
    model: LinearClassifier,
    points: DataFrame,
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute the confusion matrix and accuracy at each threshold.

    Points are pre-aggregated by the number of thresholds they exceed, so each is processed once.
    """
    threshold_pcts = sorted(threshold_pcts)
    num_exceeded = sum(
        (col("probability") > pct / 100).cast("int") for pct in threshold_pcts
    )
    buckets = (
        model.score(points)
        .groupBy(num_exceeded.alias("exceeded"), "class_label")
        .count()
    )
    # Add a zero-count bucket so every threshold appears in the result even if the input is empty.
    buckets = buckets.union(
        create_local_dataframe(
            points.sparkSession, [(0, 0.0, 0)], buckets.schema.toDDL()
        )
    )
    thresholds = posexplode(lit(threshold_pcts)).alias("position", "threshold_percent")
    is_positive = col("class_label") == 1
    predicted_positive = col("exceeded") > col("position")
    correct_count = sum_where(is_positive == predicted_positive, "count")
    return (
        buckets.select("*", thresholds)
        .groupBy("threshold_percent")
        .agg(
            sum_where(is_positive & predicted_positive, "count").alias(
                "true_positives"
            ),
            sum_where(~is_positive & predicted_positive, "count").alias(
                "false_positives"
            ),
            sum_where(~is_positive & ~predicted_positive, "count").alias(
                "true_negatives"
            ),
            sum_where(is_positive & ~predicted_positive, "count").alias(
                "false_negatives"
            ),
            try_divide(correct_count, F.sum("count")).alias("accuracy"),
        )
    )


def evaluate_classifier(
    spark: SparkSession,
    source: str,
    target: str,
    intercept: float,
    weights: Sequence[float],
    threshold: float = 0.5,
) -> EvaluationReport:
    """Score a table of points with the given logistic model and publish the scores and metrics.

    Quality metrics are computed per data set. The threshold sweep and calibration use the test set.
    """
    model = LinearClassifier(weights, intercept, threshold)
    points = read_points(spark, source)
    valid_points = filter_valid_points(points, feature_count=len(weights))
    test = valid_points.where(col("data_set") == TEST)
    tables = EvaluationReport(
        score_points(model, points),
        measure_quality(model, valid_points),
        sweep_thresholds(model, test),
        measure_calibration(model, test),
    )
    return EvaluationReport(**publish_tables(spark, target, tables._asdict()))
