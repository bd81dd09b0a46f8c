"""Entry points that run the classifier jobs on the ``labeled_points`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.splits import TEST
from clickmill.models.logistic import LinearClassifier, merge_settings
from clickmill.plans.points import evaluation, training
from clickmill.plans.points.training import (
    BASE_SETTINGS,
    OVERRIDES,
    filter_valid_points,
)
from clickmill.sources.tables import read_table, table_path

# Used for scoring and evaluation unless the caller supplies another model.
DEFAULT_MODEL = LinearClassifier(
    (-1.4873, 1.1094, 0.2831), intercept=-1.0412, threshold=0.55
)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_points")


def logistic_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set scores and accuracy for the base and overridden models."""
    return training.compare_overrides(
        spark, table_path(data_dir, "labeled_points")
    ).scores


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged coefficients for the base and overridden regularisation strengths."""
    overridden = merge_settings(BASE_SETTINGS, *OVERRIDES)
    regularisations = {
        "base": BASE_SETTINGS["regParam"],
        "overridden": overridden["regParam"],
    }
    return training.export_coefficients(_read_points(spark, data_dir), regularisations)


def parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regularisation strengths by log loss on the test set."""
    return training.search_regularisation(_read_points(spark, data_dir))


def apply_model(
    spark: SparkSession, data_dir: str, model: LinearClassifier = DEFAULT_MODEL
) -> DataFrame:
    """Score all points, labelled or not. Invalid features give a null probability and prediction."""
    return evaluation.score_points(model, _read_points(spark, data_dir))


def model_quality(
    spark: SparkSession, data_dir: str, model: LinearClassifier = DEFAULT_MODEL
) -> DataFrame:
    """Compute the model's accuracy, log loss and ROC AUC for each data set."""
    return evaluation.measure_quality(
        model, filter_valid_points(_read_points(spark, data_dir))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model: LinearClassifier = DEFAULT_MODEL
) -> DataFrame:
    """Compute the test set confusion matrix and accuracy at thresholds from 5% to 95%."""
    return evaluation.sweep_thresholds(
        model, filter_valid_points(_read_points(spark, data_dir), TEST)
    )


def calibration(
    spark: SparkSession, data_dir: str, model: LinearClassifier = DEFAULT_MODEL
) -> DataFrame:
    """Compare predicted probabilities with the observed fraction of positives on the test set."""
    return evaluation.measure_calibration(
        model, filter_valid_points(_read_points(spark, data_dir), TEST)
    )
