"""Train logistic regression models with base settings and hyperparameter overrides."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from clickmill.functions.columns import union_with_label
from clickmill.functions.metrics import accuracy, log_loss
from clickmill.functions.splits import TEST, TRAIN
from clickmill.functions.vectors import is_finite_vector
from clickmill.models.classification import with_probability
from clickmill.models.logistic import (
    CONVERGENCE_SETTINGS,
    LinearClassifier,
    Settings,
    fit_logistic,
    fitted_settings,
)
from clickmill.models.selection import run_trials
from clickmill.operators.sizing import Sized, size_aggregates
from clickmill.session import run_concurrently
from clickmill.sources.tables import SCHEMAS, empty_table, create_local_dataframe
from clickmill.storage.workspace import checkpoint_with_aggregates

FEATURE_COUNT = 3

BASE_SETTINGS: Settings = {"maxIter": 10, "regParam": 0.01}
OVERRIDES: Sequence[Settings] = (
    {"maxIter": 20},
    {"maxIter": 30, "regParam": 0.1, "threshold": 0.55},
    {"probabilityCol": "myProbability"},
)

_SCORES_SCHEMA = (
    "model string, point_id bigint, class_label double, probability double, prediction double, "
    "accuracy double"
)


class ModelComparison(NamedTuple):
    """Each model's training settings and test set scores."""

    settings: dict[str, Settings]
    scores: DataFrame


def read_points(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet table with the ``labeled_points`` schema."""
    return spark.read.schema(SCHEMAS["labeled_points"]).parquet(source)


def filter_valid_points(
    points: DataFrame, *data_sets: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Keep points with a 0/1 label and all features finite, optionally limited to ``data_sets``."""
    if data_sets:
        points = points.where(col("data_set").isin(*data_sets))
    has_valid_label = (col("class_label") == 0) | (col("class_label") == 1)
    return points.where(
        has_valid_label & is_finite_vector(col("features"), feature_count)
    )


def _to_examples(points: DataFrame) -> DataFrame:
    features = array_to_vector(col("features")).alias("features")
    return points.select("point_id", col("class_label").alias("label"), features)


def _prepare_training_examples(points: DataFrame) -> Sized | None:
    """Checkpoint and return the training examples, or return None if either class is missing."""
    examples = _to_examples(filter_valid_points(points, TRAIN)).drop("point_id")
    checkpointed, (min_label, max_label, *size_stats) = checkpoint_with_aggregates(
        examples, F.min("label"), F.max("label"), *size_aggregates(examples.schema)
    )
    return Sized(checkpointed, *size_stats) if min_label != max_label else None


def compare_overrides(
    spark: SparkSession,
    source: str,
    base: Settings = BASE_SETTINGS,
    overrides: Sequence[Settings] = OVERRIDES,
) -> ModelComparison:
    """Fit a ``base`` and an ``overridden`` model and score the table's test set with both.

    Settings use MLlib's LogisticRegression parameter names. Later overrides take precedence.
    """
    points = read_points(spark, source)
    train = _prepare_training_examples(points)
    if train is None:
        return ModelComparison({}, empty_table(spark, _SCORES_SCHEMA))
    test = _to_examples(filter_valid_points(points, TEST))

    def fit_and_score(*param_overrides: Settings) -> tuple[Settings, DataFrame]:
        model = fit_logistic(train.frame, base, *param_overrides)
        prediction = (col("probability") > model.getThreshold()).cast("double")
        scored = with_probability(model, test).withColumn("prediction", prediction)
        (test_accuracy,) = scored.agg(accuracy(col("label"), col("prediction"))).first()
        scores = scored.withColumn("accuracy", lit(test_accuracy).cast("double")).drop(
            "features"
        )
        return fitted_settings(model), scores.withColumnRenamed("label", "class_label")

    settings, scores = zip(
        *run_concurrently(spark, fit_and_score, partial(fit_and_score, *overrides))
    )
    names = ("base", "overridden")
    return ModelComparison(
        dict(zip(names, settings)), union_with_label("model", dict(zip(names, scores)))
    )


def _fit_to_convergence(train: Sized, regularisation: float) -> LinearClassifier:
    return LinearClassifier.of(
        fit_logistic(train.frame, CONVERGENCE_SETTINGS, {"regParam": regularisation})
    )


def export_coefficients(
    points: DataFrame, regularisations: Mapping[str, float]
) -> DataFrame:
    """Return the converged intercept and weights (original feature scale) per named regularisation."""
    spark = points.sparkSession
    train = _prepare_training_examples(points)
    rows = []
    if train is not None:
        fit_tasks = (
            partial(_fit_to_convergence, train, reg_param)
            for reg_param in regularisations.values()
        )
        for name, model in zip(regularisations, run_concurrently(spark, *fit_tasks)):
            weights = {
                f"x{index}": weight
                for index, weight in enumerate(model.weights, start=1)
            }
            terms = {"intercept": model.intercept, **weights}
            rows += [(name, term, value, train.rows) for term, value in terms.items()]
    schema = "model string, term string, coefficient double, train_rows bigint"
    return create_local_dataframe(spark, rows, schema)


def search_regularisation(
    points: DataFrame, regularisations: Sequence[float] = (0.001, 0.01, 0.1, 1.0)
) -> DataFrame:
    """Fit to convergence at each regularisation strength and select by lowest test log loss."""
    train = _prepare_training_examples(points)
    valid_points = filter_valid_points(points, TRAIN, TEST)
    is_test = col("data_set") == TEST
    if train is None or valid_points.where(is_test).isEmpty():
        regularisations = ()

    def fit_and_evaluate(regularisation: float) -> tuple:
        log_odds = _fit_to_convergence(train, regularisation).log_odds(col("features"))
        losses = valid_points.withColumn("loss", log_loss(col("class_label"), log_odds))
        mean_losses = (
            avg(when(split_filter, col("loss"))) for split_filter in (~is_test, is_test)
        )
        return regularisation, *losses.agg(count_if(is_test), *mean_losses).first()

    return run_trials(
        points.sparkSession,
        [
            partial(fit_and_evaluate, regularisation)
            for regularisation in regularisations
        ],
        "regularisation double, test_rows bigint, train_loss double, test_loss double",
    )
