"""Binary logistic regression: training with parameter overrides, and scoring from weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from clickmill.functions.metrics import sigmoid
from clickmill.functions.vectors import dot, is_finite_vector
from clickmill.jvm import drop_training_summary

# MLlib LogisticRegression parameter values, keyed by parameter name.
Settings = Mapping[str, Any]

# Iterate until the optimiser has fully converged.
CONVERGENCE_SETTINGS: Settings = {"maxIter": 500, "tol": 1e-12}


def merge_settings(*layers: Settings) -> dict[str, Any]:
    """Merge layers of settings, with later layers taking precedence."""
    return {name: value for layer in layers for name, value in layer.items()}


def fit_logistic(
    df: DataFrame, base: Settings, *overrides: Settings
) -> LogisticRegressionModel:
    """Fit a model on ``label`` and ``features``. Overrides apply to this fit only."""
    estimator = LogisticRegression(family="binomial").setParams(**base)
    params = merge_settings(*overrides).items()
    model = estimator.fit(
        df, {estimator.getParam(name): value for name, value in params}
    )
    drop_training_summary(df.sparkSession, model)
    return model


def fitted_settings(model: LogisticRegressionModel) -> dict[str, Any]:
    """Return all parameters the model was fitted with, including defaults."""
    return dict(
        sorted((param.name, value) for param, value in model.extractParamMap().items())
    )


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic model that scores numeric arrays using native column expressions."""

    weights: Sequence[float]
    intercept: float
    threshold: float = 0.5

    @classmethod
    def of(cls, model: LogisticRegressionModel) -> "LinearClassifier":
        """Create a classifier from a fitted model's weights, intercept and threshold."""
        return cls(
            model.coefficients.toArray().tolist(), model.intercept, model.getThreshold()
        )

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds of class 1, or null unless there is one finite value per weight."""
        dim = len(self.weights)
        weights = lit([float(weight) for weight in self.weights])
        return when(
            is_finite_vector(features, dim),
            dot(features, weights, dim) + self.intercept,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``probability`` and ``prediction`` from the ``features`` array."""
        return (
            df.withColumn("log_odds", self.log_odds(col("features")))
            .withColumn("probability", sigmoid(col("log_odds")))
            .withColumn(
                "prediction", (col("probability") > self.threshold).cast("double")
            )
        )
