"""Evaluation metrics and loss functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, exp, greatest, lit, log1p, sqrt, when


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error over rows with a prediction; null if there are none."""
    return sqrt(avg(F.pow(actual.cast("double") - predicted, 2)))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def log_loss(label: Column, log_odds: Column) -> Column:
    """Compute the per-row negative log-likelihood, numerically stable for extreme log-odds."""
    negative_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(log_odds)))


def accuracy(label: Column, predicted: Column) -> Column:
    """Compute the fraction of rows predicted correctly; null for empty input."""
    return avg((label == predicted).cast("double"))
