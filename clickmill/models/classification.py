"""Shared scoring and evaluation helpers for binary classifiers."""

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from clickmill.functions.metrics import accuracy, log_loss
from clickmill.operators.roc import roc_area


def with_probability(
    model: ProbabilisticClassificationModel, df: DataFrame
) -> DataFrame:
    """Score ``features`` with the model and add the ``probability`` of class 1."""
    probability = vector_to_array(col(model.getProbabilityCol()))[1]
    return model.transform(df).select(*df.columns, probability.alias("probability"))


def quality_by_group(scored: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Compute accuracy, unclipped log loss and exact ROC AUC for each group.

    Expects ``prediction`` and ``log_odds`` columns.
    """
    metrics_df = scored.groupBy(group_col).agg(
        count("*").alias("row_count"),
        accuracy(col(label_col), col("prediction")).alias("accuracy"),
        avg(log_loss(col(label_col), col("log_odds"))).alias("log_loss"),
    )
    return metrics_df.join(
        roc_area(scored, group_col, label_col, "log_odds"), group_col
    )
