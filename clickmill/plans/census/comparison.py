"""Compare the three income classifiers on held-out files to evaluate the benefit of stacking."""

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at

from clickmill.functions.columns import union_with_label
from clickmill.functions.splits import TEST, TRAIN, in_split, assign_split
from clickmill.models.boosting import (
    fit_trees,
    leaves_as_features,
    with_staged_log_odds,
)
from clickmill.models.classification import quality_by_group
from clickmill.models.logistic import fit_logistic
from clickmill.plans.census.classifiers import LOGISTIC_SETTINGS, build_split_vectors
from clickmill.plans.census.cleaning import clean_rows
from clickmill.plans.census.features import is_base_file
from clickmill.session import run_concurrently
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import empty_table
from clickmill.storage.workspace import checkpoint

_SCHEMA = (
    "model string, test_rows bigint, accuracy double, log_loss double, roc_area double"
)


def compare_classifiers(spark: SparkSession, source: str) -> DataFrame:
    """Train each classifier on the base files and evaluate it on the later files.

    The result is empty if either split has no complete rows.
    """
    vectors = build_split_vectors(
        clean_rows(read_lines(spark, source)), assign_split(is_base_file())
    )
    train = vectors.where(in_split(TRAIN))
    test = vectors.where(in_split(TEST))
    if train.isEmpty():
        return empty_table(spark, _SCHEMA)
    trees, logistic_scores = run_concurrently(
        spark,
        partial(fit_trees, train),
        partial(_predict_logistic_log_odds, train, test),
    )
    staged = with_staged_log_odds(trees, test)
    leaf_features = (leaves_as_features(trees, split_df) for split_df in (train, test))
    scores = {
        "logistic": logistic_scores,
        "trees": staged.select("label", element_at("log_odds", -1).alias("log_odds")),
        "trees_then_logistic": _predict_logistic_log_odds(*leaf_features),
    }
    prediction = (col("log_odds") > 0).cast("double")
    scored = checkpoint(union_with_label("model", scores)).withColumn(
        "prediction", prediction
    )
    return quality_by_group(scored, "model", "label").withColumnRenamed(
        "row_count", "test_rows"
    )


def _predict_logistic_log_odds(train: DataFrame, test: DataFrame) -> DataFrame:
    scored = fit_logistic(train, LOGISTIC_SETTINGS).transform(test)
    return scored.select(
        "label", vector_to_array(col("rawPrediction"))[1].alias("log_odds")
    )
