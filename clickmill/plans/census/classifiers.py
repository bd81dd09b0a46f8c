"""High-income classifiers: gradient-boosted trees, logistic regression and a stacked model.

If the training set is empty, all rows are returned with null scores.
"""

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, lit, posexplode, transform, when

from clickmill.functions.metrics import log_loss, sigmoid
from clickmill.functions.splits import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    in_split,
    random_split,
    assign_split,
)
from clickmill.models.boosting import (
    DEFAULT_TREES,
    TreeSettings,
    fit_trees,
    leaves_as_features,
    with_staged_log_odds,
)
from clickmill.models.classification import with_probability
from clickmill.models.logistic import fit_logistic
from clickmill.operators.slots import SlotEncoder
from clickmill.plans.census.cleaning import clean_rows
from clickmill.plans.census.features import (
    FEATURE_LAYOUT,
    is_base_file,
    select_labelled_vectors,
    load_encoder,
    read_vectors,
)
from clickmill.session import run_concurrently
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import table_path
from clickmill.storage.folders import exists, new_folder
from clickmill.storage.versions import get_current_version_path, get_next_version_path
from clickmill.storage.workspace import checkpoint

LOGISTIC_SETTINGS = {"regParam": 0.01}


class EmptyTrainingSetError(ValueError):
    """Raised when a model cannot be published because its training set is empty."""


class IncomeModel(NamedTuple):
    """Boosted trees, their feature encoder and, if stacked, a logistic model on leaf features."""

    encoder: SlotEncoder
    trees: GBTClassificationModel
    trees_path: str
    leaf_model: LogisticRegressionModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the high-income ``probability``. All five numeric features must be non-null."""
        encoded = self.encoder.encode(df)
        if self.leaf_model is None:
            scored = with_probability(self.trees, encoded)
        else:
            scored = with_probability(
                self.leaf_model, leaves_as_features(self.trees, encoded)
            )
        return scored.select(*df.columns, "probability")


class StagedScores(NamedTuple):
    """Train and test log loss by tree count, the best tree count, and per-row probabilities."""

    losses: DataFrame
    best_tree_count: int | None
    rows: DataFrame


def with_prediction(scored: DataFrame) -> DataFrame:
    """Return each line's label, probability and prediction, which is 1 if probability > 0.5."""
    prediction = (col("probability") > 0.5).cast("double").alias("prediction")
    return scored.select("line_id", "label", "probability", prediction)


def _with_null_scores(vectors: DataFrame, **dtypes: str) -> DataFrame:
    return vectors.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


def build_split_vectors(df: DataFrame, split: Column) -> DataFrame:
    """Checkpoint one-hot vectors with their split (``side``), fitting on training rows only."""
    df = checkpoint(df.withColumn("side", split).drop("file_name", "label_text"))
    encoder = FEATURE_LAYOUT.fit(df.where(in_split(TRAIN)))
    return checkpoint(select_labelled_vectors(encoder.encode(df), "side"))


def train_trees_on_vectors(
    spark: SparkSession, source: str, settings: TreeSettings = DEFAULT_TREES
) -> DataFrame:
    """Train boosted trees on a folder of prepared vectors and score all of its rows."""
    vectors = read_vectors(spark, source)
    if vectors.isEmpty():
        return with_prediction(_with_null_scores(vectors, probability="double"))
    return with_prediction(with_probability(fit_trees(vectors, settings), vectors))


def score_with_logistic(vectors: DataFrame) -> DataFrame:
    """Fit logistic regression on the training split and add a ``probability`` to every row."""
    train = vectors.where(in_split(TRAIN))
    if train.isEmpty():
        return _with_null_scores(vectors, probability="double")
    return with_probability(fit_logistic(train, LOGISTIC_SETTINGS), vectors)


def fit_stacked_model(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit trees and a logistic model on their leaf features using a random 80%; score all rows."""
    vectors = build_split_vectors(df, random_split("line_id", seed=seed))
    train = vectors.where(in_split(TRAIN))
    if train.isEmpty():
        leaf_features = _with_null_scores(vectors, leaves="array<int>")
    else:
        leaf_features = checkpoint(leaves_as_features(fit_trees(train), vectors))
    return score_with_logistic(leaf_features).drop("features")


def score_after_each_tree(
    spark: SparkSession, source: str, settings: TreeSettings = DEFAULT_TREES
) -> StagedScores:
    """Train boosted trees on the base files and evaluate each boosting stage on the later files."""
    vectors = build_split_vectors(
        clean_rows(read_lines(spark, source)), assign_split(is_base_file())
    )
    train = vectors.where(in_split(TRAIN))
    if train.isEmpty():
        staged = _with_null_scores(vectors, log_odds="array<double>")
    else:
        staged = with_staged_log_odds(fit_trees(train, settings), vectors)
    staged = checkpoint(staged.drop("features"))
    loss = log_loss(col("label"), col("stage_odds"))
    losses = checkpoint(
        staged.select(
            "side", "label", posexplode("log_odds").alias("stage", "stage_odds")
        )
        .groupBy((col("stage") + 1).alias("tree_count"))
        .agg(
            *(
                avg(when(in_split(name), loss)).alias(f"{name}_loss")
                for name in (TRAIN, TEST)
            )
        )
    )
    best_stage = (
        losses.where(isnotnull("test_loss")).orderBy("test_loss", "tree_count").first()
    )
    probabilities = transform("log_odds", sigmoid).alias("probabilities")
    scored = staged.select("line_id", "label", "side", probabilities)
    return StagedScores(
        losses.orderBy("tree_count"), best_stage and best_stage.tree_count, scored
    )


def train_income_model(
    spark: SparkSession,
    source: str,
    model_folder: str,
    settings: TreeSettings = DEFAULT_TREES,
    stacked: bool = False,
) -> str:
    """Train boosted trees on the base files and publish them with their dictionary as one version.

    If ``stacked`` is set, the model scores rows with a logistic regression on the leaf features.
    """
    base_lines = read_lines(spark, source).where(is_base_file())
    clean_df = checkpoint(clean_rows(base_lines).drop("file_name", "label_text"))
    encoder = FEATURE_LAYOUT.fit(clean_df)
    if encoder.dictionary.rows == 0:
        raise EmptyTrainingSetError(f"{source} has no complete line in a base file")
    vectors = checkpoint(select_labelled_vectors(encoder.encode(clean_df)))
    trees = fit_trees(vectors, settings)
    with new_folder(spark, get_next_version_path(spark, model_folder)) as version:
        run_concurrently(
            spark,
            lambda: encoder.dictionary.frame.write.parquet(
                table_path(version.path, "dictionary")
            ),
            lambda: trees.save(f"{version.path}/trees"),
        )
        if stacked:
            leaf_features = checkpoint(leaves_as_features(trees, vectors))
            fit_logistic(leaf_features, LOGISTIC_SETTINGS).save(
                f"{version.path}/leaf_model"
            )
    return version.path


def load_income_model(spark: SparkSession, model_folder: str) -> IncomeModel:
    """Load the current model version published by ``train_income_model``."""
    version_path = get_current_version_path(spark, model_folder)
    trees_path = f"{version_path}/trees"
    leaf_path = f"{version_path}/leaf_model"
    encoder, trees, leaf_model = run_concurrently(
        spark,
        lambda: load_encoder(spark, version_path),
        lambda: GBTClassificationModel.load(trees_path),
        lambda: (
            LogisticRegressionModel.load(leaf_path)
            if exists(spark, leaf_path)
            else None
        ),
    )
    return IncomeModel(encoder, trees, trees_path, leaf_model)
