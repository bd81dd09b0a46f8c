"""Gradient-boosted trees for binary classification, standalone or as features for a linear model."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from clickmill.functions.metrics import sigmoid
from clickmill.functions.splits import DEFAULT_SEED
from clickmill.functions.vectors import sparse_vector
from clickmill.jvm import Split, tree_splits
from clickmill.models.logistic import LinearClassifier, Settings, fit_logistic
from clickmill.session import get_max_task_rows
from clickmill.storage.workspace import checkpoint, get_shared_folder

# MLlib stores a bin for every feature, even in sparse rows. Memory use is estimated in the small
# rows that ``get_max_task_rows`` counts: features per small row, plus a fixed per-row overhead.
_SLOTS_PER_SMALL_ROW = 4
_SMALL_ROWS_BESIDE_SLOTS = 8

# MLlib scales features by a variance that treats a weighted row as one sample. Capping each row at
# 1 / _WEIGHT_SHARES of the total weight matches the unaggregated variance to within that fraction.
_WEIGHT_SHARES = 1_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters: number of trees, maximum depth, learning rate and seed."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.3
    seed: int = DEFAULT_SEED


DEFAULT_TREES = TreeSettings()


def fit_trees(
    rows: DataFrame, settings: TreeSettings = DEFAULT_TREES
) -> GBTClassificationModel:
    """Train gradient-boosted trees with log loss on ``label`` and ``features``."""
    # With a checkpoint directory set, MLlib truncates its lineage every ten trees.
    get_shared_folder(rows.sparkSession)
    estimator = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    return estimator.fit(_repartition_if_oversized(rows.select("label", "features")))


def _repartition_if_oversized(rows: DataFrame) -> DataFrame:
    """Repartition if any partition would exceed task memory in MLlib's training representation.

    Spark splits files by compressed size, which greatly underestimates this for sparse vectors.
    """
    spark, first_row = rows.sparkSession, rows.first()
    if first_row is None:
        return rows
    row_cost = (
        len(first_row.features) // _SLOTS_PER_SMALL_ROW + _SMALL_ROWS_BESIDE_SLOTS
    )
    max_rows = max(1, get_max_task_rows(spark) // row_cost)
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    largest_size, total_rows = partition_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    if largest_size <= max_rows:
        return rows
    cores = spark.sparkContext.defaultParallelism
    repartitioned = rows.repartition(cores * math.ceil(total_rows / (cores * max_rows)))
    # MLlib samples rows by position to find split thresholds, and shuffle order is nondeterministic.
    return repartitioned.sortWithinPartitions(xxhash64("label", "features"))


def with_staged_log_odds(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``log_odds``, an array of the cumulative log-odds after each boosting stage."""
    scored, stages = rows, [lit(0.0)]
    for index, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        stage_col = f"_stage_{index}"
        predictions = tree.transform(scored, {tree.predictionCol: stage_col})
        # MLlib's boosting margin is half the log-odds.
        scored = predictions.withColumn(
            stage_col, stages[-1] + 2 * weight * col(stage_col)
        )
        stages.append(col(stage_col))
    return scored.select(*rows.columns, array(*stages[1:]).alias("log_odds"))


def leaves_as_features(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``leaves``, the leaf index per tree, and replace ``features`` with its one-hot encoding."""
    leaf_params = {
        model.leafCol: "leaves",
        model.probabilityCol: "",
        model.rawPredictionCol: "",
    }
    leaves_df = model.transform(rows, leaf_params).select(
        *rows.columns, vector_to_array(col("leaves")).cast("array<int>").alias("leaves")
    )
    return leaves_df.withColumn("features", _one_hot_leaves(model))


def _one_hot_leaves(model: GBTClassificationModel) -> Column:
    n_trees = model.getNumTrees
    leaves_per_tree = 2 ** model.getMaxDepth()
    indices = array(
        *(col("leaves")[tree] + tree * leaves_per_tree for tree in range(n_trees))
    )
    return sparse_vector(
        n_trees * leaves_per_tree, indices, array_repeat(lit(1.0), n_trees)
    )


def predict_leaves(
    model: GBTClassificationModel, columns: Sequence[str]
) -> list[Column]:
    """Return a leaf index expression for each tree, given one scalar column per feature."""

    def to_sql(split: Split | None, leaf_ids: Iterator[int]) -> str:
        if split is None:
            return str(next(leaf_ids))
        left = to_sql(split.left, leaf_ids)
        right = to_sql(split.right, leaf_ids)
        return f"if(`{columns[split.slot]}` <= double('{split.threshold!r}'), {left}, {right})"

    return [expr(to_sql(tree_splits(tree), count())) for tree in model.trees]


def fit_leaf_model(
    model: GBTClassificationModel,
    rows: DataFrame,
    leaves: Sequence[Column],
    settings: Settings,
) -> LinearClassifier:
    """Fit a logistic regression of ``label`` on the one-hot encoded leaf indices.

    Rows with the same leaves and label are equivalent for training, so large inputs are aggregated
    into weighted rows.
    """
    leaves_df = rows.select("label", array(*leaves).alias("leaves"))
    max_weight = math.ceil(rows.count() / _WEIGHT_SHARES)
    if max_weight <= 1:
        unweighted = leaves_df.withColumn("features", _one_hot_leaves(model))
        return LinearClassifier.of(fit_logistic(unweighted, settings))
    group_counts = leaves_df.groupBy("leaves", "label").count()
    repartitioned = group_counts.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    encoded = checkpoint(
        repartitioned.select("label", "count", _one_hot_leaves(model).alias("features"))
    )
    remaining = explode(sequence("count", lit(1), lit(-max_weight))).alias("remaining")
    weighted = encoded.select("label", "features", remaining).select(
        "label", "features", least("remaining", lit(max_weight)).alias("weight")
    )
    return LinearClassifier.of(
        fit_logistic(weighted, settings, {"weightCol": "weight"})
    )


def leaf_probability(leaf_model: LinearClassifier, leaves: Sequence[Column]) -> Column:
    """Return the probability of class 1 from a linear model trained on one-hot encoded leaves."""
    leaves_per_tree = len(leaf_model.weights) // len(leaves)
    weights = (
        lit(leaf_model.weights[tree * leaves_per_tree : (tree + 1) * leaves_per_tree])[
            leaf
        ]
        for tree, leaf in enumerate(leaves)
    )
    # Chained additions would generate a single method for all trees, too large for the JVM to compile.
    log_odds = aggregate(array(*weights), lit(0.0), lambda acc, weight: acc + weight)
    return sigmoid(log_odds + leaf_model.intercept)


def read_tree_nodes(spark: SparkSession, saved_model: str) -> DataFrame:
    """Read a saved model as one row per tree node.

    A sample goes left if the feature at index ``slot`` is at most ``threshold``. For leaf nodes,
    the slot, threshold, gain and children are null.
    """
    node = col("nodeData")
    is_split = node["leftChild"] >= 0
    return spark.read.parquet(f"{saved_model}/data").select(
        col("treeID").alias("tree_no"),
        node["id"].alias("node_no"),
        when(is_split, node["split"]["featureIndex"]).cast("bigint").alias("slot"),
        when(is_split, node["split"]["leftCategoriesOrThreshold"][0]).alias(
            "threshold"
        ),
        when(is_split, node["gain"]).alias("gain"),
        when(is_split, node["leftChild"]).alias("left_node"),
        when(is_split, node["rightChild"]).alias("right_node"),
        node["rawCount"].alias("row_count"),
        node["prediction"].alias("vote"),
    )
