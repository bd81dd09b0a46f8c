import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, spark_partition_id

from clickmill.models import boosting
from clickmill.models.classification import with_probability
from clickmill.models.logistic import CONVERGENCE_SETTINGS, fit_logistic
from clickmill.session import TASK_ROWS_KEY, session_settings
from tests.support import assert_same_rows

FEATURE_COLUMNS = ("score", "clicks")


def make_labelled_df(spark):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "id",
        "sin(id) AS score",
        "id % 11 AS clicks",
        "double(sin(id) + id % 11 / 5 + pmod(xxhash64(id), 30) / 10 > 3) AS label",
    )
    return df.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))


def test_oversized_partition_is_repartitioned_before_training(spark, monkeypatch):
    monkeypatch.setattr(GBTClassifier, "fit", lambda _, df: df)
    labelled_df = make_labelled_df(spark).select("label", "features")
    with session_settings(spark, {TASK_ROWS_KEY: 2400}):
        training_df = boosting.fit_trees(labelled_df)
    assert_same_rows(training_df, labelled_df.toArrow())
    partition_sizes_df = training_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in partition_sizes_df.collect()) <= 300
    assert boosting.fit_trees(labelled_df).rdd.getNumPartitions() == 1


def test_weighted_leaf_model_matches_unaggregated_fit(spark, monkeypatch):
    labelled_df = make_labelled_df(spark)
    settings = {"regParam": 0.01, **CONVERGENCE_SETTINGS}
    fit_stats = []
    trees = boosting.fit_trees(labelled_df, boosting.TreeSettings(trees=2, depth=2))
    leaf_features_df = boosting.leaves_as_features(trees, labelled_df)
    expected_df = with_probability(
        fit_logistic(leaf_features_df, settings), leaf_features_df
    )

    def spy_fit_logistic(weighted_df, *args):
        fit_stats.extend(weighted_df.agg(count("*"), F.sum("weight")).first())
        return fit_logistic(weighted_df, *args)

    monkeypatch.setattr(boosting, "_WEIGHT_SHARES", 1000)
    monkeypatch.setattr(boosting, "fit_logistic", spy_fit_logistic)
    leaf_cols = boosting.predict_leaves(trees, FEATURE_COLUMNS)
    leaf_model = boosting.fit_leaf_model(trees, labelled_df, leaf_cols, settings)
    probability_col = boosting.leaf_probability(leaf_model, leaf_cols)
    comparison_pdf = expected_df.select(
        "probability", probability_col.alias("found")
    ).toPandas()
    fitted_row_count, total_weight = fit_stats
    assert fitted_row_count < 1100 and total_weight == 3000
    assert expected_df.where(col("leaves") != array(*leaf_cols)).isEmpty()
    np.testing.assert_allclose(
        comparison_pdf.found, comparison_pdf.probability, atol=1e-4
    )
