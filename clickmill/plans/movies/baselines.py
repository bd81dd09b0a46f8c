"""Mean and bias baseline predictors for benchmarking recommenders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    first,
    inline,
    isnotnull,
    lit,
    struct,
)

from clickmill.functions.columns import union_with_label
from clickmill.functions.metrics import rmse
from clickmill.operators.lookup import RepeatedLookup, lookup_join
from clickmill.operators.sizing import Sized, materialize
from clickmill.plans.movies.ratings import TrainTestSplit
from clickmill.storage.workspace import checkpoint


def evaluate_means(split: TrainTestSplit) -> DataFrame:
    """Compute the test RMSE of the global, per-user and per-movie mean training ratings."""
    groups = split.train.groupingSets(
        [["user_id"], ["movie_id"], []], "user_id", "movie_id"
    )
    means = materialize(groups.agg(avg("rating").alias("mean")))
    is_user_mean = isnotnull("user_id")
    is_movie_mean = isnotnull("movie_id")
    (global_mean,) = (
        means.frame.where(~is_user_mean & ~is_movie_mean).agg(first("mean")).first()
    )
    lookups = {
        "user_id": means.where(is_user_mean).select("user_id", user_mean="mean"),
        "movie_id": means.where(is_movie_mean).select("movie_id", movie_mean="mean"),
    }
    test = split.test.withColumn("global_mean", lit(global_mean).cast("double"))
    predictions = lookup_join(test, lookups, "left")
    results = (
        struct(
            lit(name).alias("predictor"),
            count("*").alias("test_rows"),
            count(name).alias("scored_rows"),
            rmse(col("rating"), col(name)).alias("rmse"),
        )
        for name in ("global_mean", "user_mean", "movie_mean")
    )
    return predictions.agg(array(*results).alias("results")).select(inline("results"))


def fit_biases(
    ratings: DataFrame, iterations: int = 5, damping: float = 10.0
) -> DataFrame:
    """Fit movie and user biases relative to the global mean rating, using alternating updates.

    ``damping`` is added to the rating count, which shrinks biases with few ratings toward 0.
    """
    # Range partitioning by pair keeps most users in one partition but splits heavily skewed ones.
    pairs = checkpoint(
        ratings.groupBy("user_id", "movie_id")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("total"))
        .repartitionByRange("user_id", "movie_id")
    )
    (global_mean,) = pairs.agg(F.sum("total") / F.sum("ratings")).first()

    def update_biases(key: str, df: DataFrame) -> Sized:
        residual = F.sum(col("total") - col("ratings") * (col("bias") + global_mean))
        bias = residual / (F.sum("ratings") + damping)
        return materialize(
            df.groupBy(key).agg(
                F.sum("ratings").alias("rating_count"), bias.alias("bias")
            )
        )

    with_user_bias = pairs.withColumn("bias", lit(0.0))
    with RepeatedLookup(pairs, "user_id") as by_user, RepeatedLookup(
        pairs, "movie_id"
    ) as by_movie:
        for _ in range(iterations):
            movie_biases = update_biases("movie_id", with_user_bias)
            user_biases = update_biases(
                "user_id", by_movie.join(movie_biases.select("movie_id", "bias"))
            )
            with_user_bias = by_user.join(user_biases.select("user_id", "bias"))
    columns = ("entity_id", "rating_count", "bias")
    return union_with_label(
        "kind",
        {
            "user": user_biases.frame.toDF(*columns),
            "movie": movie_biases.frame.toDF(*columns),
        },
    )
