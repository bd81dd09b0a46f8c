"""Train the goods recommender on click counts and publish it with its id tables."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from clickmill.functions.metrics import rmse
from clickmill.functions.splits import TEST, TRAIN, in_split, random_split
from clickmill.models.factorization import (
    LIST_LENGTH,
    AlsSettings,
    WarmStartFactors,
    FactorModel,
    fit_factors,
)
from clickmill.models.recommender import Recommender
from clickmill.operators.sizing import measure
from clickmill.plans.goods.clicks import (
    PAIR_KEYS,
    all_clicks,
    audit_pairs,
    count_clicks_per_pair,
    usable_clicks,
)
from clickmill.plans.goods.ids import IndexedClicks, index_clicks, with_new_codes
from clickmill.session import run_concurrently
from clickmill.sources.documents import read_event_documents
from clickmill.storage.workspace import checkpoint

GOODS_ALS = AlsSettings(iterations=20)


class TrainingRun(NamedTuple):
    """The input audit of a training run, with the saved model's test RMSE and predictions."""

    audit: DataFrame
    test_rmse: float | None
    predictions: DataFrame


class RetrainingResult(NamedTuple):
    """The published recommender, reloaded from storage, and the ratings it was trained on."""

    recommender: Recommender
    ratings: DataFrame


def _build_recommender(model: FactorModel, indexed: IndexedClicks) -> Recommender:
    return Recommender(
        indexed.users.frame,
        indexed.items.frame,
        model.users.frame,
        model.items.frame,
        model.rank,
    )


def train_recommender(
    spark: SparkSession,
    source: str,
    model_folder: str,
    settings: AlsSettings = GOODS_ALS,
) -> TrainingRun:
    """Train on 80% of the clicked pairs, publish the model and compute its RMSE on the rest.

    The factors, id tables and input audit are published as one new version of ``model_folder``.
    """
    indexed = index_clicks(all_clicks(read_event_documents(spark, source)))
    split = random_split(*PAIR_KEYS, seed=settings.seed)
    ratings = checkpoint(indexed.ratings().withColumn("side", split))
    model, audit = run_concurrently(
        spark,
        partial(fit_factors, ratings.where(in_split(TRAIN)), settings),
        partial(
            checkpoint,
            audit_pairs(indexed.pairs, (indexed.users.rows, indexed.items.rows)),
        ),
    )
    saved = (
        _build_recommender(model, indexed)
        .publish(model_folder, {"audit": audit})
        .factor_model()
    )
    # Checkpoint to avoid transferring the factors again each time the predictions are read.
    predictions = checkpoint(saved.predict(ratings))
    rmse_expr = rmse(col("rating"), col("prediction"))
    (test_rmse,) = predictions.where(in_split(TEST)).agg(rmse_expr).first()
    return TrainingRun(audit, test_rmse, predictions)


def retrain_recommender(
    spark: SparkSession,
    source: str,
    model_folder: str,
    settings: AlsSettings = GOODS_ALS,
) -> RetrainingResult:
    """Train on all clicks and replace the published factors and id tables as one version."""
    indexed = index_clicks(usable_clicks(read_event_documents(spark, source)))
    ratings = indexed.stored_ratings()
    recommender = _build_recommender(fit_factors(ratings, settings), indexed)
    return RetrainingResult(recommender.publish(model_folder), ratings)


def refresh_recommender(
    spark: SparkSession,
    source: str,
    model_folder: str,
    target: str,
    iterations: int = 3,
    inertia: float = 5.0,
) -> RetrainingResult:
    """Warm-start a saved recommender and train it briefly on new clicks, preserving its ids.

    The original training clicks are unavailable, so factors are regularized toward their saved
    values: the higher the ``inertia``, the less they change. New items are regularized toward the
    mean saved item vector, or a few clicks from one very active user would push them into every
    user's recommendations. New codes get ids and factors; users and items with no new clicks keep
    their factors. The result is published as a version of ``target``, which may be the same as
    ``model_folder``.
    """
    pairs = checkpoint(
        count_clicks_per_pair(usable_clicks(read_event_documents(spark, source)))
    )
    saved = with_new_codes(Recommender.load(spark, model_folder), pairs)
    users, items = run_concurrently(
        spark,
        partial(measure, saved.saved_users.drop("is_new")),
        partial(measure, saved.saved_goods.drop("is_new")),
    )
    ratings = IndexedClicks(pairs, users, items).stored_ratings()
    settings = replace(GOODS_ALS, iterations=iterations, rank=saved.rank)
    warm_start = WarmStartFactors(
        saved.user_vectors(), _warm_start_item_factors(saved), inertia
    )
    refreshed = saved.updated(fit_factors(ratings, settings, warm_start))
    return RetrainingResult(refreshed.publish(target), ratings)


def _warm_start_item_factors(saved: Recommender) -> DataFrame:
    """Return a vector for each item in the id table, imputing missing ones with the mean vector.

    The result is empty if no item vectors were saved.
    """
    vectors = saved.item_vectors()
    mean = vectors.agg(*(avg(col("features")[i]) for i in range(saved.rank))).first()
    if None in mean:
        return vectors
    features = coalesce("features", lit(list(mean))).alias("features")
    items = saved.saved_goods.join(vectors.hint("merge"), "item_id", "left")
    return items.select("item_id", features)


def recommend_from_implicit_feedback(
    clicks: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top items from implicit ALS, which treats click counts as confidence."""
    indexed = index_clicks(clicks)
    ratings = indexed.stored_ratings()
    recs = fit_factors(ratings, replace(GOODS_ALS, implicit=True)).top_items(limit)
    enriched = indexed.with_codes(recs.join(ratings, ["user_id", "item_id"], "left"))
    user_clicks = coalesce("rating", lit(0)).alias("own_clicks")
    return enriched.select("user_code", "rank", "item_code", "score", user_clicks)
