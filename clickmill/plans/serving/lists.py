"""Top-N recommendations from a saved recommender. Ids without a code are still ranked."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sqrt

from clickmill.functions.vectors import dot
from clickmill.models.factorization import LIST_LENGTH
from clickmill.models.recommender import Recommender
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ranking import collect_ranked_lists
from clickmill.operators.search import top_scores
from clickmill.operators.sizing import Sized, materialize, measure
from clickmill.plans.goods.clicks import PAIR_KEYS
from clickmill.session import run_concurrently
from clickmill.storage.versions import publish_tables


class PublishedRecommendations(NamedTuple):
    """The published recommendation tables, read back from storage."""

    goods_for_users: DataFrame
    users_for_goods: DataFrame


def best_goods(
    saved: Recommender, user_codes: DataFrame | None, limit: int
) -> DataFrame:
    """Return the top items for each known user, optionally restricted to ``user_codes``."""
    users, items = _prepare_search_inputs(
        saved.known_users(), user_codes, saved.item_vectors()
    )
    return top_scores(users.select("user_id", "user_code", "features"), items, limit)


def recommend_users_for_items(
    saved: Recommender, item_codes: DataFrame, limit: int
) -> DataFrame:
    """Return the top users for each known item in ``item_codes``."""
    items, users = _prepare_search_inputs(
        saved.known_items(), item_codes, saved.user_vectors()
    )
    return top_scores(items.select("item_id", "item_code", "features"), users, limit)


def _prepare_search_inputs(
    queries: DataFrame, codes: DataFrame | None, candidates: DataFrame
) -> list[Sized]:
    if codes is not None:
        queries = queries.join(codes.distinct(), codes.columns, "left_semi")
    return run_concurrently(
        queries.sparkSession,
        partial(materialize, queries),
        partial(measure, candidates),
    )


def best_goods_by_code(
    saved: Recommender, user_codes: DataFrame | None = None, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``best_goods`` recommendations with ``item_code`` added where available."""
    recs, item_codes = run_concurrently(
        saved.saved_goods.sparkSession,
        partial(best_goods, saved, user_codes, limit),
        partial(measure, saved.saved_goods),
    )
    recs_with_codes = lookup_join(recs, {"item_id": item_codes}, "left", costly=True)
    return recs_with_codes.select(
        "user_id", "user_code", "rank", "item_id", "item_code", "score"
    )


def collect_lists_by_user(recs: DataFrame) -> DataFrame:
    """Collect ``best_goods_by_code`` rows into rank-ordered arrays for lookup by user key."""
    array_columns = {
        "item_ids": "item_id",
        "item_codes": "item_code",
        "scores": "score",
    }
    return collect_ranked_lists(recs, ["user_id", "user_code"], **array_columns)


def best_users(saved: Recommender, limit: int = LIST_LENGTH) -> DataFrame:
    """Return the top users for each item that has factors, with ``user_code`` where available."""
    recs, user_codes = run_concurrently(
        saved.saved_users.sparkSession,
        lambda: saved.factor_model().top_users(limit),
        partial(measure, saved.saved_users),
    )
    recs_with_codes = lookup_join(recs, {"user_id": user_codes}, "left", costly=True)
    return recs_with_codes.select("item_id", "rank", "user_id", "user_code", "score")


def serve_recommendations(
    spark: SparkSession, model_folder: str, target: str, limit: int = LIST_LENGTH
) -> PublishedRecommendations:
    """Load a saved recommender and publish the top items per user and top users per item."""
    recommender = Recommender.load(spark, model_folder)
    top_items, top_users = run_concurrently(
        spark,
        partial(best_goods_by_code, recommender, limit=limit),
        partial(best_users, recommender, limit),
    )
    return PublishedRecommendations(
        **publish_tables(
            spark, target, PublishedRecommendations(top_items, top_users)._asdict()
        )
    )


def known_sides(saved: Recommender) -> list[Sized]:
    """Materialize the users and items that have both a code and a factor vector."""
    factor_dfs = (saved.known_users(), saved.known_items())
    return run_concurrently(
        factor_dfs[0].sparkSession, *(partial(materialize, df) for df in factor_dfs)
    )


def top_unseen(users: Sized, items: Sized, pairs: DataFrame, limit: int) -> DataFrame:
    """Return each user's top unseen items with their codes.

    ``pairs`` contains the distinct (``user_code``, ``item_code``) pairs to exclude.
    """
    item_ids = items.select("item_id", "item_code")
    id_lookups = {
        "user_code": users.select("user_id", "user_code"),
        "item_code": item_ids,
    }
    seen_pairs = lookup_join(pairs.select(*PAIR_KEYS), id_lookups, costly=True)
    return lookup_join(
        top_scores(users, items, limit, seen_pairs), {"item_id": item_ids}, costly=True
    )


def recommend_unseen_goods(
    saved: Recommender, clicks: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the top known items that each known user has not clicked."""
    recs = top_unseen(*known_sides(saved), clicks.select(*PAIR_KEYS).distinct(), limit)
    return recs.select("user_code", "rank", "item_code", "score")


def find_similar_goods(saved: Recommender, limit: int = LIST_LENGTH) -> DataFrame:
    """Return the most similar other items for each item, by cosine similarity of their factors."""
    features = col("features")
    unit_vector = array(*(features[i] / col("length") for i in range(saved.rank)))
    normalized = measure(
        saved.item_vectors()
        .withColumn("length", sqrt(dot(features, features, saved.rank)))
        .where(col("length") > 0)
        .select("item_id", unit_vector.alias("features"))
    )
    self_pairs = normalized.frame.select("item_id", col("item_id").alias("similar_id"))
    similar_items = top_scores(
        normalized,
        normalized.select("features", similar_id="item_id"),
        limit,
        self_pairs,
    )
    return similar_items.withColumnRenamed("score", "cosine")
