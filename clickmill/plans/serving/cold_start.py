"""Recommendations for cold-start users, either on their own or together with known users."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, monotonically_increasing_id, when

from clickmill.functions.columns import union_with_label
from clickmill.models.factorization import LIST_LENGTH
from clickmill.models.recommender import Recommender
from clickmill.operators.least_squares import solve_per_key
from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import Sized, materialize
from clickmill.plans.goods.clicks import count_clicks_per_pair
from clickmill.plans.goods.popularity import rank_by_popularity, recommend_popular
from clickmill.plans.goods.training import GOODS_ALS
from clickmill.plans.serving.lists import known_sides, top_unseen
from clickmill.session import run_concurrently, get_max_task_rows
from clickmill.sources.documents import GOODS_CLICK, read_event_documents
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import checkpoint


def _materialize_user_activity(events: DataFrame) -> DataFrame:
    """Checkpoint click counts (``rating``) per logged-in user and item.

    Non-click events are counted under a null ``item_code``.
    """
    item_code = when(
        col("event_name") == GOODS_CLICK, col("event_variable.commodity_no")
    )
    activity = events.select(
        col("login_user_id").alias("user_code"), item_code.alias("item_code")
    )
    return checkpoint(count_clicks_per_pair(activity.where(isnotnull("user_code"))))


def _exclude_users(pairs: DataFrame, users: Sized, costly: bool = False) -> DataFrame:
    return lookup_join(
        pairs, {"user_code": users.select("user_code")}, "left_anti", costly
    )


def _solve_user_factors(
    pairs: DataFrame, items: Sized, rank: int, regularisation: float
) -> DataFrame:
    ratings = lookup_join(pairs, {"item_code": items})
    if items.rows <= get_max_task_rows(pairs.sparkSession):
        # Each user has at most one row per item, so their rows fit in one task. Shuffling the rows
        # is much cheaper than shuffling partial aggregates.
        ratings = ratings.repartition("user_code")
    ratings = ratings.withColumns(
        {
            "observations": lit(1),
            "weight": lit(1.0),
            "target": col("rating").cast("double"),
        }
    )
    factors = solve_per_key(ratings, "user_code", rank, regularisation)
    return factors.select(
        "user_code", "features", col("observations").alias("rated_items")
    )


def fold_in_users(
    saved: Recommender,
    clicks: DataFrame,
    regularisation: float = GOODS_ALS.regularisation,
) -> DataFrame:
    """Compute ``features`` for unknown users with one ALS step, holding the item factors fixed."""
    users, items = known_sides(saved)
    new_user_pairs = _exclude_users(count_clicks_per_pair(clicks), users, costly=True)
    return _solve_user_factors(new_user_pairs, items, saved.rank, regularisation)


def recommend_popular_unseen_goods(
    saved: Recommender, events: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the most popular unclicked items for each unknown user in ``events``."""
    pairs, known_users = run_concurrently(
        events.sparkSession,
        partial(_materialize_user_activity, events),
        partial(materialize, saved.known_users().select("user_code")),
    )
    return recommend_popular(
        rank_by_popularity(pairs), _exclude_users(pairs, known_users), limit
    )


def serve_active_users(
    spark: SparkSession,
    source: str,
    model_folder: str,
    target: str,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Publish recommendations of unclicked items for all known and unknown users in the events.

    ``basis`` records the strategy used, in order of preference: ``saved`` (the user's saved
    factors), ``folded_in`` (factors computed from their clicks on known items) or ``popular``
    (the popularity fallback, which has a null score).
    """
    recommender = Recommender.load(spark, model_folder)
    pairs, (users, items) = run_concurrently(
        spark,
        partial(_materialize_user_activity, read_event_documents(spark, source)),
        partial(known_sides, recommender),
    )
    new_user_pairs = checkpoint(_exclude_users(pairs, users))
    factors_by_basis = {
        "saved": users.frame.join(
            pairs.select("user_code").distinct(), "user_code", "left_semi"
        ),
        "folded_in": _solve_user_factors(
            new_user_pairs, items, recommender.rank, GOODS_ALS.regularisation
        ),
    }
    # The top-N search needs a unique numeric id per user. Materializing keeps these ids stable.
    surrogate_id = monotonically_increasing_id().alias("user_id")
    user_factors = materialize(
        union_with_label("basis", factors_by_basis).select(
            surrogate_id, "user_code", "basis", "features"
        )
    )
    personalized, popular = run_concurrently(
        spark,
        partial(top_unseen, user_factors, items, pairs, limit),
        lambda: recommend_popular(
            rank_by_popularity(pairs),
            _exclude_users(new_user_pairs, user_factors),
            limit,
        ),
    )
    combined = personalized.unionByName(popular, allowMissingColumns=True).fillna(
        {"basis": "popular"}
    )
    recs = combined.select("user_code", "basis", "rank", "item_code", "score")
    return publish_tables(spark, target, {"goods_for_users": recs})["goods_for_users"]
