"""Backtest the goods recommenders against users' later clicks.

Prediction error on held-out click counts is a poor measure of top-N quality. Instead, every method
is trained on the same click history and evaluated on items that users later clicked for the first
time.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lit,
    when,
)

from clickmill.functions.columns import union_with_label
from clickmill.functions.splits import TEST, TRAIN, in_split, assign_split
from clickmill.models.factorization import LIST_LENGTH, fit_factors
from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import materialize
from clickmill.plans.goods.clicks import PAIR_KEYS, usable_clicks
from clickmill.plans.goods.graph import find_neighbors, recommend_neighbors
from clickmill.plans.goods.ids import IndexedClicks, index_pairs
from clickmill.plans.goods.popularity import rank_by_popularity, recommend_popular
from clickmill.plans.goods.training import GOODS_ALS
from clickmill.session import run_concurrently
from clickmill.sources.documents import read_event_documents
from clickmill.sources.tables import empty_table
from clickmill.storage.workspace import checkpoint

_SCHEMA = (
    "method string, user_count bigint, listed bigint, distinct_goods bigint, hits bigint, "
    "hit_rate double, recall double"
)


def compare_recommenders(
    spark: SparkSession, source: str, test_days: int = 7, limit: int = LIST_LENGTH
) -> DataFrame:
    """Compare popularity, co-click, explicit ALS and implicit ALS on the last ``test_days`` days.

    Only users with clicks before the test period and a newly clicked item within it are evaluated.
    ``hit_rate`` is the fraction of them who were recommended such an item, and ``recall`` is the
    fraction of those items that were recommended. The result is empty if no user qualifies.
    """
    pairs = _split_pairs_by_time(
        usable_clicks(read_event_documents(spark, source)), test_days
    )
    train_pairs = pairs.where(in_split(TRAIN)).drop("side")
    new_items = count_if(in_split(TEST)).alias("new_items")
    user_stats = pairs.groupBy("user_code").agg(
        new_items, bool_or(in_split(TRAIN)).alias("known")
    )
    eval_users = materialize(user_stats.where(col("known") & (col("new_items") > 0)))
    if eval_users.rows == 0:
        return empty_table(spark, _SCHEMA)
    (relevant_count,) = eval_users.frame.agg(F.sum("new_items")).first()
    history = lookup_join(
        train_pairs, {"user_code": eval_users.select("user_code")}, "left_semi"
    )
    recommend_als = partial(
        _recommend_with_als, index_pairs(train_pairs), eval_users.frame, limit
    )
    methods = {
        "popularity": lambda: recommend_popular(
            rank_by_popularity(train_pairs), history, limit
        ),
        "coclicks": lambda: recommend_neighbors(
            find_neighbors(train_pairs), history, limit
        ),
        "explicit_als": partial(recommend_als, implicit=False),
        "implicit_als": partial(recommend_als, implicit=True),
    }

    def evaluate(recommend: Callable[[], DataFrame]) -> DataFrame:
        recs = recommend().join(pairs.where(in_split(TEST)), list(PAIR_KEYS), "left")
        hits = count("side")
        hit_users = count_distinct(when(in_split(TEST), recs.user_code))
        return recs.agg(
            lit(eval_users.rows).cast("bigint").alias("user_count"),
            count("*").alias("listed"),
            count_distinct("item_code").alias("distinct_goods"),
            hits.alias("hits"),
            (hit_users / eval_users.rows).alias("hit_rate"),
            (hits / relevant_count).alias("recall"),
        )

    results = run_concurrently(
        spark, *(partial(evaluate, method) for method in methods.values())
    )
    return union_with_label("method", dict(zip(methods, results)))


def _split_pairs_by_time(clicks: DataFrame, test_days: int) -> DataFrame:
    """Checkpoint each pair's training-period click count; pairs with none form the test split."""
    day = col("received_at").cast("date")
    (last_training_day,) = clicks.agg(date_sub(F.max(day), test_days)).first()
    pairs = clicks.groupBy(*PAIR_KEYS).agg(
        count_if(day <= last_training_day).alias("rating")
    )
    return checkpoint(pairs.withColumn("side", assign_split(col("rating") > 0)))


def _recommend_with_als(
    indexed: IndexedClicks, users: DataFrame, limit: int, implicit: bool
) -> DataFrame:
    ratings = indexed.stored_ratings()
    model = fit_factors(ratings, replace(GOODS_ALS, implicit=implicit))
    target_users = indexed.users.frame.join(users, "user_code", "left_semi")
    return indexed.with_codes(model.top_unrated_items(ratings, target_users, limit))
