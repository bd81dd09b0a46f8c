"""Queries that run the serving jobs on the saved recommender and events in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from clickmill.models.factorization import LIST_LENGTH
from clickmill.models.recommender import Recommender
from clickmill.operators.search import approximate_top_scores
from clickmill.plans.goods.clicks import PAIR_KEYS, count_clicks_per_pair, usable_clicks
from clickmill.plans.goods.ids import IdTables, union_id_tables
from clickmill.plans.goods.training import refresh_recommender
from clickmill.plans.serving import cold_start, lists, monitoring, reranking
from clickmill.plans.serving.export import export_to_mllib
from clickmill.sources.documents import USER_VIDEO
from clickmill.sources.tables import read_table, table_path
from clickmill.storage.workspace import make_scratch_path


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_clicks(read_table(spark, data_dir, "event_docs"))


def _read_video_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_docs").where(
        col("event_name") == USER_VIDEO
    )


def goods_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's top 10 items with their codes, as published by the serving job."""
    target = make_scratch_path(spark, "lists")
    return lists.serve_recommendations(spark, data_dir, target).goods_for_users


def lists_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's top 10 items as one row, ready to load into a key-value store."""
    return lists.collect_lists_by_user(
        lists.best_goods_by_code(Recommender.load(spark, data_dir))
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users for each item."""
    return lists.best_users(Recommender.load(spark, data_dir))


def goods_for_video_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items for each known user with a video event."""
    user_codes = _read_video_events(spark, data_dir).select(
        col("login_user_id").alias("user_code")
    )
    return lists.best_goods(Recommender.load(spark, data_dir), user_codes, LIST_LENGTH)


def users_for_video_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users for each known item featured in a video."""
    item_codes = _read_video_events(spark, data_dir).select(
        col("event_variable.commodity_no").alias("item_code")
    )
    return lists.recommend_users_for_items(
        Recommender.load(spark, data_dir), item_codes, LIST_LENGTH
    )


def unseen_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's top 10 unclicked items."""
    return lists.recommend_unseen_goods(
        Recommender.load(spark, data_dir), _clicks(spark, data_dir)
    )


def similar_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar items for each item, by cosine similarity of their factors."""
    return lists.find_similar_goods(Recommender.load(spark, data_dir))


def approx_top_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10 items, scoring only the best-matching item cells."""
    model = Recommender.load(spark, data_dir).factor_model()
    return approximate_top_scores(model.users, model.items, LIST_LENGTH)


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unknown users' factors from clicks without retraining, one row per component."""
    user_factors = cold_start.fold_in_users(
        Recommender.load(spark, data_dir), _clicks(spark, data_dir)
    )
    components = posexplode("features").alias("factor_no", "weight")
    return user_factors.select("user_code", components, "rated_items")


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most popular unclicked items for each user the model cannot serve."""
    events = read_table(spark, data_dir, "event_docs")
    return cold_start.recommend_popular_unseen_goods(
        Recommender.load(spark, data_dir), events
    )


def goods_for_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 unclicked items for each user in the events, including cold-start users."""
    source = table_path(data_dir, "event_docs")
    target = make_scratch_path(spark, "lists")
    return cold_start.serve_active_users(spark, source, data_dir, target)


def mllib_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model in MLlib format and return the reloaded user and item ids and factors."""
    exported = Recommender.load(
        spark, export_to_mllib(spark, data_dir, make_scratch_path(spark, "als"))
    )
    return union_id_tables(
        IdTables(exported.known_users(), exported.known_items()), "features"
    )


def consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved id has both a code and valid factors."""
    return monitoring.check_consistency(Recommender.load(spark, data_dir))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clicked pair whose user and item are both known to the model."""
    ratings = count_clicks_per_pair(_clicks(spark, data_dir))
    scored = monitoring.score_by_code(
        Recommender.load(spark, data_dir), ratings, drop_unknown=True
    )
    return scored.select(*PAIR_KEYS, "user_id", "item_id", "rating", "score")


def daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily RMSE and coverage on new clicks, which indicate when to retrain."""
    return monitoring.error_by_day(
        Recommender.load(spark, data_dir), _clicks(spark, data_dir)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's precision@10 and recall@10 against their later clicks."""
    return monitoring.measure_ranking(
        Recommender.load(spark, data_dir), _clicks(spark, data_dir)
    )


def goods_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each item is recommended, to find items that dominate or never appear."""
    return monitoring.measure_exposure(Recommender.load(spark, data_dir))


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's top 10 items before and after refreshing the model with new clicks."""
    refreshed_path = make_scratch_path(spark, "recommender")
    refresh_recommender(
        spark, table_path(data_dir, "event_docs"), data_dir, refreshed_path
    )
    return monitoring.compare_versions(spark, data_dir, refreshed_path)


def reranked_goods(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-25"
) -> DataFrame:
    """Rerank each known user's top 50 items with a model trained on the last week's clicks."""
    source = table_path(data_dir, "event_docs")
    target = make_scratch_path(spark, "reranked-lists")
    return reranking.rerank_goods(spark, source, data_dir, target, cutoff).candidates
