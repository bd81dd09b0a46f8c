"""Named goods queries over the ``event_docs`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clickmill.functions.columns import union_with_label
from clickmill.functions.splits import md5_split
from clickmill.plans.goods import backtest, clicks, graph, ids, rating_table, training
from clickmill.plans.goods.clicks import (
    PAIR_KEYS,
    all_clicks,
    count_clicks_per_pair,
    usable_clicks,
)
from clickmill.sources.documents import read_event_documents
from clickmill.sources.tables import table_path
from clickmill.storage.workspace import checkpoint, make_scratch_path


def _source_path(data_dir: str) -> str:
    return table_path(data_dir, "event_docs")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_documents(spark, _source_path(data_dir))


def _checkpoint_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        usable_clicks(_read_events(spark, data_dir)).select(*PAIR_KEYS).distinct()
    )


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested documents into the user, item and time of each goods click."""
    return all_clicks(_read_events(spark, data_dir)).drop("received_at")


def click_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training input size and the number of clicks dropped for missing codes."""
    return clicks.audit_pairs(
        count_clicks_per_pair(all_clicks(_read_events(spark, data_dir)))
    )


def daily_top_clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most clicked items for each day."""
    return clicks.top_clicked_per_day(_read_events(spark, data_dir))


def code_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id tables and return the dense id of every user and item in the clicks."""
    return ids.union_id_tables(
        ids.write_id_tables(
            spark, _source_path(data_dir), make_scratch_path(spark, "ids")
        )
    )


def merged_code_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved id tables extended with new codes; no existing id is changed or reused."""
    tables = ids.merge_new_codes(
        spark, _source_path(data_dir), data_dir, make_scratch_path(spark, "ids")
    )
    return ids.union_id_tables(tables, "is_new")


def click_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts by numeric user and item id, ready for training a recommender."""
    indexed = ids.index_clicks(all_clicks(_read_events(spark, data_dir)))
    return indexed.ratings().select("user_id", "item_id", "rating")


def ratings_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings 80/20 by hash, so assignments are stable across reruns and as the log grows."""
    ratings = count_clicks_per_pair(usable_clicks(_read_events(spark, data_dir)))
    return ratings.withColumn("side", md5_split(*PAIR_KEYS))


def ratings_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the CSV exports and the event documents into one rating history."""
    return clicks.combine_ratings(
        spark, table_path(data_dir, "export_lines"), _source_path(data_dir)
    )


def ratings_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's clicks into the rating table and return its contents."""
    return rating_table.merge_daily_clicks(
        spark, _source_path(data_dir), make_scratch_path(spark, "ratings")
    )


def coclick_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 neighbors by number of shared users."""
    return graph.find_neighbors(_checkpoint_distinct_pairs(spark, data_dir))


def coclick_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unclicked items among the neighbors of their clicked items."""
    pairs = _checkpoint_distinct_pairs(spark, data_dir)
    return graph.recommend_neighbors(graph.find_neighbors(pairs), pairs)


def click_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the click graph's connected components; no clicks support recommending across them."""
    return graph.find_click_components(usable_clicks(_read_events(spark, data_dir)))


def recommender_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated pair with its split, the saved model's prediction and the test RMSE."""
    run = training.train_recommender(
        spark, _source_path(data_dir), make_scratch_path(spark, "recommender")
    )
    test_rmse = lit(run.test_rmse).cast("double").alias("test_rmse")
    return run.predictions.select(
        *PAIR_KEYS, "user_id", "item_id", "rating", "side", "prediction", test_rmse
    )


def retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all clicks and return the published factors of every user and item."""
    saved, ratings = training.retrain_recommender(
        spark, _source_path(data_dir), make_scratch_path(spark, "recommender")
    )

    def with_rating_counts(factors_df: DataFrame, kind: str) -> DataFrame:
        counts = ratings.groupBy(f"{kind}_id").agg(count("*").alias("rating_count"))
        code = col(f"{kind}_code").alias("code")
        return factors_df.join(counts, f"{kind}_id").select(
            code, "rating_count", "features"
        )

    factors = {"user": saved.known_users(), "item": saved.known_items()}
    return union_with_label(
        "kind", {kind: with_rating_counts(df, kind) for kind, df in factors.items()}
    )


def implicit_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items, treating click counts as implicit feedback."""
    return training.recommend_from_implicit_feedback(
        usable_clicks(_read_events(spark, data_dir))
    )


def recommender_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved recommender on new clicks and return all user and item ids and factors."""
    target = make_scratch_path(spark, "recommender")
    saved = training.refresh_recommender(
        spark, _source_path(data_dir), data_dir, target
    ).recommender
    return ids.union_id_tables(
        ids.IdTables(saved.known_users(), saved.known_items()), "features"
    )


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four recommenders on the items that users first clicked in the last week."""
    return backtest.compare_recommenders(spark, _source_path(data_dir))
