"""Check a saved recommender's tables for consistency and evaluate it on new clicks."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_size,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    try_divide,
    when,
)

from clickmill.functions.columns import union_with_label
from clickmill.functions.metrics import rmse
from clickmill.functions.vectors import dot, is_finite_vector
from clickmill.models.factorization import LIST_LENGTH
from clickmill.models.recommender import Recommender
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ranking import collect_ranked_lists
from clickmill.plans.goods.clicks import PAIR_KEYS, usable_clicks
from clickmill.plans.serving.lists import best_goods_by_code, known_sides
from clickmill.session import run_concurrently
from clickmill.sources.documents import read_event_documents
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import checkpoint


class ModelReport(NamedTuple):
    """The published monitoring tables, read back from storage."""

    faulty_ids: DataFrame
    daily_error: DataFrame
    ranking_quality: DataFrame
    exposure: DataFrame


def check_consistency(saved: Recommender) -> DataFrame:
    """Return every id with its code and a status: no_factors, bad_factors, no_code or ok."""

    def check_ids(codes: DataFrame, factors: DataFrame, kind: str) -> DataFrame:
        id_col = col(f"{kind}_id").alias("code_id")
        code_col = col(f"{kind}_code").alias("code")
        is_valid = is_finite_vector(col("features"), saved.rank).alias("usable")
        status = (
            when(isnull("usable"), "no_factors")
            .when(~col("usable"), "bad_factors")
            .when(isnull("code"), "no_code")
            .otherwise("ok")
        )
        joined = codes.select(id_col, code_col).join(
            factors.select(id_col, is_valid), "code_id", "full"
        )
        return joined.select("code_id", "code", status.alias("status"))

    users = check_ids(saved.saved_users, saved.user_factors, "user")
    items = check_ids(saved.saved_goods, saved.goods_factors, "item")
    return union_with_label("kind", {"user": users, "item": items})


def score_by_code(
    saved: Recommender, pairs: DataFrame, drop_unknown: bool
) -> DataFrame:
    """Add the saved ids and ``score`` to (``user_code``, ``item_code``) pairs.

    Pairs with an unknown user or item get a null score, or are dropped if ``drop_unknown`` is set.
    """
    users, items = known_sides(saved)
    lookups = {
        "user_code": users.select("user_code", "user_id", user_features="features"),
        "item_code": items.select("item_code", "item_id", item_features="features"),
    }
    score = dot(col("user_features"), col("item_features"), saved.rank)
    joined = lookup_join(
        pairs, lookups, "inner" if drop_unknown else "left", costly=True
    )
    return joined.select(*pairs.columns, "user_id", "item_id", score.alias("score"))


def error_by_day(saved: Recommender, clicks: DataFrame) -> DataFrame:
    """Compute the total and scored user-item pair counts and the RMSE per received date."""
    day = col("received_at").cast("date").alias("received_day")
    ratings = clicks.groupBy(day, *PAIR_KEYS).agg(count("*").alias("rating"))
    return (
        score_by_code(saved, ratings, drop_unknown=False)
        .groupBy("received_day")
        .agg(
            count("*").alias("pairs"),
            count("score").alias("scored_pairs"),
            rmse(col("rating"), col("score")).alias("rmse"),
        )
    )


def measure_ranking(
    saved: Recommender, clicks: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Compute hits, precision, recall and first-hit rank for each known user with clicks."""
    pairs = checkpoint(clicks.select(*PAIR_KEYS).distinct())
    hits = (
        best_goods_by_code(saved, pairs.select("user_code"), limit)
        .join(pairs, list(PAIR_KEYS), "left_semi")
        .groupBy("user_code")
        .agg(count("*").alias("hits"), F.min("rank").alias("first_hit_rank"))
    )
    user_stats = (
        pairs.groupBy("user_code")
        .agg(count("*").alias("clicked_items"))
        .join(saved.known_users(), "user_code", "left_semi")
        .join(hits, "user_code", "left")
        .fillna({"hits": 0})
    )
    return user_stats.select(
        "user_code",
        "clicked_items",
        "hits",
        (col("hits") / limit).alias(f"precision_at_{limit}"),
        (col("hits") / col("clicked_items")).alias(f"recall_at_{limit}"),
        "first_hit_rank",
    )


def measure_exposure(saved: Recommender, limit: int = LIST_LENGTH) -> DataFrame:
    """Count how often each item appears in users' top-N lists and how often it ranks first."""
    model = saved.factor_model()
    rec_counts = (
        model.top_items(limit)
        .groupBy("item_id")
        .agg(
            count("*").alias("list_count"),
            count_if(col("rank") == 1).alias("first_count"),
        )
    )
    exposure = (
        model.items.frame.select("item_id")
        .join(rec_counts, "item_id", "left")
        .fillna(0)
    )
    return exposure.withColumn(
        "user_share", try_divide("list_count", lit(model.users.rows))
    )


def monitor_recommender(
    spark: SparkSession,
    source: str,
    model_folder: str,
    target: str,
    limit: int = LIST_LENGTH,
) -> ModelReport:
    """Publish a saved recommender's inconsistent ids, item exposure and metrics on new clicks."""
    recommender = Recommender.load(spark, model_folder)
    clicks = usable_clicks(read_event_documents(spark, source))
    metrics = run_concurrently(
        spark,
        partial(error_by_day, recommender, clicks),
        partial(measure_ranking, recommender, clicks, limit),
        partial(measure_exposure, recommender, limit),
    )
    report = ModelReport(
        check_consistency(recommender).where(col("status") != "ok"), *metrics
    )
    return ModelReport(**publish_tables(spark, target, report._asdict()))


def compare_versions(
    spark: SparkSession, old_model: str, new_model: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Measure the overlap of each user's top-N list between two model versions.

    Users and items are matched by code because retraining reassigns ids. Items without a code
    cannot be matched, so they are counted separately and excluded from ``kept_items``,
    ``lost_items`` and ``kept_share``. These metrics are null for users only one model can serve.
    """

    def get_ranked_lists(model_folder: str, output_col: str) -> DataFrame:
        recs = best_goods_by_code(Recommender.load(spark, model_folder), limit=limit)
        return collect_ranked_lists(recs, ["user_code"], **{output_col: "item_code"})

    old_recs, new_recs = run_concurrently(
        spark,
        partial(get_ranked_lists, old_model, "old"),
        partial(get_ranked_lists, new_model, "new"),
    )
    status = (
        when(isnull("old"), "gained").when(isnull("new"), "lost").otherwise("served")
    )
    versions = "old", "new"
    comparable_count = array_size(array_compact("old"))
    overlap_count = array_size(array_intersect(array_compact("old"), "new"))
    return old_recs.join(new_recs, "user_code", "full").select(
        "user_code",
        status.alias("status"),
        overlap_count.alias("kept_items"),
        get("old", 0).alias("old_first_item"),
        get("new", 0).alias("new_first_item"),
        (comparable_count - overlap_count).alias("lost_items"),
        try_divide(overlap_count, comparable_count).alias("kept_share"),
        *(array_size(version).alias(f"{version}_items") for version in versions),
        *(
            array_size(F.filter(version, isnull)).alias(f"{version}_uncoded")
            for version in versions
        ),
    )
