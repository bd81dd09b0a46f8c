"""Two-stage recommendation: generate candidates from saved factors, rerank with a click model."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, lit

from clickmill.models.boosting import (
    fit_leaf_model,
    fit_trees,
    leaf_probability,
    predict_leaves,
)
from clickmill.models.factorization import LIST_LENGTH
from clickmill.models.recommender import Recommender
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ranking import top_n_per_group
from clickmill.operators.search import top_scores
from clickmill.operators.sizing import Sized, materialize
from clickmill.plans.goods.clicks import PAIR_KEYS, usable_clicks
from clickmill.plans.serving.lists import known_sides
from clickmill.session import run_concurrently
from clickmill.sources.documents import read_event_documents
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import cached, checkpoint, checkpoint_with_aggregates

_PRE_CUTOFF_COUNT_COLUMNS = ("pair_clicks", "user_clicks", "item_clicks")
_TOTAL_COUNT_COLUMNS = ("pair_total", "user_total", "item_total")
_LEAF_MODEL_SETTINGS = {"regParam": 0.01}


class RerankingResult(NamedTuple):
    """All candidates with their features and probabilities, and the published top-N lists."""

    candidates: DataFrame
    goods_for_users: DataFrame


def rerank_goods(
    spark: SparkSession,
    source: str,
    model_folder: str,
    target: str,
    cutoff: str,
    candidates: int = 50,
    limit: int = LIST_LENGTH,
) -> RerankingResult:
    """Rerank each user's candidates by click probability and publish the top ``limit`` by code.

    The click model is gradient-boosted trees followed by logistic regression on their leaves.
    Its features are the factor score and the click counts before the ``cutoff`` date, and its
    label is whether the candidate was clicked on or after that date.

    ``fitted`` is the prediction on these training features. Ranking uses ``probability``, the
    prediction on all-time click counts. If all candidates have the same label, both columns are
    set to that label.
    """
    users, items = known_sides(Recommender.load(spark, model_folder))
    candidate_pairs = top_scores(
        users.select("user_id", "user_code", "features"), items, candidates
    )
    candidate_pairs = lookup_join(
        candidate_pairs, {"item_id": items.select("item_id", "item_code")}, costly=True
    )
    clicks = usable_clicks(read_event_documents(spark, source))
    scored = _with_probabilities(_with_click_counts(candidate_pairs, clicks, cutoff))

    order_by = [desc("probability"), desc("score"), "item_id"]
    columns = (
        "user_code",
        "item_id",
        "item_code",
        "score",
        *_PRE_CUTOFF_COUNT_COLUMNS,
        "label",
        "fitted",
    )
    ranked = top_n_per_group(
        scored.select(*columns, "probability"), ["user_code"], order_by, candidates
    )
    ranked = checkpoint(ranked)
    recs = ranked.where(col("rank") <= limit)
    recs = recs.select("user_code", "rank", "item_code", "probability")
    return RerankingResult(
        ranked, **publish_tables(spark, target, {"goods_for_users": recs})
    )


def _with_click_counts(
    candidates: DataFrame, clicks: DataFrame, cutoff: str
) -> DataFrame:
    is_before_cutoff = col("received_at") < lit(cutoff).cast("date").cast(
        "timestamp_ntz"
    )
    pair_counts = checkpoint(
        clicks.groupBy(*PAIR_KEYS).agg(
            count_if(is_before_cutoff).alias("pair_clicks"),
            count("*").alias("pair_total"),
        )
    )

    def sum_clicks_by(kind: str) -> Sized:
        sums = (
            F.sum(f"pair_{suffix}").alias(f"{kind}_{suffix}")
            for suffix in ("clicks", "total")
        )
        return materialize(pair_counts.groupBy(f"{kind}_code").agg(*sums))

    lookups = run_concurrently(
        pair_counts.sparkSession,
        partial(sum_clicks_by, "user"),
        partial(sum_clicks_by, "item"),
    )
    enriched = lookup_join(
        candidates, dict(zip(PAIR_KEYS, lookups)), "left", costly=True
    )
    enriched = enriched.join(pair_counts, list(PAIR_KEYS), "left").fillna(
        0, [*_PRE_CUTOFF_COUNT_COLUMNS, *_TOTAL_COUNT_COLUMNS]
    )
    return enriched.withColumn(
        "label", (col("pair_total") > col("pair_clicks")).cast("double")
    )


def _with_probabilities(candidates: DataFrame) -> DataFrame:
    df, (min_label, max_label) = checkpoint_with_aggregates(
        candidates, F.min("label"), F.max("label")
    )
    if min_label == max_label:
        return df.withColumns({"fitted": col("label"), "probability": col("label")})

    training_cols = ("score", *_PRE_CUTOFF_COUNT_COLUMNS)
    scoring_cols = ("score", *_TOTAL_COUNT_COLUMNS)
    with cached(df.select("label", *training_cols)) as training:
        trees = fit_trees(
            training.withColumn("features", array_to_vector(array(*training_cols)))
        )
        leaves = predict_leaves(trees, training_cols)
        leaf_model = fit_leaf_model(trees, training, leaves, _LEAF_MODEL_SETTINGS)
    fitted = leaf_probability(leaf_model, leaves)
    probability = leaf_probability(leaf_model, predict_leaves(trees, scoring_cols))
    return df.withColumns({"fitted": fitted, "probability": probability})
