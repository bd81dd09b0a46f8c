"""Train, tune and export the movie recommender."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, isnotnull, pmod, when

from clickmill.functions.columns import union_with_label
from clickmill.functions.metrics import rmse
from clickmill.functions.splits import TEST, TRAIN, in_split
from clickmill.models.factorization import (
    LIST_LENGTH,
    AlsSettings,
    alternate,
    fit_factors,
)
from clickmill.models.selection import run_trials
from clickmill.operators.block_regression import Vectors
from clickmill.operators.ranking import collect_ranked_lists
from clickmill.operators.sizing import Sized
from clickmill.plans.movies.ratings import (
    TrainTestSplit,
    validate_lines,
    rejected,
    select_valid_ratings,
    with_random_split,
)
from clickmill.session import run_concurrently
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import checkpoint, checkpoint_with_aggregates

MOVIE_ALS = AlsSettings(iterations=5)


class MovieTrainingRun(NamedTuple):
    """Test RMSE, predictions for all ratings, and the published tables read back from storage."""

    test_rmse: float | None
    predictions: DataFrame
    rejected_lines: DataFrame
    movies_for_users: DataFrame
    users_for_movies: DataFrame
    movies_for_preview_users: DataFrame
    users_for_preview_movies: DataFrame


class ConvergenceReport(NamedTuple):
    """Published per-iteration RMSE and factor tables, read back from storage."""

    errors: DataFrame
    user_vectors: DataFrame
    movie_vectors: DataFrame


def _rename_movie_to_item(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("movie_id", "item_id")


def _rename_item_to_movie(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("item_id", "movie_id")


def recommend_movies(
    spark: SparkSession,
    source: str,
    target: str,
    limit: int = LIST_LENGTH,
    preview: int = 3,
    settings: AlsSettings = MOVIE_ALS,
) -> MovieTrainingRun:
    """Train on 80% of the ratings in text files, evaluate on the rest and publish recommendations.

    The output contains the rejected lines, the top movies per trained user, the top users per
    trained movie, and the same lists for the ``preview`` users and movies with the lowest IDs.
    """
    lines = validate_lines(read_lines(spark, source))
    # Only rejected lines need their raw text and file name downstream.
    quarantine_cols = {
        name: when(isnotnull("reason"), col(name)) for name in ("line", "file_name")
    }
    validated = checkpoint(lines.withColumns(quarantine_cols))
    ratings = _rename_movie_to_item(
        with_random_split(select_valid_ratings(validated), settings.seed)
    )
    model = fit_factors(ratings.where(in_split(TRAIN)), settings)

    def build_recommendations(
        recommend: Callable[[int], DataFrame], factors: Sized, key: str
    ) -> list[DataFrame]:
        top_k = checkpoint(recommend(limit))
        preview_ids = broadcast(factors.frame.select(key).orderBy(key).limit(preview))
        return [
            _rename_item_to_movie(top_k),
            _rename_item_to_movie(top_k.join(preview_ids, key, "left_semi")),
        ]

    test_rmse, user_recs, movie_recs = run_concurrently(
        spark,
        partial(model.rmse, ratings.where(in_split(TEST))),
        partial(build_recommendations, model.top_items, model.users, "user_id"),
        partial(build_recommendations, model.top_users, model.items, "item_id"),
    )
    tables = {
        "rejected_lines": rejected(validated),
        **dict(zip(("movies_for_users", "movies_for_preview_users"), user_recs)),
        **dict(zip(("users_for_movies", "users_for_preview_movies"), movie_recs)),
    }
    predictions = _rename_item_to_movie(model.predict(ratings))
    return MovieTrainingRun(
        test_rmse, predictions, **publish_tables(spark, target, tables)
    )


def export_factors_with_lists(
    ratings: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Train on all ratings and return one row of factors and recommendations per user and movie."""
    ratings = checkpoint(
        _rename_movie_to_item(ratings).select("user_id", "item_id", "rating")
    )
    model = fit_factors(ratings, MOVIE_ALS)

    def build_export(
        factors: Sized, recommendations: DataFrame, key: str, candidate_key: str
    ) -> DataFrame:
        counts = ratings.groupBy(key).agg(count("*").alias("rating_count"))
        ranked_lists = collect_ranked_lists(
            recommendations, [key], top_ids=candidate_key, top_scores="score"
        )
        entities = factors.frame.join(counts, key).join(ranked_lists, key)
        return entities.select(
            col(key).cast("int").alias("entity_id"),
            "rating_count",
            "features",
            col("top_ids").cast("array<int>"),
            "top_scores",
        )

    users = build_export(model.users, model.top_items(limit), "user_id", "item_id")
    movies = build_export(model.items, model.top_users(limit), "item_id", "user_id")
    return union_with_label("kind", {"user": users, "movie": movies})


def grid_search_als(
    splits: TrainTestSplit,
    ranks: Sequence[int] = (5, 10),
    regularisations: Sequence[float] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Fit each hyperparameter combination on the training set and select by lowest test RMSE."""
    combined = union_with_label("side", {TRAIN: splits.train, TEST: splits.test})
    ratings = checkpoint(
        _rename_movie_to_item(combined).select("side", "user_id", "item_id", "rating")
    )
    train = ratings.where(in_split(TRAIN))

    def fit_and_evaluate(rank: int, regularisation: float) -> tuple:
        model = fit_factors(
            train, replace(MOVIE_ALS, rank=rank, regularisation=regularisation)
        )
        predictions = [
            when(in_split(split), col("prediction")) for split in (TRAIN, TEST)
        ]
        rmse_exprs = (rmse(col("rating"), prediction) for prediction in predictions)
        metrics = (
            model.predict(ratings).agg(*map(count, predictions), *rmse_exprs).first()
        )
        return rank, regularisation, *metrics

    param_grid = product(ranks, regularisations)
    return run_trials(
        ratings.sparkSession,
        [partial(fit_and_evaluate, *params) for params in param_grid],
        "factor_count int, regularisation double, train_rows bigint, scored_rows bigint, "
        "train_rmse double, test_rmse double",
    )


def _init_deterministic_factors(movies: DataFrame) -> DataFrame:
    movie_id = col("item_id").cast("bigint")
    components = (
        (1 + pmod(movie_id * j * j, 101)) / 101 for j in range(1, MOVIE_ALS.rank + 1)
    )
    return movies.withColumn("features", array(*components))


def train_from_fixed_start(
    spark: SparkSession,
    source: str,
    target: str,
    iterations: int = MOVIE_ALS.iterations,
) -> ConvergenceReport:
    """Train ALS on rating files and publish the factors and per-iteration RMSE.

    Initial movie factors are derived from movie IDs, so results are reproducible across clusters.
    """
    ratings = select_valid_ratings(validate_lines(read_lines(spark, source)))
    ratings, (rating_count, sum_squares) = checkpoint_with_aggregates(
        _rename_movie_to_item(ratings).select("user_id", "item_id", "rating"),
        count("*"),
        F.sum(F.pow("rating", 2)),
    )
    history = list(
        alternate(
            ratings,
            replace(MOVIE_ALS, iterations=iterations),
            _init_deterministic_factors,
        )
    )

    def compute_rmse(movies: Vectors) -> float | None:
        (explained,) = movies.frame.agg(F.sum("explained")).first()
        return (
            math.sqrt(max(0.0, sum_squares - explained) / rating_count)
            if rating_count
            else None
        )

    errors = run_concurrently(
        spark, *(partial(compute_rmse, movies) for _, movies in history)
    )
    rows = [
        (iteration, rating_count, error)
        for iteration, error in enumerate(errors, start=1)
    ]
    user_factors, movie_factors = history[-1]
    tables = ConvergenceReport(
        create_local_dataframe(
            spark, rows, "round_no int, rating_count bigint, rmse double"
        ),
        user_factors.frame.select(col("key").cast("int").alias("user_id"), "features"),
        movie_factors.frame.select(
            col("key").cast("int").alias("movie_id"), "features"
        ),
    )
    return ConvergenceReport(**publish_tables(spark, target, tables._asdict()))
