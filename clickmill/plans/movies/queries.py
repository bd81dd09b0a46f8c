"""Entry points that run the movie jobs on the ``rating_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill.functions.columns import union_with_label
from clickmill.plans.movies import baselines, loading, training
from clickmill.plans.movies.ratings import (
    TrainTestSplit,
    validate_lines,
    hold_out_latest,
    select_valid_ratings,
)
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import table_path
from clickmill.storage.workspace import checkpoint, make_scratch_path


def _source_path(data_dir: str) -> str:
    return table_path(data_dir, "rating_lines")


def _load_holdout_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return hold_out_latest(checkpoint(parsed_ratings(spark, data_dir)))


def parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed ratings, keeping duplicates."""
    return select_valid_ratings(
        validate_lines(read_lines(spark, _source_path(data_dir)))
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return each with its first failed validation check."""
    return loading.quarantine_bad_lines(
        spark, _source_path(data_dir), make_scratch_path(spark, "quarantine")
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files and return the status of each. One malformed line fails the whole file."""
    return loading.load_flawless_files(
        spark, _source_path(data_dir), make_scratch_path(spark, "ratings")
    )


def latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all files and return the latest rating per user and movie."""
    return loading.merge_latest_ratings(
        spark, _source_path(data_dir), make_scratch_path(spark, "ratings")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an 80/20 train/test split and return each rating with its assigned split."""
    splits = loading.split_ratings(
        spark, _source_path(data_dir), make_scratch_path(spark, "split")
    )
    combined = union_with_label("side", splits._asdict())
    return combined.select("line_id", "user_id", "movie_id", "rating", "side")


def mean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the global, user and movie mean baselines on each user's latest rating."""
    return baselines.evaluate_means(_load_holdout_split(spark, data_dir))


def bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases to separate users' rating tendencies from movie quality."""
    return baselines.fit_biases(parsed_ratings(spark, data_dir))


def recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recommender and return each rating with its split, prediction and the test RMSE."""
    run = training.recommend_movies(
        spark, _source_path(data_dir), make_scratch_path(spark, "movie-lists")
    )
    test_rmse = lit(run.test_rmse).cast("double").alias("test_rmse")
    return run.predictions.select(
        "line_id", "user_id", "movie_id", "rating", "side", "prediction", test_rmse
    )


def factors_and_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings and return the factors and top 10 recommendations per user and movie."""
    return training.export_factors_with_lists(parsed_ratings(spark, data_dir))


def parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search rank and regularisation, evaluating on each user's latest rating."""
    return training.grid_search_als(_load_holdout_split(spark, data_dir))


def training_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training RMSE after each of five iterations from a deterministic initialisation."""
    target = make_scratch_path(spark, "movie-vectors")
    return training.train_from_fixed_start(spark, _source_path(data_dir), target).errors
