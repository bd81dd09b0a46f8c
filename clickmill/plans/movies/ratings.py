"""Validate and parse rating lines, and split the ratings into training and test sets."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, isnull, size, struct, when

from clickmill.functions.columns import with_columns_once
from clickmill.functions.splits import DEFAULT_SEED, TEST, TRAIN, in_split, random_split
from clickmill.functions.text import to_float, to_integer
from clickmill.operators.sizing import materialize

RATING_COLUMNS = ("line_id", "user_id", "movie_id", "rating", "rated_seconds")


class TrainTestSplit(NamedTuple):
    """Disjoint training and test sets of ratings."""

    train: DataFrame
    test: DataFrame


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the four typed fields and ``reason``, the first failed check (null for valid lines)."""
    fields = col("fields")
    parsed = with_columns_once(
        lines.withColumn("fields", F.split("line", "::")),
        {
            "user_id": to_integer(get(fields, 0)),
            "movie_id": to_integer(get(fields, 1)),
            "rating": to_float(get(fields, 2)),
            "rated_seconds": to_integer(get(fields, 3), "bigint"),
        },
    )
    reason = (
        when(size(fields) != 4, "field_count")
        .when(isnull("user_id"), "user")
        .when(isnull("movie_id"), "movie")
        .when(isnull("rating"), "rating")
        .when(isnull("rated_seconds"), "seconds")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def select_valid_ratings(validated: DataFrame) -> DataFrame:
    """Select the rating columns from lines that passed validation."""
    return validated.where(isnull("reason")).select(*RATING_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their file name and rejection reason."""
    return validated.where(isnotnull("reason")).select(
        "line_id", "file_name", "line", "reason"
    )


def with_random_split(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``side``, independently assigning each row to train (probability 0.8) or test."""
    return ratings.withColumn("side", random_split("line_id", seed=seed))


def split_at_random(ratings: DataFrame, seed: int = DEFAULT_SEED) -> TrainTestSplit:
    """Return the training and test sets assigned by ``with_random_split``."""
    assigned = with_random_split(ratings, seed)
    return TrainTestSplit(
        *(assigned.where(in_split(split)).drop("side") for split in (TRAIN, TEST))
    )


def get_latest_per_key(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the latest rating per key by ``rated_seconds``, breaking ties by highest ``line_id``."""
    value_cols = [
        name for name in ("user_id", "movie_id", "rating") if name not in keys
    ]
    latest = F.max(struct("rated_seconds", "line_id", *value_cols)).alias("latest")
    return ratings.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def hold_out_latest(ratings: DataFrame) -> TrainTestSplit:
    """Hold out each user's latest rating as the test set and use the rest for training."""
    test = materialize(get_latest_per_key(ratings, "user_id").select(*RATING_COLUMNS))
    return TrainTestSplit(
        ratings.join(test.select("line_id").hinted, "line_id", "left_anti"), test.frame
    )
