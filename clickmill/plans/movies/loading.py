"""Jobs that load rating files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clickmill.functions.splits import DEFAULT_SEED
from clickmill.operators.deliveries import (
    file_version_filter,
    merge_deliveries,
    find_unread_files,
)
from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import materialize
from clickmill.plans.landing import read_numbered_lines
from clickmill.plans.movies.ratings import (
    RATING_COLUMNS,
    TrainTestSplit,
    validate_lines,
    rejected,
    split_at_random,
    select_valid_ratings,
)
from clickmill.sources.lines import read_line_table, read_lines
from clickmill.sources.tables import is_table
from clickmill.storage.batches import append_batch, next_batch_id, read_batches
from clickmill.storage.upserts import UpsertTable
from clickmill.storage.versions import publish_tables
from clickmill.storage.workspace import checkpoint

_LATEST_SCHEMA = (
    "user_id int, movie_id int, rating float, rated_seconds bigint, line_id bigint"
)
_LOADED_SCHEMA = f"file_name string, {_LATEST_SCHEMA}"


def quarantine_bad_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish malformed rating lines with their rejection reasons."""
    rejected_lines = rejected(validate_lines(read_lines(spark, source)))
    return publish_tables(spark, target, {"rejected_lines": rejected_lines})[
        "rejected_lines"
    ]


def split_ratings(
    spark: SparkSession, source: str, target: str, seed: int = DEFAULT_SEED
) -> TrainTestSplit:
    """Publish a random 80/20 split of the ratings as ``train`` and ``test`` tables."""
    ratings = checkpoint(
        select_valid_ratings(validate_lines(read_lines(spark, source)))
    )
    return TrainTestSplit(
        **publish_tables(spark, target, split_at_random(ratings, seed)._asdict())
    )


def read_loaded_ratings(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by ``load_flawless_files``."""
    return read_batches(spark, target, _LOADED_SCHEMA)


def load_flawless_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append rating files with no malformed lines to a table and return each file's load status.

    Files already in the table are skipped. A failed file is loaded once it has been corrected.
    """
    lines = validate_lines(read_lines(spark, source))
    validated = checkpoint(
        lines.select("file_name", *RATING_COLUMNS, isnotnull("reason").alias("bad"))
    )
    file_stats = checkpoint(
        validated.groupBy("file_name").agg(
            count("*").alias("line_count"),
            count_if("bad").alias("bad_lines"),
            F.min(when(col("bad"), col("line_id"))).alias("first_bad_line_id"),
        )
    )

    def count_loaded_rows() -> DataFrame:
        rows_by_file = read_loaded_ratings(spark, target).groupBy("file_name")
        return rows_by_file.agg(count("*").alias("loaded_rows"))

    is_valid = col("bad_lines") == 0
    pending_files = materialize(
        file_stats.where(is_valid).join(count_loaded_rows(), "file_name", "left_anti")
    )
    if pending_files.rows:
        ratings = lookup_join(
            validated.drop("bad"),
            {"file_name": pending_files.select("file_name")},
            "left_semi",
        )
        append_batch(ratings, target, next_batch_id(spark, target))
    report = file_stats.withColumn(
        "status", when(is_valid, "loaded").otherwise("failed")
    )
    return report.join(count_loaded_rows(), "file_name", "left").fillna(
        {"loaded_rows": 0}
    )


def latest_rating_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the upsert table that holds the latest rating per user and movie."""

    def deduplicate(ratings: DataFrame) -> DataFrame:
        latest = F.max(struct("rated_seconds", "raw_file", "line_id", "rating")).alias(
            "latest"
        )
        deduped = (
            ratings.groupBy("user_id", "movie_id").agg(latest).select("*", "latest.*")
        )
        return deduped.select(
            "user_id", "movie_id", "rating", "rated_seconds", "line_id", "raw_file"
        )

    return UpsertTable(spark, path, f"{_LATEST_SCHEMA}, raw_file string", deduplicate)


def merge_latest_ratings(
    spark: SparkSession, source: str, target: str, steps: int = 2
) -> DataFrame:
    """Incrementally upsert rating files, keeping the latest rating per user and movie.

    Late-arriving ratings never overwrite newer ones. Timestamp ties are broken by the highest
    ``line_id``. Raw files are numbered per file, so for them the greatest file name takes priority.
    Only new and modified files are read. A backlog is merged in ``steps`` upserts.
    """
    table = latest_rating_table(spark, target)
    unread_files = find_unread_files(table, source)
    if unread_files.versions:
        file_filter = file_version_filter(unread_files.versions)
        if is_table(source):
            lines = read_line_table(spark, source, file_filter).withColumn(
                "raw_file", lit("")
            )
        else:
            position_cols = {"raw_file": col("file_name"), "line_id": col("line_no")}
            lines = read_numbered_lines(spark, source, file_filter).withColumns(
                position_cols
            )
        delivery_id = concat_ws("/", lit(unread_files.tag), "file_name").alias(
            "delivery"
        )
        ratings = validate_lines(lines).where(isnull("reason"))
        changes = ratings.select(delivery_id, "raw_file", *RATING_COLUMNS)
        merge_deliveries(table, changes, steps, unread_files.receipts)
    return table.read().drop("raw_file")
