"""Corpus table schemas and helpers for reading, joining and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from clickmill.operators.ranking import top_n_per_group
from clickmill.operators.sizing import Sized, materialize
from clickmill.sources.tables import repartition_for_parsing, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Composite key that identifies a document even if its id is null or shared with a different text.
KEY = ("key_id", "key_text")
KEY_SCHEMA = "key_id bigint, key_text bigint"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``."""
    path = table_path(data_dir, name)
    return repartition_for_parsing(spark.read.schema(SCHEMAS[name]).parquet(path), path)


def key_columns(id_column: str = "doc_id") -> list[Column]:
    """Build the two non-null ``KEY`` columns from the id column and ``text``."""
    row_id = col(id_column).cast("bigint")
    # The hash distinguishes a null id from an actual id of -1.
    return [
        coalesce(row_id, lit(-1)).alias(KEY[0]),
        xxhash64("text", when(row_id.isNull(), True)).alias(KEY[1]),
    ]


def join_document_results(
    docs: DataFrame, results: DataFrame, **defaults: Column
) -> DataFrame:
    """Left join the named columns of ``results`` (unique by ``KEY``), using defaults for nulls."""
    joined_df = docs.select(*key_columns(), struct("*").alias("document")).join(
        results, list(KEY), "left"
    )
    passthrough_cols = (name for name in docs.columns if name.lower() not in defaults)
    return joined_df.select(
        *(col("document")[name].alias(name) for name in passthrough_cols),
        *(coalesce(name, default).alias(name) for name, default in defaults.items()),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> Sized:
    """Sample up to ``per_class`` documents per class, returning ``doc_id``, ``text`` and ``label``.

    Selects the ids with the smallest hashes, so sampling is independent of partitioning and only
    shuffles ids. Null texts and labels other than 0 and 1 are dropped, and conflicting labels for
    an id resolve to 1. Documents are deduplicated by id, keeping the text that sorts last.
    """
    valid_labels = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    negatives, positives = (
        valid_labels.where(col("label") == value)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", "text").where(col("text").isNotNull())
    sampled_df = texts.join(broadcast(negatives.union(positives)), "doc_id")
    return materialize(
        top_n_per_group(sampled_df, ["doc_id"], [desc("text")], 1).drop("rank")
    )
