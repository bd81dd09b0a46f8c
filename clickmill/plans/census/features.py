"""Encode cleaned census rows as labelled sparse vectors with deterministic slot indices."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickmill.operators.sizing import measure
from clickmill.operators.slots import SlotEncoder, SlotLayout
from clickmill.plans.census.cleaning import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    clean_rows,
)
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import table_path
from clickmill.storage.folders import new_folder
from clickmill.storage.versions import get_current_version_path, publish_tables
from clickmill.storage.workspace import checkpoint

FEATURE_LAYOUT = SlotLayout(NUMERIC_FIELDS, CATEGORICAL_FIELDS)
BASE_FILE_PREFIX = "base"

_DICTIONARY_SCHEMA = "field string, category string, slot bigint"
_VECTOR_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("label", "double")
    .add("features", VectorUDT())
)


def is_base_file() -> Column:
    """Return whether a line comes from the initial batch of files rather than a later one."""
    return col("file_name").startswith(BASE_FILE_PREFIX)


def select_labelled_vectors(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the id, label and feature columns a classifier needs, plus any ``extra_cols``."""
    return encoded.select(
        "line_id", col("label").cast("double"), "features", *extra_cols
    )


def prepare_vectors(
    spark: SparkSession, source: str, target: str, mark_with_one: bool = False
) -> DataFrame:
    """Clean census CSV files and write them as labelled sparse vectors to a new Parquet table.

    A category's slot holds its column's position among the thirteen features (5 to 12), which is
    equivalent to one-hot encoding for tree models. ``mark_with_one`` writes standard one-hot
    values instead. Fails if ``target`` already exists.
    """
    with new_folder(spark, target) as pending:
        df = checkpoint(
            clean_rows(read_lines(spark, source)).drop("file_name", "label_text")
        )
        encoded = FEATURE_LAYOUT.fit(df).encode(
            df, mark_with_position=not mark_with_one
        )
        select_labelled_vectors(encoded).write.parquet(pending.path)
    return read_vectors(spark, target)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled vectors written by ``prepare_vectors``."""
    return spark.read.schema(_VECTOR_SCHEMA).parquet(path)


def load_encoder(spark: SparkSession, version_path: str) -> SlotEncoder:
    """Load an encoder from the ``dictionary`` table under ``version_path``."""
    path = table_path(version_path, "dictionary")
    return SlotEncoder(
        FEATURE_LAYOUT, measure(spark.read.schema(_DICTIONARY_SCHEMA).parquet(path))
    )


def save_base_dictionary(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Fit the slot dictionary on the base files and publish it for encoding later files."""
    encoder = FEATURE_LAYOUT.fit(
        clean_rows(read_lines(spark, source).where(is_base_file()))
    )
    return publish_tables(spark, target, {"dictionary": encoder.dictionary.frame})[
        "dictionary"
    ]


def encode_later_files(
    spark: SparkSession, source: str, dictionary_folder: str
) -> DataFrame:
    """One-hot encode the non-base files with a saved dictionary, counting unseen categories."""
    encoder = load_encoder(spark, get_current_version_path(spark, dictionary_folder))
    clean_df = clean_rows(read_lines(spark, source).where(~is_base_file()))
    return encoder.encode(clean_df).withColumn("width", lit(encoder.width))
