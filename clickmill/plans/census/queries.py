"""Census queries over the ``census_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickmill.functions.splits import TRAIN
from clickmill.functions.vectors import unpack_sparse_vector
from clickmill.plans.census import (
    audits,
    classifiers,
    cleaning,
    comparison,
    explanation,
    features,
)
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import empty_table, table_path
from clickmill.storage.workspace import make_scratch_path


def _source_path(data_dir: str) -> str:
    return table_path(data_dir, "census_lines")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_rows(read_lines(spark, _source_path(data_dir)))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse complete records into 13 typed features and a binary income label."""
    return _rows(spark, data_dir).drop("file_name", "label_text")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per field and the rows dropped solely because of that field."""
    return audits.count_missing_values(read_lines(spark, _source_path(data_dir)))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label assigned to each raw income value, flagging low incomes labelled as high."""
    return audits.audit_labels(_rows(spark, data_dir))


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins per numeric field, as candidate tree splits."""
    return audits.estimate_bin_edges(_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field drift between the base and later files, to decide when to retrain."""
    return audits.measure_drift(_rows(spark, data_dir))


def slot_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's vector slot, row count and positive (high-income) row count."""
    encoder = features.FEATURE_LAYOUT.fit(
        _rows(spark, data_dir), F.sum("label").alias("positive_rows")
    )
    return encoder.dictionary.frame.withColumn("slot", col("slot").cast("int"))


def feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's label and sparse feature vector, as written to Parquet."""
    vectors = features.prepare_vectors(
        spark, _source_path(data_dir), make_scratch_path(spark, "vectors")
    )
    unpacked = vectors.select(
        "line_id", "label", *unpack_sparse_vector(col("features"))
    )
    return unpacked.toDF("line_id", "label", "width", "slots", "slot_values")


def encode_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the later files using the dictionary saved from the base files."""
    dictionary_path = make_scratch_path(spark, "dictionary")
    features.save_base_dictionary(spark, _source_path(data_dir), dictionary_path)
    encoded = features.encode_later_files(
        spark, _source_path(data_dir), dictionary_path
    )
    return encoded.select("line_id", "width", "slots", "slot_values", "unseen")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the prepared feature table and score every cleaned row."""
    vectors_path = make_scratch_path(spark, "vectors")
    features.prepare_vectors(spark, _source_path(data_dir), vectors_path)
    return classifiers.train_trees_on_vectors(spark, vectors_path)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned row with logistic regression, the baseline for the tree models."""
    vectors = classifiers.build_split_vectors(_rows(spark, data_dir), lit(TRAIN))
    return classifiers.with_prediction(classifiers.score_with_logistic(vectors))


def trees_then_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's dataset split, tree leaves and stacked-model probability."""
    return classifiers.fit_stacked_model(_rows(spark, data_dir))


def boosting_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's staged probabilities and the best tree count on the later files."""
    staged = classifiers.score_after_each_tree(spark, _source_path(data_dir))
    return staged.rows.withColumn("best_round", lit(staged.best_tree_count).cast("int"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic regression, boosted trees and the stacked model on the later files."""
    return comparison.compare_classifiers(spark, _source_path(data_dir))


def tree_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the base files and return their rules and feature importances."""
    model_path = make_scratch_path(spark, "income-model")
    try:
        classifiers.train_income_model(spark, _source_path(data_dir), model_path)
    except classifiers.EmptyTrainingSetError:
        return empty_table(spark, explanation.NODES_SCHEMA)
    return explanation.explain_income_model(spark, model_path)
