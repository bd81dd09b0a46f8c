"""Corpus jobs, registered under their ``python -m clickmill.llm`` command names."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm import queries, saved_models
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.language_model import fit_language_model, score_documents
from clickmill.llm.lattice import Pieces
from clickmill.llm.quality import (
    DEFAULT_QUALITY,
    QualitySettings,
    fit_quality,
    with_quality,
)
from clickmill.llm.token_counts import (
    Tokenizer,
    apply_edits,
    with_edit_log,
    with_token_trees,
)
from clickmill.llm.toxicity import (
    DEFAULT_TOXICITY,
    ToxicitySettings,
    fit_toxicity,
    with_toxicity,
)
from clickmill.llm.url_filter import (
    URL_TREES,
    fit_url_model,
    judge_urls,
    label_by_rules,
)
from clickmill.models.boosting import TreeSettings
from clickmill.storage.versions import publish_tables, read_published_table


def train_url_model(
    spark: SparkSession, source: str, target: str, settings: TreeSettings = URL_TREES
) -> str:
    """Train and publish a tree model that predicts ``blocked`` from ``url`` in a Parquet table."""
    model = fit_url_model(spark.read.parquet(source), settings=settings)
    return saved_models.save_url_model(spark, model, target)


def apply_block_list(
    spark: SparkSession,
    source: str,
    block_list: str,
    target: str,
    model: str | None = None,
) -> DataFrame:
    """Add a verdict for each ``url`` in a Parquet table of pages and publish the result.

    The block list is a Parquet table of any size with verdict, host and path columns. Unmatched
    URLs are classified by the saved model if given, or else by one trained on the matched URLs.
    """
    pages = spark.read.parquet(source)
    rules = spark.read.parquet(block_list)
    if model is None:
        url_model = fit_url_model(label_by_rules(pages, rules))
    else:
        url_model = saved_models.load_url_model(spark, model)
    return publish_tables(
        spark, target, {"pages": judge_urls(pages, rules, url_model)}
    )["pages"]


def train_toxicity(
    spark: SparkSession,
    data_dir: str,
    target: str,
    settings: ToxicitySettings = DEFAULT_TOXICITY,
) -> str:
    """Train a toxicity classifier on the labelled documents in ``data_dir`` and publish it."""
    model = fit_toxicity(*_documents_and_labels(spark, data_dir), settings)
    return saved_models.save_toxicity(spark, model, target)


def train_quality(
    spark: SparkSession,
    data_dir: str,
    target: str,
    settings: QualitySettings = DEFAULT_QUALITY,
) -> str:
    """Train a quality classifier on the labelled documents in ``data_dir`` and publish it."""
    model = fit_quality(*_documents_and_labels(spark, data_dir), settings)
    return saved_models.save_quality(spark, model, target)


def apply_classifiers(
    spark: SparkSession,
    source: str,
    toxicity_model: str,
    quality_model: str,
    target: str,
) -> DataFrame:
    """Score a Parquet table of documents with saved toxicity and quality models and publish it."""
    toxicity = saved_models.load_toxicity(spark, toxicity_model)
    quality = saved_models.load_quality(spark, quality_model)
    scored_docs = with_quality(
        with_toxicity(spark.read.parquet(source), toxicity), quality
    )
    return publish_tables(spark, target, {"documents": scored_docs})["documents"]


def train_language_model(
    spark: SparkSession, source: str, vocabulary: str, target: str, refinements: int = 1
) -> str:
    """Train and publish a language model from Parquet documents and a SentencePiece vocabulary."""
    model = fit_language_model(
        spark.read.parquet(source), Pieces.load(vocabulary), refinements
    )
    return saved_models.save_language_model(spark, model, target)


def apply_language_model(
    spark: SparkSession, source: str, model: str, target: str
) -> DataFrame:
    """Score a Parquet table of documents with a saved model and publish the log-probabilities."""
    language_model = saved_models.load_language_model(spark, model)
    scores = score_documents(spark.read.parquet(source), language_model)
    return publish_tables(spark, target, {"scores": scores})["scores"]


def count_tokens(
    spark: SparkSession, source: str, rank_file: str, target: str
) -> DataFrame:
    """Add token counts and token count trees to a Parquet table of documents and publish it."""
    docs_with_counts = with_token_trees(
        spark.read.parquet(source), Tokenizer.load(spark, rank_file)
    )
    return publish_tables(spark, target, {"documents": docs_with_counts})["documents"]


def edit_documents(
    spark: SparkSession, edit_log: str, rank_file: str, target: str
) -> DataFrame:
    """Apply a Parquet edit log to documents with token counts and publish the next version.

    The log has the columns doc_id, edit_no, start, length and replacement.
    """
    docs = with_edit_log(
        read_published_table(spark, target, "documents"), spark.read.parquet(edit_log)
    )
    edited_docs = apply_edits(docs, Tokenizer.load(spark, rank_file))
    return publish_tables(spark, target, {"documents": edited_docs})["documents"]


def _documents_and_labels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]


JOBS = {
    "judge-urls": queries.url_verdicts,
    "train-url-model": train_url_model,
    "apply-block-list": apply_block_list,
    "score-toxicity": queries.toxicity_scores,
    "score-quality": queries.quality_scores,
    "train-toxicity": train_toxicity,
    "train-quality": train_quality,
    "apply-classifiers": apply_classifiers,
    "score-likelihood": queries.document_likelihoods,
    "train-language-model": train_language_model,
    "apply-language-model": apply_language_model,
    "find-near-duplicates": queries.near_duplicates,
    "find-repeats": queries.repeated_bytes,
    "find-leaks": queries.benchmark_leaks,
    "mix-sources": queries.source_mix,
    "search-vectors": queries.nearest_vectors,
    "count-tokens": count_tokens,
    "edit-documents": edit_documents,
}
