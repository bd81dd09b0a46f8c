"""Queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, octet_length, sha2

from clickmill.llm.block_search import build_block_index, quantise, search_blocks
from clickmill.llm.corpus import in_fold, read_corpus_table
from clickmill.llm.decontamination import find_leaks
from clickmill.llm.language_model import fit_language_model, score_documents
from clickmill.llm.lattice import Pieces
from clickmill.llm.mixing import plan_mix, with_copies, word_count
from clickmill.llm.near_duplicates import near_duplicate_groups
from clickmill.llm.quality import fit_quality, with_quality
from clickmill.llm.repeated_passages import bytes_outside, find_repeats
from clickmill.llm.toxicity import fit_toxicity, with_toxicity
from clickmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    judge_urls,
    label_by_rules,
)
from clickmill.llm.vocabularies import resolve_vocabulary_path
from clickmill.storage.workspace import checkpoint

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_VOCABULARY = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to a tree model trained on the rule matches."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_rules(pages, URL_RULES))
    return judge_urls(pages, URL_RULES, model).drop("url")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining bytes."""
    with_repeats = find_repeats(_read_texts(spark, data_dir))
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "repeats", zero, lambda acc, span: acc + span.stop - span.start
    )
    return with_repeats.select(
        "doc_id",
        coalesce(octet_length("text"), zero).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        sha2(bytes_outside(col("text"), col("repeats")), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains, verbatim or re-parameterised."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(_read_texts(spark, data_dir), benchmark).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    size = col("size")
    mixed = with_copies(doc_sizes, size, plan_mix(doc_sizes, size, SOURCE_WEIGHTS))
    sampled_words = (size * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return search_blocks(
        build_block_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under models trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(7, 2)
    pieces = Pieces.load(resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    model = fit_language_model(docs.where(~held_out), pieces)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _predictions(with_toxicity(docs, model), "toxicity", held_out, threshold=0.5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level CRF, holding out a quarter of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _predictions(with_quality(docs, model), "quality", held_out, threshold=0.7)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _predictions(
    scored_docs: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
