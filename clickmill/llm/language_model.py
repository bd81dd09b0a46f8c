"""Score document likelihood with a subword unigram model and a word-level baseline.

Pieces and their initial scores come from an existing vocabulary; none are added or removed.
Training counts the words in the corpus and re-estimates the piece probabilities from those counts.
A text's probability is the sum over all its segmentations. Pieces never cross word boundaries, so
this is the product of the per-word marginals and the end-of-document probability.

Words are split on ASCII whitespace, and only ASCII letters are lowercased.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log10,
    log2,
    octet_length,
    sequence,
    struct,
    when,
)

from clickmill.llm.corpus import KEY, KEY_SCHEMA, key_columns
from clickmill.llm.lattice import END, Lattices, Pieces
from clickmill.llm.texts import Columns, take_columns, map_texts, iter_text_slices
from clickmill.operators.arrays import lengths
from clickmill.session import get_broadcast_threshold
from clickmill.storage.workspace import checkpoint_with_aggregates

# Count and look up words in large slices, where more of them can be deduplicated.
_WORD_SLICE_BYTES = 1 << 22
_LATTICE_SLICE_BYTES = 1 << 16

# Limits on the number and byte size of the frequent words whose counts are broadcast.
_MAX_FREQUENT_WORDS = 1 << 18
_FREQUENT_WORD_BYTES = 44
_FREQUENT_ROW_BYTES = 64

# Duplicate rows are aggregated for scoring, then expanded again in arrays of at most this length.
_REPEAT_BATCH_SIZE = 4096

# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_TOKEN = ""


@dataclass(frozen=True)
class LanguageModel:
    """A subword vocabulary, the ``count`` of each training ``word``, and corpus totals."""

    pieces: Pieces
    counts: DataFrame
    tokens: int
    distinct_tokens: int
    documents: int


def fit_language_model(
    docs: DataFrame, pieces: Pieces, refinements: int = 1, prior_weight: float = 10_000
) -> LanguageModel:
    """Count the tokens in ``text`` and run ``refinements`` expectation maximisation (EM) steps.

    Each step uses the current probabilities as a prior worth ``prior_weight`` observed pieces. With
    zero steps or empty input, the vocabulary scores are unchanged. Duplicate rows are all counted,
    and null text is treated as empty.
    """

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        words, frequencies = _split_words(batch["text"])[0].value_counts().flatten()
        return {
            "word": pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)]),
            "count": np.append(frequencies, len(batch)),
        }

    partial_counts = map_texts(
        docs.select("text"),
        count_tokens,
        "word string, count bigint",
        _WORD_SLICE_BYTES,
    )
    is_end_token = col("word") == _END_TOKEN
    word_counts, (num_tokens, num_distinct_tokens, num_documents) = (
        checkpoint_with_aggregates(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            F.sum("count"),
            count("*"),
            F.sum(when(is_end_token, col("count"))),
        )
    )
    word_counts = word_counts.where(~is_end_token)
    for _ in range(refinements):
        piece_counts = _expected_piece_counts(word_counts, pieces)
        piece_counts[END] = num_documents
        pieces = pieces.reweighted(piece_counts, prior_weight)
    return LanguageModel(
        pieces, word_counts, num_tokens, num_distinct_tokens, num_documents
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Tokens are a text's words plus the end token; known tokens are those seen in training. ``score``
    is the log10 marginal probability under the subword model, and ``base_score`` is the log10
    probability of the tokens with add-one smoothing. Null or empty text has only the end token.
    Long texts and words are not truncated. Rows with a null or duplicate id are each scored on
    their own text. Empty input produces empty output.

    Frequent words account for most tokens and all of the skew, so they use a broadcast lookup. Only
    rare words are shuffled to join with their counts.
    """
    is_rare = col("word").isNotNull()
    # Salt the join key for rows with a null word, which would otherwise land in one partition.
    salt_key = concat_ws(" ", *KEY)
    partial_scores = _score_parts(docs, model).withColumn(
        "token", coalesce("word", salt_key)
    )
    joined = partial_scores.join(
        model.counts.withColumnRenamed("word", "token"), "token", "left"
    )
    totals = joined.groupBy(*KEY).agg(
        F.max("doc_id").alias("doc_id"),
        count_if(~is_rare).alias("rows"),
        *(
            F.max(name).alias(name)
            for name in ("n_tokens", "n_known", "log_counts", "score")
        ),
        count("count").alias("rare_known"),
        F.sum(log10(coalesce("count", lit(0)) + 1)).alias("rare_log_counts"),
    )
    row_count = col("rows")
    log_counts = col("log_counts") + col("rare_log_counts") / row_count
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    scores = struct(
        "doc_id",
        "n_tokens",
        (col("n_known") + expr("rare_known div rows")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        "score",
    )
    remaining_rows = explode(sequence(row_count, lit(1), lit(-_REPEAT_BATCH_SIZE)))
    repeat_count = least("pending", lit(_REPEAT_BATCH_SIZE)).cast("int")
    return totals.withColumn("pending", remaining_rows).select(
        inline(array_repeat(scores, repeat_count))
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    text_indices = np.repeat(np.arange(len(texts)), lengths(word_lists))
    return (
        words.filter(is_nonempty),
        text_indices[is_nonempty.to_numpy(zero_copy_only=False)],
    )


def _log_marginals(words: pa.Array, pieces: Pieces) -> np.ndarray:
    marginals = np.empty(len(words))
    for word_slice in iter_text_slices(words, _LATTICE_SLICE_BYTES):
        marginals[word_slice] = Lattices(words[word_slice], pieces).log_marginals()
    return marginals


def _expected_piece_counts(word_counts: DataFrame, pieces: Pieces) -> np.ndarray:
    def compute_expected_counts(batch: pa.RecordBatch) -> Columns:
        piece_counts = Lattices(batch["text"], pieces).expected_counts(
            batch["count"].to_numpy()
        )
        return {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    words = word_counts.withColumnRenamed("word", "text")
    partial_counts = map_texts(
        words, compute_expected_counts, "piece int, uses double", _LATTICE_SLICE_BYTES
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(len(pieces.log_probabilities))
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts


def _frequent_words(model: LanguageModel) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Collect a bounded set of the most frequent words with their counts and log-probabilities.

    The frequency cutoff comes from a log2 histogram of the counts, which has fewer than 64 rows.
    """
    spark = model.counts.sparkSession
    remaining_capacity = min(
        _MAX_FREQUENT_WORDS, get_broadcast_threshold(spark) // _FREQUENT_ROW_BYTES
    )
    short_words = model.counts.where(octet_length("word") <= _FREQUENT_WORD_BYTES)
    count_bucket = floor(log2("count"))
    min_bucket = 64
    for bucket, words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= words
        min_bucket = bucket if remaining_capacity >= 0 else min_bucket
    table = short_words.where(count_bucket >= min_bucket).toArrow()
    words = table["word"].combine_chunks()
    return words, table["count"].to_numpy(), _log_marginals(words, model.pieces)


def _score_parts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Emit one row of map-side partial scores per document, plus one row per rare token."""
    pieces = model.pieces
    num_documents = model.documents
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        _frequent_words(model)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        frequent_words, frequent_counts, frequent_marginals = frequent_broadcast.value
        words, text_indices = _split_words(batch["text"])
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        codes = encoded.indices.to_numpy()

        frequent_codes = (
            pc.index_in(frequent_words, value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.zeros(len(distinct_words), np.int64)
        marginals = np.zeros(len(distinct_words))
        counts[frequent_codes[frequent_codes >= 0]] = frequent_counts[
            frequent_codes >= 0
        ]
        marginals[frequent_codes[frequent_codes >= 0]] = frequent_marginals[
            frequent_codes >= 0
        ]
        marginals[counts == 0] = _log_marginals(
            distinct_words.filter(counts == 0), pieces
        )
        is_rare = counts[codes] == 0
        num_rare = is_rare.sum()

        def sum_per_document(word_values: np.ndarray, end_value: float) -> pa.Array:
            sums = np.bincount(text_indices, word_values[codes], len(batch)) + float(
                end_value
            )
            return pa.concat_arrays([pa.array(sums), pa.nulls(num_rare, pa.float64())])

        return {
            **take_columns(
                batch, KEY, np.append(np.arange(len(batch)), text_indices[is_rare])
            ),
            "word": pa.concat_arrays(
                [pa.nulls(len(batch), words.type), words.filter(is_rare)]
            ),
            "doc_id": pa.concat_arrays(
                [batch["doc_id"], pa.nulls(num_rare, pa.int64())]
            ),
            "n_tokens": sum_per_document(np.ones(len(distinct_words)), 1),
            "n_known": sum_per_document(counts > 0, num_documents > 0),
            "log_counts": sum_per_document(
                np.log10(counts + 1), math.log10(num_documents + 1)
            ),
            "score": sum_per_document(
                marginals / math.log(10), pieces.log_probabilities[END] / math.log(10)
            ),
        }

    schema = (
        f"{KEY_SCHEMA}, word string, doc_id bigint, n_tokens bigint, n_known bigint, "
        "log_counts double, score double"
    )
    keyed_docs = docs.select(*key_columns(), col("doc_id").cast("bigint"), "text")
    return map_texts(keyed_docs, score_batch, schema, _WORD_SLICE_BYTES)
