"""A linear toxicity classifier on character n-grams with naive Bayes features.

Each n-gram in a text is a feature whose value is its log-count ratio between toxic and non-toxic
training texts (Wang and Manning, ACL 2012). Logistic regression on these values stays close to
naive Bayes for discriminative n-grams and corrects for n-grams that merely co-occur.

N-grams are extracted from single words, lowercased and padded with a space on each side, so they
match inflections and compounds regardless of case and surrounding punctuation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, sqrt

from clickmill.functions.metrics import sigmoid
from clickmill.functions.vectors import sparse_vector
from clickmill.llm.corpus import sample_per_class
from clickmill.llm.hashing import ODD_MULTIPLIER, run_starts, sorted_distinct
from clickmill.llm.texts import (
    DIGIT,
    LOWERCASE_TABLE,
    CHAR_CLASSES,
    LOWER,
    UPPER,
    Columns,
    Spans,
    to_list_array,
    find_runs,
    hash_units,
    map_texts,
    apply_text_kernel,
    utf16_units,
)
from clickmill.models.logistic import fit_logistic
from clickmill.operators.arrays import positions_in_runs
from clickmill.storage.scratch import ScratchTables

_IS_WORD_CHAR = np.isin(CHAR_CLASSES, [LOWER, UPPER, DIGIT])
_TEXTS_PER_TASK = 200

# The low bits of an n-gram's hash depend only on its prefix, or *stem*. This lets scoring prune
# prefixes that match no n-gram in the model.
_STEM_BITS = 16
_STEMS = 1 << _STEM_BITS


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Training reads up to ``texts_per_class`` labelled texts per class, without truncation. Feature
    selection keeps the top ``max_features`` n-grams by z-score for the toxic class, requiring at
    least ``min_z_score``. ``regularisation`` is an elastic net penalty, half L1 and half L2.
    """

    shortest: int = 3
    longest: int = 12
    texts_per_class: int = 6000
    max_features: int = 4000
    min_z_score: float = 4.0
    regularisation: float = 5e-4
    iterations: int = 40


DEFAULT_TOXICITY = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected n-gram hashes, their log-odds weights and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float
    settings: ToxicitySettings

    def score(self, text: Column) -> Column:
        """Return the toxicity probability; null text or text without words uses the intercept."""
        vocabulary = pd.Index(self.ngrams)

        def compute_log_odds(texts: pa.Array) -> pa.Array:
            text_indices, features, _ = ngram_presence(texts, self.settings, vocabulary)
            weight_sums = np.bincount(text_indices, self.weights[features], len(texts))
            return pa.array(weight_sums + float(self.intercept))

        return sigmoid(apply_text_kernel(compute_log_odds, "double", text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> ToxicityModel:
    """Train a classifier to predict the ``toxic`` label from ``text``, joined on ``doc_id``.

    See ``sample_per_class`` for label edge cases. Without discriminative n-grams (e.g. one class or
    no rows), the model always predicts the smoothed toxic rate, which is 1/3 with no examples.
    """
    sample = sample_per_class(docs, labels, "toxic", settings.texts_per_class)
    n_toxic = sample.frame.where(col("label") == 1).count()
    n_clean = sample.rows - n_toxic
    texts = sample.select("text", "label").spread(_TEXTS_PER_TASK)
    with ScratchTables(docs.sparkSession) as scratch:
        ngrams, ratios = np.zeros(0, np.int64), np.zeros(0)
        if n_toxic and n_clean:
            counts = scratch.write(_document_counts(texts, settings))
            ngrams, ratios = _log_count_ratios(counts, n_toxic, n_clean, settings)
        if not len(ngrams):
            return ToxicityModel(
                ngrams, ratios, math.log((n_toxic + 0.5) / (n_clean + 1)), settings
            )
        regression = fit_logistic(
            scratch.write(_scaled_features(texts, ngrams, ratios, settings)),
            {
                "regParam": settings.regularisation,
                "elasticNetParam": 0.5,
                "maxIter": settings.iterations,
                # Standardising would undo the log-count ratio scaling.
                "standardization": False,
            },
        )
    weights = regression.coefficients.toArray() * ratios
    is_nonzero = weights != 0
    return ToxicityModel(
        ngrams[is_nonzero], weights[is_nonzero], regression.intercept, settings
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 in a single scan.

    The score depends only on the full ``text``, so identical texts score the same and IDs may be
    null or duplicated. Null and empty texts use the intercept alone. Empty input stays empty.
    """
    return docs.withColumn("toxicity", model.score(col("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below the threshold, leaving their columns unchanged."""
    return docs.where(model.score(col("text")) < threshold)


def ngram_presence(
    texts: pa.Array, settings: ToxicitySettings, vocabulary: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray, pd.Index]:
    """Return the sorted, distinct (text, n-gram) index pairs as two arrays, plus the vocabulary.

    N-gram indices are positions in ``vocabulary``, which is built from all observed n-grams if
    omitted. N-grams are extracted only once per distinct word.
    """
    units, offsets = utf16_units(texts)
    words = find_runs(_IS_WORD_CHAR.take(units), offsets)
    lowercased = LOWERCASE_TABLE.take(units)
    codes, unique_words = pd.factorize(hash_units(lowercased, words))
    first_indices = run_starts(np.maximum.accumulate(codes))
    stem_mask = np.full(_STEMS, vocabulary is None)
    if vocabulary is not None:
        stem_mask[vocabulary.to_numpy() % _STEMS] = True
    first_occurrences = Spans(*(field[first_indices] for field in words))
    word_ids, hashes = _word_ngrams(lowercased, first_occurrences, stem_mask, settings)

    vocabulary = pd.Index(pd.unique(hashes)) if vocabulary is None else vocabulary
    features = vocabulary.get_indexer(hashes)
    word_ids, features = _distinct_pairs(
        word_ids[features >= 0], features[features >= 0]
    )
    ngrams_per_word = np.bincount(word_ids, minlength=len(unique_words))

    has_features = ngrams_per_word[codes] > 0
    text_indices, codes = _distinct_pairs(
        words.owners[has_features], codes[has_features]
    )
    counts = ngrams_per_word[codes]
    indices = np.repeat(
        (np.cumsum(ngrams_per_word) - ngrams_per_word)[codes], counts
    ) + positions_in_runs(counts)
    return (
        *_distinct_pairs(np.repeat(text_indices, counts), features[indices]),
        vocabulary,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = sorted_distinct(left << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF


def _word_ngrams(
    units: np.ndarray, words: Spans, stem_mask: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram whose stem is set in ``stem_mask``."""
    sizes = words.stops - words.starts + 2
    ends = np.cumsum(sizes)
    padded = units[np.arange(sizes.sum()) + np.repeat(words.stops + 1 - ends, sizes)]
    padded[ends - sizes] = padded[ends - 1] = ord(" ")

    hashes = np.zeros(max(0, len(padded) - settings.shortest + 1), np.uint64)
    for offset in range(settings.shortest):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= ODD_MULTIPLIER
    stems = (hashes >> np.uint64(64 - _STEM_BITS)).view(np.int64)
    starts = np.flatnonzero(stem_mask[stems])
    hashes = hashes[starts]
    word_ids = np.repeat(np.arange(len(sizes)), sizes)[starts]

    ngram_word_ids, ngrams = [], []
    for size in range(settings.shortest, settings.longest + 1):
        in_bounds = np.flatnonzero(starts + size <= ends[word_ids])
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        word_ids = word_ids[in_bounds]
        if size > settings.shortest:
            hashes = (hashes + padded[starts + (size - 1)]) * ODD_MULTIPLIER
        ngram_word_ids.append(word_ids)
        ngrams.append(hashes.view(np.int64) & -_STEMS | stems[starts])
    return np.concatenate(ngram_word_ids), np.concatenate(ngrams)


def _document_counts(texts: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Compute the document frequency of each ``ngram`` in ``toxic`` and ``clean`` texts."""

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        text_indices, features, ngrams = ngram_presence(batch["text"], settings)
        counts = np.bincount(
            2 * features + batch["label"].to_numpy()[text_indices],
            minlength=2 * len(ngrams),
        )
        return {"ngram": ngrams.to_numpy(), "clean": counts[::2], "toxic": counts[1::2]}

    batch_counts = map_texts(
        texts, count_ngrams, "ngram bigint, clean bigint, toxic bigint"
    )
    return batch_counts.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _log_count_ratios(
    counts: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by z-score for the toxic class and their smoothed log-count ratios.

    Only evidence for toxicity is selected, so padding an insult with harmless text cannot hide it.
    """
    toxic, clean = col("toxic"), col("clean")
    n_texts = n_toxic + n_clean
    pooled_rate = (toxic + clean + 1) / (n_texts + 2)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_toxic + 1 / n_clean))
    z_score = (toxic / n_toxic - clean / n_clean) / standard_error
    # Smooth with one pseudo-document containing every n-gram, split in proportion to class size.
    ratio = log((toxic / n_toxic + 1 / n_texts) / (clean / n_clean + 1 / n_texts))
    top_ngrams = (
        counts.where(z_score >= settings.min_z_score)
        .orderBy(z_score.desc(), "ngram")
        .limit(settings.max_features)
        .select("ngram", ratio.alias("ratio"))
        .toArrow()
    )
    return top_ngrams["ngram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _scaled_features(
    texts: DataFrame, ngrams: np.ndarray, ratios: np.ndarray, settings: ToxicitySettings
) -> DataFrame:
    vocabulary = pd.Index(ngrams)

    def scale_batch(batch: pa.RecordBatch) -> Columns:
        text_indices, features, _ = ngram_presence(batch["text"], settings, vocabulary)
        counts = np.bincount(text_indices, minlength=len(batch))
        indices = to_list_array(features, counts)
        values = to_list_array(ratios[features], counts)
        return {"label": batch["label"], "slots": indices, "values": values}

    df = map_texts(
        texts, scale_batch, "label double, slots array<int>, values array<double>"
    )
    features = sparse_vector(len(ngrams), col("slots"), col("values"))
    return df.select("label", features.alias("features"))
