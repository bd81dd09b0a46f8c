"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line's emission score depends on its own features and those of the previous and next lines, and
adjacent lines tend to share a label. A document's quality is the length-weighted mean of P(good)
over its lines, i.e. the expected fraction of its text that is good.

Labels exist only at the document level, so in training each line inherits its document's label.
Trained on whole documents, the CRF would learn that quality never changes within a text. To avoid
this, documents are split into short passages, and passages from different documents are
concatenated into training chains.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clickmill.llm.corpus import sample_per_class
from clickmill.llm.crf import forward_backward, loss_and_gradient, minimise
from clickmill.llm.hashing import ODD_MULTIPLIER, run_starts
from clickmill.llm.texts import (
    DIGIT,
    CHAR_CLASSES,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    Columns,
    Spans,
    to_list_array,
    take_columns,
    find_runs,
    hash_units,
    map_texts,
    apply_text_kernel,
    utf16_units,
)
from clickmill.operators.arrays import flatten, lengths, positions_in_runs
from clickmill.operators.sizing import materialize
from clickmill.storage.workspace import checkpoint_with_aggregates

_FEATURES_PER_LINE = 14
_TOTAL_FEATURES = 3 * _FEATURES_PER_LINE
_SENTENCE_ENDS = [ord(char) for char in '.!?…。"”»']
_TEXTS_PER_TASK = 200
_PASSAGES_PER_TASK = 5000
_LINES_SCHEMA = "array<struct<line_no: int, length: int, good: double>>"


@dataclass(frozen=True)
class QualitySettings:
    """CRF training parameters.

    Up to ``texts_per_class`` labelled texts per class are read in full and split into passages of
    ``passage_lines`` lines. A chain holds ``chain_passages`` passages on average. The optimiser
    makes ``evaluations`` passes over the chains, with an L2 penalty of ``regularisation``.
    """

    texts_per_class: int = 6000
    passage_lines: int = 16
    chain_passages: int = 4
    regularisation: float = 1e-4
    evaluations: int = 30


DEFAULT_QUALITY = QualitySettings()


class LineFeatures(NamedTuple):
    """Text index, line number, length and features of each non-blank line in a batch of texts."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """CRF feature weights for a line and its neighbours, and the transition weight ``cohesion``."""

    weights: np.ndarray
    cohesion: float

    def label_lines(self, text: Column) -> Column:
        """Return the 1-based line number, length and P(good) of each non-blank line."""

        def label_batch(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            line_counts = np.bincount(lines.owners, minlength=len(texts))
            emissions = (
                with_neighbour_features(lines.features, line_counts) @ self.weights
            )
            fields = {
                "line_no": lines.numbers.astype(np.int32),
                "length": lines.lengths.astype(np.int32),
                "good": forward_backward(
                    emissions, line_counts, self.cohesion
                ).marginals,
            }
            return to_list_array(pa.record_batch(fields).to_struct_array(), line_counts)

        return apply_text_kernel(label_batch, _LINES_SCHEMA, text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = DEFAULT_QUALITY
) -> QualityModel:
    """Train the CRF to predict the ``quality`` label (1 for good) from each document's ``text``.

    Each task sums the gradient over its chains, so only one small vector per task is collected. See
    ``sample_per_class`` for label edge cases. With only one class, every line is biased towards
    that class. With no labelled lines, every line has probability 0.5.
    """
    sample = sample_per_class(docs, labels, "quality", settings.texts_per_class)
    chains, num_lines = _training_chains(sample.spread(_TEXTS_PER_TASK), settings)

    def objective(parameters: np.ndarray) -> np.ndarray:
        def sum_loss_and_gradient(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(parameters) + 1)
            for batch in batches:
                chain_lengths = lengths(batch["states"])
                line_features = flatten(batch["features"]).reshape(
                    -1, _FEATURES_PER_LINE
                )
                features = with_neighbour_features(line_features, chain_lengths)
                states = flatten(batch["states"])
                total += loss_and_gradient(parameters, features, states, chain_lengths)
            yield pa.record_batch({"total": [total]})

        partial_sums = chains.mapInArrow(
            sum_loss_and_gradient, "total array<double>"
        ).collect()
        penalty = settings.regularisation * np.append(
            parameters @ parameters / 2, parameters
        )
        return np.sum([row.total for row in partial_sums], axis=0) / num_lines + penalty

    parameters = np.zeros(_TOTAL_FEATURES + 1)
    if num_lines:
        parameters = minimise(objective, parameters, settings.evaluations)
    return QualityModel(parameters[:-1], float(parameters[-1]))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the labelled ``lines`` of ``text`` and a ``quality`` score from 0 to 1, in one scan.

    A null, empty or blank text has no lines and quality 0. Long texts are not truncated. The score
    depends only on the text, so identical texts score the same and ids may be null or duplicated.
    Empty input gives empty output.
    """
    good_length = aggregate(
        "lines", lit(0.0), lambda acc, line: acc + line.good * line["length"]
    )
    total_length = aggregate("lines", lit(0.0), lambda acc, line: acc + line["length"])
    labelled = docs.withColumn("lines", model.label_lines(col("text")))
    return labelled.withColumn(
        "quality", good_length / greatest(total_length, lit(1.0))
    )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract language-agnostic features from each line, ignoring surrounding whitespace."""
    units, offsets = utf16_units(texts)
    char_classes = CHAR_CLASSES.take(units)
    words = find_runs(char_classes != SPACE, offsets)
    line_ends = np.flatnonzero(units == ord("\n"))
    word_line_ids = np.searchsorted(line_ends, words.starts)
    first_words = np.flatnonzero(run_starts(word_line_ids))
    word_counts = np.diff(first_words, append=len(word_line_ids))
    lines = Spans(
        words.starts[first_words],
        words.stops[first_words + word_counts - 1],
        words.owners[first_words],
    )
    line_lengths = lines.stops - lines.starts

    def char_fraction(char_class: int) -> np.ndarray:
        positions = np.flatnonzero(char_classes == char_class)
        return (
            positions.searchsorted(lines.stops) - positions.searchsorted(lines.starts)
        ) / line_lengths

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_words, dtype=float) / word_counts

    def is_duplicated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return pd.Index(hashes + group_ids.view(np.uint64) * ODD_MULTIPLIER).duplicated(
            keep=False
        )

    word_lengths = words.stops - words.starts
    hashes = hash_units(units, words)
    next_hashes = np.where(
        np.roll(run_starts(words.owners), -1), np.uint64(0), np.roll(hashes, -1)
    )
    features = [
        np.ones(len(line_lengths)),
        np.log(line_lengths) / 2 - 2,
        *(
            2 * np.sqrt(char_fraction(char_class))
            for char_class in (UPPER, DIGIT, SYMBOL, PUNCTUATION)
        ),
        2 * np.log(mean_over_words(word_lengths) / 5),
        2 * mean_over_words(word_lengths <= 3) - 0.5,
        2 * mean_over_words(char_classes[words.stops - 1] == SYMBOL),
        2 * mean_over_words(is_duplicated(hashes, word_line_ids)),
        2
        * mean_over_words(
            is_duplicated(hashes * ODD_MULTIPLIER + next_hashes, words.owners)
        ),
        is_duplicated(hash_units(units, lines), lines.owners),
        char_classes[lines.starts] != UPPER,
        ~np.isin(units[lines.stops - 1], _SENTENCE_ENDS),
    ]
    line_numbers = (
        word_line_ids[first_words]
        - np.searchsorted(line_ends, offsets)[lines.owners]
        + 1
    )
    return LineFeatures(
        lines.owners, line_numbers, line_lengths, np.column_stack(features)
    )


def with_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at chain boundaries."""
    non_first = np.flatnonzero(positions_in_runs(chain_lengths))
    stacked = np.zeros((len(features), 3, _FEATURES_PER_LINE))
    stacked[:, 0] = features
    stacked[non_first, 1], stacked[non_first - 1, 2] = (
        features[non_first - 1],
        features[non_first],
    )
    return stacked.reshape(-1, _TOTAL_FEATURES)


def _training_chains(
    sample: DataFrame, settings: QualitySettings
) -> tuple[DataFrame, int]:
    """Return checkpointed chains of per-line ``states`` and ``features``, and the total line count."""

    def split_into_passages(batch: pa.RecordBatch) -> Columns:
        lines = extract_line_features(batch["text"])
        positions = positions_in_runs(np.bincount(lines.owners))
        passage_starts = np.flatnonzero(positions % settings.passage_lines == 0)
        line_counts = np.diff(passage_starts, append=len(positions))
        return {
            **take_columns(batch, ("text_hash",), lines.owners[passage_starts]),
            "place": positions[passage_starts],
            "states": to_list_array(batch["label"].take(lines.owners), line_counts),
            "features": to_list_array(
                lines.features.astype(np.float32).ravel(),
                line_counts * _FEATURES_PER_LINE,
            ),
        }

    texts = sample.select(
        "text", "label", xxhash64("text").alias("text_hash")
    ).distinct()
    schema = "text_hash bigint, place int, states array<int>, features array<float>"
    passage_hash = xxhash64("text_hash", "place").alias("draw")
    passages = materialize(
        map_texts(texts, split_into_passages, schema).select(
            passage_hash, "states", "features"
        )
    )

    num_chains = max(1, passages.rows // settings.chain_passages)
    grouped_passages = passages.frame.groupBy(pmod("draw", lit(num_chains))).agg(
        sort_array(collect_list(struct("draw", "states", "features"))).alias("passages")
    )
    chains = grouped_passages.select(
        *(F.flatten(f"passages.{name}").alias(name) for name in ("states", "features"))
    )
    num_partitions = max(1, math.ceil(passages.rows / _PASSAGES_PER_TASK))
    checkpointed, (num_lines,) = checkpoint_with_aggregates(
        chains.repartition(num_partitions), F.sum(size("states"))
    )
    return checkpointed, num_lines
