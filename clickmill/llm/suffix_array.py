"""Build a sparse suffix array of a corpus using distributed prefix doubling.

Ranking every byte would take fifty times the corpus size in each pass, so only the suffixes in a
*string synchronizing set* are ranked (Kempa and Kociumaka, STOC 2019). Whether a position belongs
to the set depends only on the next few bytes, its *seed*. Equal strings are therefore sampled at
the same offsets, and at least one of any ``reach`` consecutive positions is sampled.

Spark first sorts the suffixes by seed. Each subsequent pass pairs a suffix's rank with that of the
suffix 1, 2, 4, ... samples later, then sorts and reranks the pairs, doubling the prefix that a rank
represents. A suffix is excluded from further passes once its rank is unique or represents at least
``threshold`` bytes.

Seeds are ordered by a 64-bit fingerprint rather than lexicographically, since only ties matter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit, struct

from clickmill.llm.corpus import KEY, KEY_SCHEMA
from clickmill.llm.hashing import (
    ODD_MULTIPLIER,
    sliding_uint64,
    hash_fixed_spans,
    hash_spans,
    run_starts,
    mix64,
)
from clickmill.llm.texts import Columns, take_columns, map_texts, utf8_bytes
from clickmill.operators.arrays import coalesce_batches
from clickmill.session import get_max_task_rows
from clickmill.storage.scratch import ScratchTables

_GRAM_BYTES = 8
_BLOCKS_PER_TASK = 16
_ROWS_PER_PARTITION = 1 << 36


@dataclass(frozen=True)
class SamplingSettings:
    """Suffix sampling settings that guarantee a seed in every substring of ``threshold`` bytes."""

    threshold: int

    def __post_init__(self) -> None:
        if self.reach < 2:
            raise ValueError("repeats must be at least 11 bytes long")

    @property
    def reach(self) -> int:
        """The maximum distance between samples. Twice this and an n-gram just fit the threshold."""
        return (self.threshold - _GRAM_BYTES + 1) // 2

    @property
    def seed_bytes(self) -> int:
        """The number of bytes that determine whether a position is sampled."""
        return self.reach + _GRAM_BYTES


class TiedSuffixes(NamedTuple):
    """Sampled suffixes that share a prefix with another suffix, keyed by ``KEY`` and ``start``.

    ``seeds`` holds every suffix whose seed is not known to be unique, with the seed's ``rank``.
    ``settled`` holds those with a confirmed match of ``length`` bytes, at least the threshold.
    """

    seeds: DataFrame
    settled: DataFrame


class Samples(NamedTuple):
    """Sampled positions in concatenated texts, with text indices and gaps to the previous sample.

    Each window of ``threshold`` bytes is assigned to the first sample it contains. ``echoes`` flags
    samples whose windows are identical to those of two earlier samples in the same text, which is
    nearly all samples in a periodic text. These are known to repeat, so they need not be sorted.
    """

    positions: np.ndarray
    owners: np.ndarray
    gaps: np.ndarray
    echoes: np.ndarray


def find_samples(
    data: np.ndarray, offsets: np.ndarray, sampling: SamplingSettings
) -> Samples:
    """Sample the positions where the seed's first or last n-gram has the minimum hash."""
    ngram_hashes = sliding_uint64(data).copy()
    ngram_hashes *= ODD_MULTIPLIER
    ngram_hashes = ngram_hashes.view("<u4")[1::2].copy()
    max_gap = sampling.reach
    min_hashes, lookahead = ngram_hashes, 0
    while lookahead < max_gap:
        step = min(lookahead + 1, max_gap - lookahead)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        lookahead = lookahead + step
    positions = np.flatnonzero(
        min_hashes == np.minimum(ngram_hashes[:-max_gap], ngram_hashes[max_gap:])
    )

    text_indices = np.searchsorted(offsets, positions, "right") - 1
    is_valid = positions + sampling.seed_bytes <= offsets[text_indices + 1]
    is_valid &= np.diff(offsets)[text_indices] >= sampling.threshold
    positions = positions[is_valid]
    text_indices = text_indices[is_valid]
    gaps = np.minimum(
        np.diff(positions, prepend=-1), positions - offsets[text_indices] + 1
    )

    stops = positions + sampling.threshold
    candidates = pd.Index(
        text_indices << 32 | ngram_hashes[positions] ^ gaps
    ).duplicated(keep=False)
    candidates = np.flatnonzero(candidates & (stops <= offsets[text_indices + 1]))
    span_hashes = hash_spans(
        data, (positions - gaps + 1)[candidates], stops[candidates]
    )
    span_hashes = pd.Index(span_hashes + text_indices[candidates].view(np.uint64))
    is_duplicate = span_hashes.duplicated()
    is_redundant = np.zeros(len(positions), bool)
    is_redundant[candidates[is_duplicate][span_hashes[is_duplicate].duplicated()]] = (
        True
    )
    return Samples(positions, text_indices, gaps, is_redundant)


def tied_suffixes(
    texts: DataFrame, sampling: SamplingSettings, scratch: ScratchTables
) -> TiedSuffixes:
    """Sort sampled suffixes of ``KEY`` and ``text`` rows up to the threshold and return ties."""
    schema = f"{KEY_SCHEMA}, start int, seed bigint"
    sampled = map_texts(texts, partial(_extract_seeds, sampling=sampling), schema)
    seeds = scratch.write(_rerank(sampled, ["seed"]))

    tied = seeds.withColumn("length", lit(sampling.seed_bytes))
    meets_threshold = col("length") >= sampling.threshold
    confirmed_matches = []
    for level in count():
        pairs = _pair_ranks(tied, 1 << level, sampling.threshold)
        tied = scratch.write(_rerank(pairs, ["head", "tail", "distance"]))
        confirmed_matches.append(
            tied.where(meets_threshold & col("certain")).select(*KEY, "start", "length")
        )
        if tied.where(~meets_threshold & col("certain")).isEmpty():
            return TiedSuffixes(
                seeds.drop("certain"), reduce(DataFrame.union, confirmed_matches)
            )


def _extract_seeds(batch: pa.RecordBatch, sampling: SamplingSettings) -> Columns:
    data, offsets = utf8_bytes(batch["text"])
    samples = find_samples(data, offsets, sampling)
    positions = samples.positions[~samples.echoes]
    text_indices = samples.owners[~samples.echoes]
    return {
        **take_columns(batch, KEY, text_indices),
        "start": positions - offsets[text_indices],
        "seed": hash_fixed_spans(data, positions, sampling.seed_bytes).view(np.int64),
    }


def _pair_ranks(tied: DataFrame, offset: int, threshold: int) -> DataFrame:
    """Pair each unresolved suffix's rank with the rank of the suffix ``offset`` samples later.

    A suffix is dropped if no tied prefix extends it without a gap.
    """
    doc_window = Window.partitionBy(*KEY).orderBy("start")
    later_suffix = lead(struct("start", "length", "rank"), offset).over(doc_window)
    distance = col("later.start") - col("start")
    length = col("length")
    pairs = tied.withColumn("later", later_suffix).where(
        (length < threshold) & (distance <= length)
    )
    return pairs.select(
        *KEY,
        "start",
        col("rank").alias("head"),
        col("later.rank").alias("tail"),
        distance.alias("distance"),
        (distance + col("later.length")).alias("length"),
    )


def _rerank(suffixes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the suffixes tied on ``order``, using each group's first row position as ``rank``.

    Range partitioning includes the document key, so a tie group of any size is spread over many
    tasks. The first and last groups in a block may therefore continue in another block. They are
    ranked by a hash of their sort key, which is consistent across blocks. A suffix that is its
    block's only member of such a group is not marked ``certain``.
    """
    block_rows = max(1, get_max_task_rows(suffixes.sparkSession) // _BLOCKS_PER_TASK)
    sorted_suffixes = suffixes.repartitionByRange(*order, *KEY).sortWithinPartitions(
        *order
    )
    schema = f"{suffixes.drop(*order).schema.toDDL()}, rank bigint, certain boolean"
    return sorted_suffixes.mapInArrow(
        partial(_rank_blocks, order=order, block_rows=block_rows), schema
    )


def _rank_blocks(
    batches: Iterator[pa.RecordBatch], order: Sequence[str], block_rows: int
) -> Iterator[pa.RecordBatch]:
    row_offset = TaskContext.get().partitionId() * _ROWS_PER_PARTITION
    for block in coalesce_batches(batches, block_rows):
        keys = [block[name].to_numpy() for name in order]
        group_starts = np.flatnonzero(run_starts(*keys))
        group_sizes = np.diff(group_starts, append=len(block))
        ranks = row_offset + group_starts
        keep_mask = group_sizes > 1
        boundaries = [0, -1]
        hashes = np.zeros(2, np.uint64)
        for key in keys:
            hashes = mix64(
                hashes * ODD_MULTIPLIER
                + key[boundaries].astype(np.uint64)
                + ODD_MULTIPLIER
            )
        ranks[boundaries], keep_mask[boundaries] = hashes.view(np.int64), True

        tied_rows = block.drop_columns(order).filter(np.repeat(keep_mask, group_sizes))
        for name, values in (("rank", ranks), ("certain", group_sizes > 1)):
            tied_rows = tied_rows.append_column(
                name, pa.array(np.repeat(values[keep_mask], group_sizes[keep_mask]))
            )
        yield from tied_rows.combine_chunks().to_batches()
        row_offset += len(block)
