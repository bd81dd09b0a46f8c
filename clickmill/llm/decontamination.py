"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are normalized to templates, and template windows are joined by hash. The
windows that an item and a document share at one alignment form an *occurrence*. An occurrence
counts only if its slots are consistent: each item value maps to a single document value. This
detects a question with different numbers but rejects text that fills the same template at random.

A window made up mostly of slots would match any numeric table. It is widened until it has enough
literal words, and its item is also matched verbatim, which requires no literals.

Very few corpus windows occur in the benchmark. A size-bounded bitset filters out non-matches in the
task that generates them, so the corpus is scanned but not shuffled. Items are deduplicated before
matching, and their ids are joined back only after a leak is confirmed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from clickmill.llm.corpus import KEY, KEY_SCHEMA, key_columns, join_document_results
from clickmill.llm.hashing import RangeHashes
from clickmill.llm.templates import LITERAL, Tokens, template_tokens
from clickmill.llm.texts import Columns, to_list_array, take_columns, map_texts
from clickmill.operators.arrays import positions_in_runs
from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import Sized, materialize

_WINDOW_SCHEMA = "template bigint, position int, slots array<bigint>"
_ITEM_SCHEMA = (
    "spelling bigint, tokens int, width int, verbatim boolean, length int, head bigint"
)
_BITS_PER_WINDOW = 1024
_MAX_BITSET_BITS = 1 << 28


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a benchmark item has leaked.

    Windows have ``window`` tokens; a shorter item is a single window. Slot values may differ only
    in windows with at least ``min_literals`` literals, so windows with fewer are widened.
    Consistent and verbatim occurrences must cover ``min_tokens`` item tokens, or the whole item.
    Consistency is 1 when item and document slot values map one to one. The default
    ``min_consistency`` tolerates a value that is repeated in the item by coincidence.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_consistency: float = 0.8


DEFAULT_MATCHING = MatchSettings()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Add contamination columns by matching documents to a benchmark of ``item_id`` and ``text``.

    ``contaminated`` flags whether any item leaked, ``leaked_items`` lists the sorted item ids,
    ``leaked_tokens`` is the maximum number of tokens matched for one item, and ``reparameterised``
    flags whether any slot value differs from the item's.

    Items with too few literals match wherever their exact words and numbers appear in order.
    Null, empty and punctuation-only texts match nothing. Long texts are not truncated. Each row is
    evaluated on its own text, regardless of ``doc_id``. Duplicate items are all listed; an item
    with a null id flags the document but is not listed. With an empty benchmark every document is
    clean, and empty input produces empty output.
    """
    return join_document_results(
        docs,
        _compute_leaks(docs, benchmark, matching).hinted,
        contaminated=lit(False),
        leaked_items=array().cast("array<bigint>"),
        leaked_tokens=lit(0),
        reparameterised=lit(False),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Return the rows that ``find_leaks`` would not flag as contaminated, unchanged."""
    keyed_docs = docs.select(*key_columns(), struct("*").alias("document"))
    leaks = _compute_leaks(docs, benchmark, matching).select(*KEY)
    return keyed_docs.join(leaks.hinted, list(KEY), "left_anti").select("document.*")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings
) -> Sized:
    variants = materialize(_case_variants(benchmark))
    item_windows = materialize(_item_windows(variants.frame, matching))
    lengths = dict(
        item_windows.frame.groupBy("verbatim").agg(collect_set("length")).collect()
    )
    extract_windows = partial(
        _candidate_windows,
        lengths=lengths,
        bits=_broadcast_bitset(item_windows),
        matching=matching,
    )
    doc_windows = map_texts(
        docs.select(*key_columns(), "text"),
        extract_windows,
        f"{KEY_SCHEMA}, {_WINDOW_SCHEMA}",
    )
    item_columns = ("template", "spelling", "tokens", "width", "verbatim")
    window_lookup = item_windows.select(
        *item_columns, item_position="position", item_slots="slots"
    )
    hits = lookup_join(doc_windows, {"template": window_lookup}, costly=True)
    item_ids = variants.select("spelling", "item_id")
    leaks = lookup_join(_judge(hits, matching), {"spelling": item_ids}, costly=True)
    return materialize(
        leaks.groupBy(*KEY).agg(
            lit(True).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("leaked_items"),
            F.max("covered").alias("leaked_tokens"),
            F.max("changed").alias("reparameterised"),
        )
    )


def _case_variants(benchmark: DataFrame) -> DataFrame:
    """Return each item as written and lowercased, to match copies without capitalized names."""
    texts = explode(array("text", lower("text"))).alias("text")
    variants = benchmark.select(col("item_id").cast("bigint"), texts).distinct()
    return variants.withColumn("spelling", xxhash64("text"))


def _item_windows(variants: DataFrame, matching: MatchSettings) -> DataFrame:
    """Extract windows once per distinct text variant, even if several items share it.

    A window covers ``width`` tokens. ``template`` is the hash of ``length`` symbols (or words, if
    ``verbatim``), and ``head`` is the prefix hash of the first ``window`` of them.
    """

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        tokens = template_tokens(batch["text"])
        bounds, verbatim = _item_bounds(tokens, matching)
        range_hashes = RangeHashes(np.append(tokens.symbols, tokens.wording))
        starts, stops = np.where(
            verbatim, len(tokens.kinds) + tokens.word_offsets[bounds], bounds
        )
        window_hashes = range_hashes.at(starts, stops - starts)
        text_indices, columns = _build_window_columns(
            tokens, bounds, verbatim, window_hashes, matching
        )
        return {
            **take_columns(batch, ("spelling",), text_indices),
            **columns,
            "tokens": np.bincount(tokens.owners)[text_indices],
            "verbatim": verbatim,
            "length": stops - starts,
            "head": range_hashes.at(
                starts, np.minimum(stops - starts, matching.window)
            ),
        }

    distinct_variants = variants.select("spelling", "text").distinct()
    return map_texts(
        distinct_variants, extract_windows, f"{_ITEM_SCHEMA}, {_WINDOW_SCHEMA}"
    )


def _item_bounds(
    tokens: Tokens, matching: MatchSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return window bounds covering every token, and a mask of the verbatim windows."""
    token_counts = np.bincount(tokens.owners)
    starts = np.arange(len(tokens.owners))
    stops = starts + np.minimum(token_counts, matching.window)[tokens.owners]
    base_bounds = np.stack([starts, stops])[
        :, stops <= np.cumsum(token_counts)[tokens.owners]
    ]

    literals_before_start, literals_before_stop = np.searchsorted(
        np.flatnonzero(tokens.kinds == LITERAL), base_bounds
    )
    needs_widening = (
        literals_before_stop - literals_before_start < matching.min_literals
    )
    template_bounds = np.hstack(
        [base_bounds[:, ~needs_widening], _widen_windows(tokens, matching)]
    )
    text_indices = tokens.owners[base_bounds[0]]
    return _concat_window_bounds(
        template_bounds,
        base_bounds[:, np.isin(text_indices, text_indices[needs_widening])],
    )


def _widen_windows(tokens: Tokens, matching: MatchSettings) -> np.ndarray:
    """Return bounds of windows with too few literals, widened in each direction that has enough."""
    window = matching.window
    min_literals = matching.min_literals
    is_literal = tokens.kinds == LITERAL
    literal_positions = np.flatnonzero(is_literal)
    literals_before = np.append(0, np.cumsum(is_literal))
    starts = np.flatnonzero(
        literals_before[window:] - literals_before[:-window] < min_literals
    )
    stops = starts + window
    first_literal = literals_before[stops] - min_literals
    last_literal = literals_before[starts] + min_literals - 1
    # Avoid duplicates: a span with a literal at each end would be generated from both directions.
    can_widen_left = (first_literal >= 0) & ~is_literal[stops - 1]
    can_widen_right = last_literal < len(literal_positions)
    widened_left = np.stack(
        [literal_positions[first_literal[can_widen_left]], stops[can_widen_left]]
    )
    widened_right = np.stack(
        [starts[can_widen_right], literal_positions[last_literal[can_widen_right]] + 1]
    )
    bounds = np.hstack([widened_left, widened_right])
    return bounds[:, _in_one_text(tokens, bounds)]


def _broadcast_bitset(item_windows: Sized) -> Broadcast:
    """Broadcast a bitset of at most 32 MiB, indexed by the low bits of each template and head."""
    num_bits = min(
        _MAX_BITSET_BITS,
        1 << (_BITS_PER_WINDOW * max(1, item_windows.rows)).bit_length(),
    )
    nonzero_words = (
        item_windows.frame.select(explode(array("template", "head")).alias("hash"))
        .select(col("hash").bitwiseAND(num_bits - 1).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_windows.frame.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _candidate_windows(
    batch: pa.RecordBatch,
    lengths: dict[bool, list[int]],
    bits: Broadcast,
    matching: MatchSettings,
) -> Columns:
    tokens = template_tokens(batch["text"])
    template_bounds, template_hashes = _candidate_template_windows(
        tokens, lengths.get(False, []), bits.value, matching
    )
    verbatim_bounds, verbatim_hashes = _candidate_verbatim_windows(
        tokens, lengths.get(True, []), bits.value, matching.window
    )
    bounds, verbatim = _concat_window_bounds(template_bounds, verbatim_bounds)
    is_valid = _in_one_text(tokens, bounds)
    hashes = np.append(template_hashes, verbatim_hashes)
    text_indices, columns = _build_window_columns(
        tokens, bounds[:, is_valid], verbatim[is_valid], hashes[is_valid], matching
    )
    return {**take_columns(batch, KEY, text_indices), **columns}


def _candidate_template_windows(
    tokens: Tokens, lengths: list[int], bits: np.ndarray, matching: MatchSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and hashes of template windows that pass the bitset filter."""
    range_hashes = RangeHashes(tokens.symbols)
    all_starts = np.arange(len(tokens.kinds))
    widened = _widen_windows(tokens, matching)
    candidates = [
        widened[
            :, _in_bitset(range_hashes.at(widened[0], widened[1] - widened[0]), bits)
        ]
    ]
    for length in lengths:
        if length <= matching.window:
            candidates.append(_candidate_runs(range_hashes, all_starts, length, bits))
    bounds = np.hstack(candidates)
    return bounds, range_hashes.at(bounds[0], bounds[1] - bounds[0])


def _candidate_verbatim_windows(
    tokens: Tokens, lengths: list[int], bits: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and hashes of verbatim windows that pass the bitset filter.

    Long windows share one scan: they are checked only where a prefix hash passes the filter.
    """
    if not lengths:
        return np.zeros((2, 0), np.int64), np.zeros(0, np.int64)
    range_hashes = RangeHashes(tokens.wording)
    all_starts = np.arange(len(tokens.words))
    prefix_starts = _candidate_runs(range_hashes, all_starts, window, bits)[0]
    starts, stops = np.hstack(
        [
            _candidate_runs(
                range_hashes, all_starts if n < window else prefix_starts, n, bits
            )
            for n in lengths
        ]
    )
    first_token, last_token = (
        np.searchsorted(tokens.word_offsets, [starts, stops - 1], "right") - 1
    )
    return np.stack([first_token, last_token + 1]), range_hashes.at(
        starts, stops - starts
    )


def _candidate_runs(
    range_hashes: RangeHashes, starts: np.ndarray, length: int, bits: np.ndarray
) -> np.ndarray:
    starts = starts[: np.searchsorted(starts, range_hashes.size - length, "right")]
    starts = starts[_in_bitset(range_hashes.at(starts, length), bits)]
    return np.stack([starts, starts + length])


def _in_bitset(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit_indices = hashes & (8 * len(bits) - 1)
    return (bits[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(bool)


def _in_one_text(tokens: Tokens, bounds: np.ndarray) -> np.ndarray:
    return tokens.owners[bounds[0]] == tokens.owners[bounds[1] - 1]


def _concat_window_bounds(
    template_bounds: np.ndarray, verbatim_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated template and verbatim bounds, and a mask of the verbatim ones."""
    return np.hstack([template_bounds, verbatim_bounds]), np.repeat(
        [False, True], [template_bounds.shape[1], verbatim_bounds.shape[1]]
    )


def _build_window_columns(
    tokens: Tokens,
    bounds: np.ndarray,
    verbatim: np.ndarray,
    hashes: np.ndarray,
    matching: MatchSettings,
) -> tuple[np.ndarray, Columns]:
    """Return each window's text index and output columns. Verbatim windows have no slots.

    A widened window with a slot at one end covers only the ``window`` tokens at that end. Narrower
    windows cover the rest, so a long run of slots is not duplicated for every window in it.
    """
    starts, stops = bounds
    is_slot = tokens.kinds != LITERAL
    stops = np.where(
        is_slot[starts], np.minimum(stops, starts + matching.window), stops
    )
    starts = np.where(
        is_slot[stops - 1], np.maximum(starts, stops - matching.window), starts
    )

    token_counts = np.bincount(tokens.owners)
    text_indices = tokens.owners[starts]
    slot_positions = np.flatnonzero(is_slot)
    first_slots = np.searchsorted(slot_positions, starts)
    slot_counts = np.where(
        verbatim, 0, np.searchsorted(slot_positions, stops) - first_slots
    )
    value_indices = slot_positions[
        np.repeat(first_slots, slot_counts) + positions_in_runs(slot_counts)
    ]
    return text_indices, {
        "template": hashes,
        "position": starts - (np.cumsum(token_counts) - token_counts)[text_indices],
        "width": stops - starts,
        "slots": to_list_array(
            tokens.values[value_indices].view(np.int64), slot_counts
        ),
    }


def _judge(hits: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return the item variants in each document that meet the consistency and coverage thresholds.

    Each aggregation group is bounded by the matches between one text and one item.
    """
    item_keys = ("spelling", "tokens")
    item_position = col("item_position")
    occurrences = hits.groupBy(
        *KEY, *item_keys, "verbatim", col("position") - item_position
    ).agg(
        collect_set(sequence(item_position, item_position + col("width") - 1)).alias(
            "covered"
        ),
        collect_set(arrays_zip("item_slots", "slots")).alias("bindings"),
    )
    occurrences = occurrences.withColumns(
        {"covered": array_distinct(flatten("covered")), "bindings": flatten("bindings")}
    )
    distinct_counts = (
        size(array_distinct(f"bindings.{side}")) for side in ("item_slots", "slots")
    )
    # Hash first: Spark deduplicates structs by pairwise comparison, but numbers with a hash set.
    distinct_pairs = array_distinct(
        transform("bindings", lambda binding: xxhash64(binding))
    )
    is_consistent = least(*distinct_counts) >= matching.min_consistency * size(
        distinct_pairs
    )
    has_changed_slot = exists(
        "bindings", lambda binding: binding["item_slots"] != binding["slots"]
    )
    coverage = (
        occurrences.where(is_consistent)
        .groupBy(*KEY, *item_keys)
        .agg(
            size(array_distinct(flatten(collect_set("covered")))).alias("covered"),
            F.max(has_changed_slot).alias("changed"),
        )
    )
    return coverage.where(col("covered") >= least("tokens", lit(matching.min_tokens)))
