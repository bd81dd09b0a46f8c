"""Find and remove every passage that occurs more than once in a corpus.

A *window* is a substring of ``min_bytes`` bytes within one text, and it is repeated if it also
occurs at any other position. The sparse suffix array finds most repeats: each prefix that is still
tied past the threshold. However, it locates their boundaries only to the nearest sample, so the
remaining windows around tied seeds are compared directly to make the result byte-exact. A window
with a unique seed cannot repeat and is skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from clickmill.llm.corpus import KEY, KEY_SCHEMA, key_columns, join_document_results
from clickmill.llm.hashing import hash_fixed_spans, run_starts
from clickmill.llm.suffix_array import (
    SamplingSettings,
    TiedSuffixes,
    find_samples,
    tied_suffixes,
)
from clickmill.llm.texts import (
    Columns,
    Spans,
    take_columns,
    map_texts,
    sanitise_utf8,
    utf8_bytes,
)
from clickmill.operators.arrays import lengths, positions_in_runs
from clickmill.operators.sizing import materialize
from clickmill.session import get_max_task_rows
from clickmill.storage.scratch import ScratchTables

MIN_BYTES = 200

# The windows of one suffix take about as much memory as this many small rows.
_ROWS_PER_SUFFIX = 1000


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``repeats``: the maximal UTF-8 byte spans covered by repeated windows.

    Spans are sorted, and each has a ``start`` and an exclusive ``stop``. All occurrences count,
    including overlapping ones in the same text, and windows never cross document boundaries. Null,
    empty and short texts have no spans; long texts are not truncated. Each row is a separate
    document even if its ``doc_id`` is null or duplicated, so identical rows count as repeats of
    each other. Empty input produces empty output.
    """
    sampling = SamplingSettings(min_bytes)
    texts = docs.select(*key_columns(), "text")
    with ScratchTables(docs.sparkSession) as scratch:
        tied = tied_suffixes(texts, sampling, scratch)
        candidates = scratch.write(_join_ties_to_texts(texts, tied, sampling))
        known_spans = candidates.where(col("rank").isNull()).select(
            *KEY, "start", "stop"
        )
        window_spans = _find_duplicate_windows(
            candidates.where(col("rank").isNotNull()), sampling, scratch
        )
        repeats = materialize(_merge(known_spans.union(window_spans)))
    empty_repeats = array().cast(repeats.frame.schema["repeats"].dataType)
    return join_document_results(docs, repeats.hinted, repeats=empty_repeats)


def bytes_outside(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, optionally dropping partial characters."""

    def remove_spans(data: bytes, text_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["stop"] for span in text_spans)]
        stops = [*(span["start"] for span in text_spans), len(data)]
        parts = (data[start:stop] for start, stop in zip(starts, stops))
        if whole_characters and text_spans:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (remove_spans(a.as_py(), b.as_py()) for a, b in zip(texts, span_lists)),
            pa.binary(),
        )

    return remove_spans_udf(sanitise_utf8(text).cast("binary"), spans)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated passages from ``text`` and update ``n_chars`` if present.

    A character is removed if any of its bytes is part of a repeat. Fully repeated documents are
    dropped. Documents without repeats are unchanged, including those with null or empty text.
    """
    packed_docs = docs.select(
        "doc_id", "text", struct(*(f"`{name}`" for name in _non_text_columns(docs)))
    )
    with_repeats = find_repeats(packed_docs.toDF("doc_id", "text", "others"), min_bytes)
    text = col("text")
    first_repeat = get("repeats", 0)
    is_fully_repeated = (
        first_repeat["stop"] - first_repeat["start"] == octet_length(text)
    ).eqNullSafe(True)
    remaining_text = bytes_outside(text, col("repeats"), whole_characters=True).cast(
        "string"
    )
    deduplicated = with_repeats.where(~is_fully_repeated).select(
        "others", when(text.isNotNull(), remaining_text).alias("text")
    )
    result = deduplicated.select("others.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def _non_text_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name != "text"]


def _join_ties_to_texts(
    texts: DataFrame, tied: TiedSuffixes, sampling: SamplingSettings
) -> DataFrame:
    """Join tied suffixes to their source texts and extract the context around each seed.

    Rows with a null ``rank`` are spans known to repeat. Every other row describes a tied seed: the
    ``start`` of its first window, the byte distance from there to the seed (``lead``), the bytes
    of its windows on either side of the seed (``flanks``), and whether the known spans already
    contain all of those windows (``covered``).
    """
    ties = tied.seeds.unionByName(tied.settled, allowMissingColumns=True).repartition(
        *KEY
    )
    ties_by_doc = ties.groupBy(*KEY).agg(
        collect_set(struct("start", "rank", "length")).alias("ties")
    )
    schema = (
        f"{KEY_SCHEMA}, start int, stop int, rank bigint, lead int, covered boolean"
    )
    joined = texts.join(ties_by_doc, list(KEY))
    return map_texts(
        joined,
        partial(_extract_seed_contexts, sampling=sampling),
        f"{schema}, flanks binary",
    )


def _extract_seed_contexts(
    batch: pa.RecordBatch, sampling: SamplingSettings
) -> Columns:
    data, offsets = utf8_bytes(batch["text"])
    samples = find_samples(data, offsets, sampling)
    first_window_starts = samples.positions - samples.gaps + 1
    tie_starts, ranks, match_lengths = pc.list_flatten(batch["ties"]).flatten()
    text_indices = np.repeat(np.arange(len(batch)), lengths(batch["ties"]))
    positions, match_lengths = (
        offsets[text_indices] + tie_starts.to_numpy(),
        match_lengths.fill_null(0).to_numpy(),
    )
    is_seed = match_lengths == 0
    known_spans = _merge_overlapping_spans(
        np.append(positions[~is_seed], first_window_starts[samples.echoes]),
        np.append(
            (positions + match_lengths)[~is_seed],
            samples.positions[samples.echoes] + sampling.threshold,
        ),
        offsets,
    )

    starts = first_window_starts[np.searchsorted(samples.positions, positions)]
    stops = np.minimum(positions + sampling.threshold, offsets[text_indices + 1])
    has_windows = is_seed & (stops - starts >= sampling.threshold)
    text_indices, positions, starts, stops = (
        values[has_windows] for values in (text_indices, positions, starts, stops)
    )
    covered_until = np.append(0, known_spans.stops)[
        np.searchsorted(known_spans.starts, starts, "right")
    ]

    flank_sizes = stops - starts - sampling.seed_bytes
    byte_indices = positions_in_runs(flank_sizes) + np.repeat(starts, flank_sizes)
    flanks = data[
        byte_indices
        + sampling.seed_bytes * (byte_indices >= np.repeat(positions, flank_sizes))
    ]
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(flank_sizes))),
        pa.py_buffer(flanks),
    ]
    seed_columns = {
        "rank": ranks.filter(has_windows),
        "lead": pa.array(positions - starts),
        "covered": pa.array(covered_until >= stops),
        "flanks": pa.Array.from_buffers(pa.large_binary(), len(flank_sizes), buffers),
    }
    text_indices = np.append(text_indices, known_spans.owners)
    return {
        **take_columns(batch, KEY, text_indices),
        "start": np.append(starts, known_spans.starts) - offsets[text_indices],
        "stop": np.append(stops, known_spans.stops) - offsets[text_indices],
        **{
            name: pa.concat_arrays(
                [values, pa.nulls(len(known_spans.owners), values.type)]
            )
            for name, values in seed_columns.items()
        },
    }


def _merge_overlapping_spans(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> Spans:
    """Merge overlapping spans, but not adjacent ones, which may belong to different texts."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = starts >= np.append(0, max_stops)[:-1]
    text_indices = np.searchsorted(offsets, starts[is_new_span], "right") - 1
    return Spans(starts[is_new_span], max_stops[np.roll(is_new_span, -1)], text_indices)


def _find_duplicate_windows(
    seeds: DataFrame, sampling: SamplingSettings, scratch: ScratchTables
) -> DataFrame:
    """Return the spans of duplicate windows that are not yet covered.

    Seeds are sorted by rank and compared in blocks, so a frequent seed is spread over many tasks.
    Ranks at a block boundary emit one fingerprint per distinct window for matching across blocks.
    """
    block_rows = max(1, get_max_task_rows(seeds.sparkSession) // _ROWS_PER_SUFFIX)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), block_rows):
                yield _compare_block(
                    _deduplicate_covered_seeds(batch.slice(offset, block_rows)),
                    sampling,
                )

    sorted_seeds = (
        seeds.drop("stop").repartitionByRange("rank", *KEY).sortWithinPartitions("rank")
    )
    schema = f"{KEY_SCHEMA}, rank bigint, start int, stop int, fingerprint bigint"
    spans = scratch.write(sorted_seeds.mapInArrow(compare_batches, schema))
    is_boundary = col("fingerprint").isNotNull()
    block_count = count("*").over(Window.partitionBy("fingerprint", "rank"))
    cross_block_matches = (
        spans.where(is_boundary)
        .withColumn("blocks", block_count)
        .where(col("blocks") > 1)
    )
    return (
        spans.where(~is_boundary)
        .union(cross_block_matches.drop("blocks"))
        .select(*KEY, "start", "stop")
    )


def _deduplicate_covered_seeds(block: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate covered seeds, which are only needed as matches for uncovered seeds."""
    dedup_columns = {name: block[name] for name in ("rank", "lead", "covered")}
    seeds = pd.DataFrame(
        {**dedup_columns, "flanks": block["flanks"].dictionary_encode().indices}
    )
    return block.filter(~(seeds.duplicated() & seeds["covered"]).to_numpy())


def _compare_block(block: pa.RecordBatch, sampling: SamplingSettings) -> pa.RecordBatch:
    data, offsets = utf8_bytes(block["flanks"])
    flank_bytes = sampling.threshold - sampling.seed_bytes
    window_counts = np.diff(offsets) - flank_bytes + 1
    row_indices = np.repeat(np.arange(len(block)), window_counts)
    shifts = positions_in_runs(window_counts)
    ranks = block["rank"].to_numpy()[row_indices]

    windows = np.empty(
        len(row_indices),
        [("rank", "i8"), ("lead", "i4"), ("flanks", "u1", (flank_bytes,))],
    )
    windows["rank"], windows["lead"] = (
        ranks,
        block["lead"].to_numpy()[row_indices] - shifts,
    )
    windows["flanks"] = sliding_window_view(data, flank_bytes)[
        offsets[row_indices] + shifts
    ]
    key_buffer = windows.view(np.uint8)
    key_size = windows.itemsize
    window_keys = pa.Array.from_buffers(
        pa.binary(key_size), len(row_indices), [None, pa.py_buffer(key_buffer)]
    )
    codes = window_keys.dictionary_encode().indices.to_numpy()

    is_uncovered = ~block["covered"].to_numpy(zero_copy_only=False)[row_indices]
    is_repeated = (np.bincount(codes)[codes] > 1) & is_uncovered
    run_offsets = np.flatnonzero(run_starts(row_indices, is_repeated))
    run_lengths = np.diff(run_offsets, append=len(row_indices))[
        is_repeated[run_offsets]
    ]
    is_first_occurrence = run_starts(np.maximum.accumulate(codes))
    boundary_indices = np.flatnonzero(
        is_first_occurrence & ((ranks == ranks[0]) | (ranks == ranks[-1]))
    )
    fingerprints = hash_fixed_spans(
        key_buffer, boundary_indices * key_size, key_size
    ).view(np.int64)

    output_indices = np.append(run_offsets[is_repeated[run_offsets]], boundary_indices)
    starts = (
        block["start"].to_numpy()[row_indices[output_indices]] + shifts[output_indices]
    )
    stops = starts + sampling.threshold
    stops[: len(run_lengths)] += run_lengths - 1
    return pa.record_batch(
        {
            **take_columns(block, (*KEY, "rank"), row_indices[output_indices]),
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "fingerprint": pa.concat_arrays(
                [pa.nulls(len(run_lengths), pa.int64()), pa.array(fingerprints)]
            ),
        }
    )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one ``repeats`` array per document."""
    doc_window = Window.partitionBy(*KEY).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", col("start") > coalesce(previous_max_stop, lit(-1))
    )
    merged_spans = (
        flagged_spans.withColumn(
            "run", F.max(when(col("opens"), col("start"))).over(doc_window)
        )
        .groupBy(*KEY, col("run").alias("start"))
        .agg(F.max("stop").alias("stop"))
    )
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return merged_spans.groupBy(*KEY).agg(sorted_spans.alias("repeats"))
