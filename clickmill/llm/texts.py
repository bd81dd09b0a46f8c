"""Represent texts as flat NumPy arrays for vectorised processing across documents.

Tasks process their Arrow batches in slices of about ``SLICE_BYTES``. A text is never split, so a
task's memory usage scales with the larger of that size and its longest text.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.llm.hashing import hash_spans, run_starts

SLICE_BYTES = 1 << 19

SYMBOL, SPACE, LOWER, UPPER, DIGIT, PUNCTUATION = range(6)

# Punctuation used in ordinary prose; all other punctuation is classified as SYMBOL.
_PROSE_MARKS = ".,;:?'\"()-‘’“”«»–—¿、。，"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if category == "Nd":
        return DIGIT
    if character.isspace():
        return SPACE
    return PUNCTUATION if character in _PROSE_MARKS else SYMBOL


# Lookup tables for the character class and lowercase form of each UTF-16 code unit.
CHAR_CLASSES = np.array(
    [_classify_character(chr(code_unit)) for code_unit in range(1 << 16)], np.uint8
)
LOWERCASE_TABLE = np.array(
    [ord(chr(code_unit).lower()[0]) for code_unit in range(1 << 16)], np.uint16
)

Columns = dict[str, np.ndarray | pa.Array]


class Spans(NamedTuple):
    """Sorted ranges of a flat array, with the index of each range's text in ``owners``."""

    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices holding about ``slice_bytes`` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // slice_bytes))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], sql_type: str, text: Column
) -> Column:
    """Apply ``kernel`` to slices of texts to get one value per text. Nulls are treated as empty."""

    @arrow_udf(sql_type)
    def kernel_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return kernel_udf(sanitise_utf8(text))


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to any number of output rows. A null ``text`` is treated as empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(kernel(batch[row_slice])).select(
                    arrow_schema.names
                ).cast(arrow_schema)

    return df.withColumn("text", sanitise_utf8(col("text"))).mapInArrow(
        map_batches, schema
    )


def sanitise_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def take_columns(
    batch: pa.RecordBatch, names: tuple[str, ...], row_indices: np.ndarray
) -> Columns:
    """Return the named columns at the given row indices."""
    return {name: batch[name].take(row_indices) for name in names}


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf16_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-16 code units and offsets of all texts, with a newline appended to each."""
    encoded = [f"{text}\n".encode("utf-16-le") for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, encoded)]) // 2
    return np.frombuffer(b"".join(encoded), "<u2"), offsets


def find_runs(
    classes: np.ndarray, offsets: np.ndarray, alone: int | None = None
) -> Spans:
    """Find maximal runs of one non-zero class in each text; ``alone`` runs always have length 1."""
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    if alone is not None:
        is_boundary[:-1] |= classes == alone
    in_run = classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_run)
    run_counts = np.diff(np.searchsorted(starts, offsets))
    text_indices = np.repeat(np.arange(len(run_counts)), run_counts)
    return Spans(starts, np.flatnonzero(is_boundary[1:] & in_run) + 1, text_indices)


def hash_units(code_units: np.ndarray, spans: Spans) -> np.ndarray:
    """Hash each span of UTF-16 code units."""
    return hash_spans(code_units.view(np.uint8), 2 * spans.starts, 2 * spans.stops)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
