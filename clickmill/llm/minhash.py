"""Word shingling and MinHash signatures using one-permutation hashing.

Each shingle is hashed once. The hash space is split into bins, and the minimum hash in each bin
becomes one signature value (Li, Owen and Zhang, NIPS 2012). An empty bin copies the value of the
first non-empty bin in its own random probe sequence, following the optimal densification of
Shrivastava (ICML 2017). Two signatures then match in a bin with probability equal to the Jaccard
similarity of their sets.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.hashing import (
    ODD_MULTIPLIER,
    hash_spans,
    hash_windows,
    run_starts,
    mix64,
)
from clickmill.llm.texts import find_runs, utf8_bytes
from clickmill.operators.arrays import positions_in_runs


class ShingleSets(NamedTuple):
    """Concatenated shingle hashes, sorted and deduplicated per text, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Split the hashes into one array view per text."""
        return np.split(self.hashes, np.cumsum(self.sizes)[:-1])


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. Fewer words form a single shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    words = find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    word_counts = np.bincount(words.owners, minlength=len(texts))

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded[np.arange(len(words.starts)) + width * words.owners] = hash_spans(
        data, words.starts, words.stops
    )
    text_starts = np.cumsum(word_counts + width) - word_counts - width
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = hash_windows(padded, width)[
        np.repeat(text_starts, shingle_counts) + positions_in_runs(shingle_counts)
    ]

    for text_hashes in ShingleSets(hashes, shingle_counts).each():
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    is_distinct = run_starts(text_indices, hashes)
    return ShingleSets(
        hashes[is_distinct],
        np.bincount(text_indices[is_distinct], minlength=len(texts)),
    )


def probe_order(num_bins: int) -> np.ndarray:
    """Return a matrix whose entry (i, j) is the rank of bin j in bin i's probe sequence."""
    sort_keys = mix64(
        np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * ODD_MULTIPLIER
    ).reshape(num_bins, num_bins)
    np.fill_diagonal(sort_keys, 0)
    return (
        sort_keys.argsort(axis=1).argsort(axis=1).astype(np.min_scalar_type(num_bins))
    )


def signatures(shingles: ShingleSets, probe_ranks: np.ndarray) -> np.ndarray:
    """Compute one MinHash signature per set, densified using the given ``probe_order`` matrix.

    Empty sets get an all-zero signature.
    """
    num_bins = len(probe_ranks)
    set_indices = np.repeat(np.arange(len(shingles.sizes)), shingles.sizes)
    bin_indices = (
        (shingles.hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
    ).view(np.int64)
    min_positions = np.flatnonzero(run_starts(set_indices, bin_indices))
    offsets = np.searchsorted(
        set_indices[min_positions], np.arange(len(shingles.sizes) + 1)
    )

    signature_matrix = np.zeros((len(shingles.sizes), num_bins), np.uint64)
    for set_index in np.flatnonzero(shingles.sizes):
        positions = min_positions[offsets[set_index] : offsets[set_index + 1]]
        signature_matrix[set_index] = shingles.hashes[
            positions[probe_ranks.take(bin_indices[positions], axis=1).argmin(axis=1)]
        ]
    return signature_matrix


def band_buckets(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute an LSH bucket key per signature and band by hashing the band's index and values."""
    banded = signature_matrix.reshape(len(signature_matrix), num_bands, -1)
    buckets = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signature_matrix), 1))
    for position in range(banded.shape[2]):
        buckets = mix64(buckets * ODD_MULTIPLIER + banded[:, :, position])
    return buckets.view(np.int64)
