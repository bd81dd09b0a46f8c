"""Vectorized 64-bit hashing of short strings, deterministic across machines and runs."""

import numpy as np

from clickmill.operators.arrays import positions_in_runs

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_ODD_MULTIPLIER_INVERSE = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all inputs bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte range. Ranges must be non-empty."""
    sizes = stops - starts
    chunk_counts = (sizes + 7) >> 3
    end_offsets = np.cumsum(chunk_counts)
    chunk_indices = positions_in_runs(chunk_counts)
    values = sliding_uint64(data)[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    values[end_offsets - 1] &= _LOW_BYTE_MASKS[sizes - 8 * (chunk_counts - 1)]
    values = mix64(values + (chunk_indices + 1).view(np.uint64) * ODD_MULTIPLIER)
    sums = np.diff(np.cumsum(values)[end_offsets - 1], prepend=np.uint64(0))
    return sums + sizes.astype(np.uint64)


def hash_fixed_spans(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash ``size`` bytes from each start offset. ``size`` must be at least 8."""
    chunks = sliding_uint64(data)
    hashes = np.full(len(starts), ODD_MULTIPLIER)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = mix64(hashes + chunks[offset:][starts])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(0, len(hashes) - width + 1)
    window_hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        window_hashes *= ODD_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


class RangeHashes:
    """Polynomial prefix hashes for hashing any range of a hash array in constant time."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        powers = np.cumprod(np.full(self.size, ODD_MULTIPLIER))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        self._inverses = np.cumprod(np.full(self.size, _ODD_MULTIPLIER_INVERSE))

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a signed, position-independent hash of each non-empty range."""
        sums = (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[
            starts
        ]
        return mix64(sums + np.asarray(lengths, np.uint64)).view(np.int64)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting (several times faster for hashes)."""
    values = np.sort(values)
    return values[run_starts(values)]
