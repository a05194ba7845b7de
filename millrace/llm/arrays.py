"""Array helpers for the tasks: hashing, and groups of consecutive elements."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.functions.arrow import ArrowColumn, to_numpy

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the shifts and multipliers of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """For every element, a hash of the ``size`` elements that start there, or of fewer at the end of the array."""
    grams = hashes.copy()
    for shift in range(1, size):
        grams *= GOLDEN_RATIO
        grams[:-shift] += hashes[shift:]
    return mix64(grams)


class HashIndex:
    """A set of hashes, for lookups of which most miss. A table of their low bits turns those away cheaply."""

    def __init__(self, hashes: np.ndarray):
        ordered = np.sort(hashes)
        self.keys = ordered[run_starts(ordered)]
        self._occupied = np.zeros(min(64 << len(self.keys).bit_length(), 1 << 22), bool)
        self._occupied[self._slots(self.keys)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the members among ``hashes``, and their positions in the sorted ``keys``."""
        maybe = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        at = np.searchsorted(self.keys, hashes[maybe])
        found = self.keys.take(at, mode="clip") == hashes[maybe]
        return maybe[found], at[found]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self._occupied) - 1)).astype(np.intp)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of the given sizes, every element's group and its place in that group."""
    bounds = counts_to_offsets(counts)
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(bounds[-1]) - bounds.take(group)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group of consecutive values, which is 0 for an empty group. The groups cover ``values``."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of neighbours that agree in all columns begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(begins)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """:func:`run_starts`, followed by the number of elements."""
    return np.append(run_starts(*columns), len(columns[0]))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Groups of consecutive values as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`to_lists`: all values and the bounds between the rows."""
    return to_numpy(pc.list_flatten(column)), counts_to_offsets(
        to_numpy(pc.list_value_length(column))
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Groups of consecutive bytes as a binary column."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`to_strings`, also for text columns. A null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
