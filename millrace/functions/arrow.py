"""Conversions between Arrow list columns and NumPy arrays inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat column to a NumPy array. Numeric nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_numpy(pc.list_flatten(column)).reshape(len(column), -1)


def to_arrays(column: ArrowColumn) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row."""
    ends = np.cumsum(to_numpy(pc.list_value_length(column)))
    return np.split(to_numpy(pc.list_flatten(column)), ends)[:-1]


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row as float32 bytes, which Spark transfers much faster than lists."""
    rows = np.ascontiguousarray(matrix, np.float32)
    fixed_size_binary = pa.Array.from_buffers(
        pa.binary(4 * rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return fixed_size_binary.cast(pa.binary())


def from_bytes(column: ArrowColumn, width: int) -> np.ndarray:
    """Deserialize the output of :func:`to_bytes` into a matrix, skipping nulls."""
    rows = (
        pa.chunked_array(column).drop_null().cast(pa.binary(4 * width)).combine_chunks()
    )
    values = np.frombuffer(
        rows.buffers()[1] or b"", np.float32, len(rows) * width, 4 * width * rows.offset
    )
    return values.reshape(-1, width)


def compress(values: np.ndarray) -> bytes:
    """Compress an array losslessly with byte shuffling and zstd. Bytes are grouped by their position within each
    value, because signs and exponents repeat even when the full values do not.
    """
    byte_planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    codec = pa.Codec("zstd")
    return b"".join(
        codec.compress(plane.tobytes(), asbytes=True) for plane in byte_planes
    )


def decompress(
    data: bytes | pa.Buffer, shape: Sequence[int], dtype: type
) -> np.ndarray:
    """Restore an array from the output of :func:`compress`."""
    itemsize = np.dtype(dtype).itemsize
    count = math.prod(shape)
    byte_planes = np.frombuffer(
        pa.Codec("zstd").decompress(data, itemsize * count), np.uint8
    ).reshape(itemsize, count)
    return np.stack(byte_planes, axis=1).view(dtype).reshape(shape)


def release_unused_memory() -> None:
    """Release unused memory from Arrow's default and system pools. Each would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``batch_size`` rows, regardless of Spark's batch size. The last may be smaller."""
    pending, n_pending_rows = [], 0
    for batch in batches:
        while len(batch):
            pending.append(batch.slice(0, batch_size - n_pending_rows))
            batch = batch.slice(len(pending[-1]))
            n_pending_rows = n_pending_rows + len(pending[-1])
            if n_pending_rows == batch_size:
                yield pa.concat_batches(pending)
                pending, n_pending_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Yield the key values and batch slice for each run of consecutive rows with equal keys. Keys must be non-null."""
    ends = np.unique(
        np.concatenate(
            [to_numpy(pc.run_end_encode(batch[key]).run_ends) for key in keys]
        )
    )
    starts = np.concatenate([[0], ends])[:-1]
    for key_values, start, end in zip(
        batch.select(keys).take(starts).to_pylist(), starts, ends
    ):
        yield key_values, batch[start:end]
