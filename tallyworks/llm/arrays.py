"""NumPy and Arrow helpers for processing text batches on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return offsets.searchsorted(positions, "right") - 1


def runs(first: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which every array is constant."""
    is_boundary = np.empty(len(first) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(first[1:], first[:-1], out=is_boundary[1:-1])
    for other in others:
        is_boundary[1:-1] |= other[1:] != other[:-1]
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices. Each slice's total size, excluding its last item, is below ``limit``."""
    starts, _ = runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def flat_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column. Nulls are treated as empty."""
    column = strings.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_chunks(
    strings: pa.Array, limit: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, bytes, offsets) chunks of about ``limit`` bytes, without splitting any value."""
    data, offsets = flat_bytes(strings)
    for row_slice in iter_chunk_slices(np.diff(offsets), limit):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        yield row_slice, data[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS. Otherwise each allocator retains memory the other can't reuse."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, from which NumPy allocates too.
    pa.system_memory_pool().release_unused()
