"""Executor-side helpers for variable-length values stored as a flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert value sizes to start offsets, followed by the end offset of the last value."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_runs_from_boundaries(
    is_boundary: np.ndarray, num_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start and length, given a mask of the items that differ from the next."""
    boundary_mask = np.ones(num_items + 1, bool)
    boundary_mask[1:-1] = is_boundary
    boundaries = boundary_mask.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    return find_runs_from_boundaries(values[1:] != values[:-1], len(values))


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices covering all values, each with a total size up to ``limit`` plus one value."""
    for start, count in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + count))
