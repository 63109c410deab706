"""Ragged arrays stored in a flat NumPy array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds, the lists' offsets in the flat array."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list along the last axis; empty lists sum to 0."""
    is_nonempty = np.diff(bounds) > 0
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty], axis=-1)
    sums = np.zeros((*values.shape[:-1], len(is_nonempty)), nonempty_sums.dtype)
    sums[..., is_nonempty] = nonempty_sums
    return sums


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``; oversized items get their own."""
    bounds, start = counts_to_bounds(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of an Arrow string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
