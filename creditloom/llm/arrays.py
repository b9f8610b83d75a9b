"""Flat-array helpers for code that runs inside Arrow tasks.

A ragged array is stored as one flat array plus its offsets, ``bounds``: item ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to their bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent item index for each position in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_bounded_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield item slices spanning at most ``limit`` positions; an oversized item gets its own."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the lowest id in its connected component, given 2 x N ``edges``."""
    roots = np.arange(num_nodes)
    while (edges := roots[edges[:, edges[0] != edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain_hash(so_far: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each running hash with the next element's hash. The result is order-sensitive."""
    return so_far * np.uint64(0x9E3779B97F4A7C15) + following


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the bounds of a string array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array by splitting the bytes of ``data`` at ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the bounds of a list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]
