"""Ragged arrays in numpy, stored as flat values and the `offsets` that delimit each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the values of each row; an empty row gives 0. Booleans are treated as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    reduced[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=dtype
    )
    return reduced


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; a larger item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_table_keys(cells: np.ndarray) -> np.ndarray:
    """Hash integer cells of shape (rows, tables, width) to one signed key per row and table."""
    _, num_tables, width = cells.shape
    salts, factors = np.split(
        mix64(np.arange(1, num_tables + width + 1, dtype=np.uint64)), [num_tables]
    )
    return mix64(cells.astype(np.uint64) @ (factors | np.uint64(1)) + salts).view(
        np.int64
    )


def share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return the ratio of two counts, treating 0 / 0 as 0."""
    return numerator / np.maximum(denominator, 1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the bytes of each row's values into one Arrow binary value."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
