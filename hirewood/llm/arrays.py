"""Ragged arrays for executor code: flat values plus `bounds`; row i is bounds[i]:bounds[i+1]."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Text is processed in chunks of about this size to limit a task's working memory.
CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each containing about `chunk_bytes` bytes of `column`."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = byte_values(batch[column])[1][:-1]
            for start, end in pairwise(run_bounds(byte_offsets // chunk_bytes)):
                yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key`, so that no key spans two batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            last_group_start = run_bounds(batch[key].to_numpy())[-2]
            if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
                yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                pending = []
            pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def byte_values(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary array without copying the bytes."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of booleans or integers. An empty row sums to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_rows(
    values: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = bounds[indices]
    lengths = bounds[indices + 1] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, using the constants of the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a length-`size` mask of positions in the half-open intervals, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the row bounds for `lists.flatten()`. A null list is treated as an empty row."""
    return lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy())
