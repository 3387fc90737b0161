"""Vectorized word splitting and n-gram hashing, with words stored as UTF-8 byte offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirewood.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    byte_values,
    mix64,
    concat_ranges,
    row_sums,
)

# Masks for the low 0 to 8 bytes of a 64-bit integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Word i is `data[starts[i]:ends[i]]`; `bounds` holds each text's offsets into the words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def joined(self, word_indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return one string per row of word indices, joining the words with single spaces."""
        widths = self.ends[word_indices] - self.starts[word_indices] + 1
        widths[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
        text = self.data[concat_ranges(self.starts[word_indices], widths)]
        text[is_space(text)] = ord(" ")
        return binary_array(text, lengths_to_bounds(widths)[bounds]).view(pa.string())


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    data, byte_bounds = byte_values(texts)
    in_word = ~is_space(data)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[byte_bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, ends, np.searchsorted(starts, byte_bounds), byte_bounds)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each slice, reading 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    slice_idx = np.repeat(long_slices, tail_counts)
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_blocks(
        starts[slice_idx] + tail_offsets, lengths[slice_idx] - tail_offsets
    )
    hashes[long_slices] += row_sums(tail_hashes, lengths_to_bounds(tail_counts))
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes. The result is `length - 1` elements shorter."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width += step
    return mix64(hashes)


def ngram_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every `length`-word n-gram within a text, and per-text offsets."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_bounds(counts)


def hash_sequences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Combine each row of hashes into one order-sensitive hash, or 0 for an empty row."""
    lengths = np.diff(bounds)
    positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    return row_sums(mix64(hashes + positions), bounds)
