"""Hashed word shingles, MinHash signatures and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa

from hirewood.llm.arrays import (
    lengths_to_bounds,
    list_array,
    list_bounds,
    mix64,
    row_indices,
    take_rows,
)
from hirewood.llm.words import hash_ngrams, ngram_starts, hash_sequences, split_words

SIGNATURE_LENGTH = 128

_EMPTY_BIN = np.iinfo(np.uint64).max
_MATRIX_CELLS = 1 << 22


def compute_shingles(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered shingle hashes and per-text bounds. Short or empty texts yield one shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    starts, bounds = ngram_starts(words.bounds, words_per_shingle)
    short_rows = np.flatnonzero(np.diff(bounds) == 0)
    text_hashes = hash_sequences(*take_rows(hashes, words.bounds, short_rows))
    shingles = np.insert(
        hash_ngrams(hashes, words_per_shingle)[starts], bounds[short_rows], text_hashes
    )
    return shingles, lengths_to_bounds(np.maximum(np.diff(bounds), 1))


def build_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    sets = [np.unique(row) for row in np.split(shingles.view(np.int64), bounds[1:-1])]
    return list_array(
        np.concatenate(sets), lengths_to_bounds(np.array([len(row) for row in sets]))
    )


def compute_minhash_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of 16-bit values for each set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    One-permutation hashing assigns shingles to bins and keeps each bin's minimum. An empty bin
    copies the first non-empty bin in its own random probe order (Shrivastava, "Optimal
    densification", 2017).
    """
    min_hashes = np.full((len(bounds) - 1, SIGNATURE_LENGTH), _EMPTY_BIN)
    flat_indices = row_indices(bounds) * SIGNATURE_LENGTH + (
        shingles % SIGNATURE_LENGTH
    ).view(np.int64)
    np.minimum.at(min_hashes.reshape(-1), flat_indices, shingles >> np.uint64(1))
    densified = min_hashes.copy()
    rows, bins = np.nonzero(min_hashes == _EMPTY_BIN)
    probe_orders = np.argsort(
        mix64(np.arange(SIGNATURE_LENGTH * SIGNATURE_LENGTH)).reshape(
            SIGNATURE_LENGTH, SIGNATURE_LENGTH
        ),
        axis=0,
    )
    for source_bins in probe_orders:
        densified[rows, bins] = fill_values = min_hashes[rows, source_bins[bins]]
        rows = rows[fill_values == _EMPTY_BIN]
        bins = bins[fill_values == _EMPTY_BIN]
    return mix64(densified + np.arange(SIGNATURE_LENGTH, dtype=np.uint64)).astype(
        np.uint16
    )


def consensus(sets: pa.Array) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(sets.flatten().to_numpy(), return_counts=True)
    return shingles[2 * counts > len(sets)]


def jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities using incidence matrix products.

    If `left` and `right` are the same object, the diagonal's intersection counts exclude shingles
    unique to that set.
    """
    sets = left if right is left else pa.concat_arrays([left, right])
    shingles = sets.flatten().to_numpy()
    bounds = list_bounds(sets)
    order = np.argsort(shingles)
    is_repeat = np.pad(np.diff(shingles[order]) == 0, 1)
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = row_indices(bounds)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    block_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, columns.max(initial=-1) + 1, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    sizes = np.diff(bounds)
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )
