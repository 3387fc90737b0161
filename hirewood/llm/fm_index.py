"""An FM-index over passages of integer symbols, with matching statistics via backward search.

The Burrows-Wheeler transform is stored level by level in a Huffman-shaped wavelet tree, whose
bits per symbol are within one of the entropy (Claude, Navarro and Ordóñez, "The wavelet matrix").

Neither the text nor the suffix array is stored. A match that cannot be extended falls back to its
parent interval in the longest common prefix (LCP) array (Ohlebusch, Gog and Kügel, "Computing
matching statistics and maximal exact matches on compressed full-text indexes", 2010).
"""

import numpy as np

from hirewood.llm.arrays import lengths_to_bounds

_ONE = np.uint64(1)


class WaveletTree:
    """Stores one bit vector with rank samples per Huffman code bit, least significant first.

    Each level stably partitions zeros before ones. Codes that end at a level sort last and are
    omitted from later levels.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols, minlength=2)
        self._lengths = _huffman_code_lengths(counts)
        self._codes = _assign_prefix_codes(self._lengths)
        self._levels = []
        codes = self._codes[symbols]
        for level in range(self._lengths.max()):
            codes = codes[: counts[self._lengths > level].sum()]
            bits = (codes >> level & 1).astype(bool)
            packed = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            )
            blocks = packed.view("<u8")
            rank_samples = lengths_to_bounds(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((blocks, rank_samples, len(bits) - rank_samples[-1]))
            codes = np.concatenate([codes[~bits], codes[bits]])
        self._shifts = lengths_to_bounds(counts)[:-1] - self._descend(
            np.arange(len(counts)), 0 * counts
        )

    def stored_bits(self) -> int:
        """Return the size of the bit vectors, excluding rank samples and per-symbol tables."""
        return sum(64 * len(blocks) for blocks, _, _ in self._levels)

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus equal ones before a position."""
        in_alphabet = symbols < len(self._codes)
        symbols = np.where(in_alphabet, symbols, 0)
        return np.where(
            in_alphabet, self._descend(symbols, positions) + self._shifts[symbols], 0
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf. The last axis of `positions` is per symbol."""
        lengths = self._lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        codes = self._codes[symbols[order]]
        current = positions.take(order, axis=-1)
        for level, num_finished in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
            blocks, rank_samples, zeros = self._levels[level]
            active = current[..., num_finished:]
            block = active >> 6
            low_mask = (_ONE << (active & 63).view(np.uint64)) - _ONE
            ones = rank_samples[block] + np.bitwise_count(blocks[block] & low_mask)
            active[...] = np.where(
                codes[num_finished:] >> level & 1, zeros + ones, active - ones
            )
        leaf_positions = np.empty_like(current)
        leaf_positions[..., order] = current
        return leaf_positions


class RangeMinTree:
    """Stores the minima of aligned blocks of 1, 2, 4, ... values for next-smaller-value queries."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            values = np.pad(values, (0, len(values) % 2))
            values = np.minimum(values[::2], values[1::2])
            self.levels.append(values)

    def next_below(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position whose value is below its limit.

        Such an index must exist.
        """
        height = 0
        while height < len(self.levels) and np.any(
            positions & ((1 << height) - 1) == 0
        ):
            is_right_child = positions & ((2 << height) - 1) == 1 << height
            positions = positions + (
                is_right_child & (self.levels[height][positions >> height] >= limits)
            ) * (1 << height)
            height += 1
        for level in reversed(range(height)):
            is_aligned = positions & ((1 << level) - 1) == 0
            can_skip = is_aligned & (self.levels[level][positions >> level] >= limits)
            positions = positions + can_skip * (1 << level)
        return positions


class FMIndex:
    """Indexes passages given as zero-based symbols and bounds. Matches never span passages."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        # Append a reversed copy so that leftward searches can run as rightward searches.
        self._common = RangeMinTree(np.concatenate([lcp, lcp[::-1]]))

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        A match must occur in the index at least `min_occurrences` times, given per query. All
        queries advance in lockstep, from their last symbol to their first.
        """
        lengths = np.zeros(len(symbols), np.int64)
        query_idx = np.flatnonzero(np.diff(bounds))
        pos = bounds[query_idx + 1] - 1
        match_len = np.zeros(len(query_idx), np.int64)
        interval = np.repeat([[0], [self._size]], len(query_idx), axis=1)
        while len(query_idx):
            extended = self._preceding.sorted_place(symbols[pos] + 1, interval)
            found = extended[1] - extended[0] >= min_occurrences[query_idx]
            needs_fallback = ~found & (match_len > 0)
            interval = np.where(found, extended, interval)
            match_len = match_len + found
            interval[:, needs_fallback], match_len[needs_fallback] = self._parents(
                interval[:, needs_fallback]
            )
            lengths[pos] = match_len
            pos = pos - ~needs_fallback
            active = pos >= bounds[query_idx]
            query_idx = query_idx[active]
            pos = pos[active]
            match_len = match_len[active]
            interval = interval[:, active]
        return lengths

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        depth = self._common.levels[0][intervals].max(axis=0, initial=0)
        parents = np.repeat([[0], [self._size]], len(depth), axis=1)
        non_root, last_idx = depth > 0, 2 * self._size + 1
        search_starts = np.stack(
            [last_idx - intervals[0, non_root], intervals[1, non_root]]
        )
        left, right = self._common.next_below(search_starts, depth[non_root])
        parents[:, non_root] = last_idx - left, right
        return parents, depth


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return optimal code lengths. Each pass pairs all trees no heavier than the lightest pair."""
    weights = counts
    tree_ids = np.arange(len(counts))
    lengths = np.zeros(len(counts), np.uint8)
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        ranks = np.argsort(order)[tree_ids]
        num_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        is_paired = ranks < 2 * num_pairs
        lengths += is_paired
        tree_ids = np.where(is_paired, ranks // 2, ranks - num_pairs)
        weights = np.append(
            weights[: 2 * num_pairs].reshape(-1, 2).sum(axis=1),
            weights[2 * num_pairs :],
        )
    return lengths


def _assign_prefix_codes(lengths: np.ndarray) -> np.ndarray:
    """Build a prefix code with the given lengths, placing leaves last within each level."""
    codes = np.zeros(len(lengths), np.int64)
    nodes = np.zeros(1, np.int64)
    for level in range(lengths.max()):
        is_leaf = lengths == level + 1
        children = np.concatenate([nodes, nodes | 1 << level])
        nodes, codes[is_leaf] = np.split(
            children, [len(children) - np.count_nonzero(is_leaf)]
        )
    return codes.astype(np.min_scalar_type(codes.max()))


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP of each suffix with its predecessor.

    Each 0 separator is treated as a distinct symbol, so the number of passes grows only with the
    longest passage. The LCP array has one extra entry, a trailing 0 after the last suffix.
    """
    size = len(text)
    separator_counts = np.cumsum(text == 0)
    keys = np.where(text == 0, separator_counts, separator_counts[-1] + text)
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = lengths_to_bounds(np.diff(keys[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == size - 1:
            break
        keys = ranks.astype(np.int64) * size + np.roll(
            ranks, -(1 << len(ranks_by_level))
        )
        ranks_by_level.append(ranks)
    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
