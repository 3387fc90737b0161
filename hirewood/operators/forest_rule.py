"""Per-batch random forest training logic shared by the single-task and distributed trainers.

Results do not depend on partitioning or row order. Bootstrap counts are derived from the seed,
the tree and the row's content, and a node's feature subset from the seed, the tree and the node.
Splits are chosen from integer histograms, so aggregation order does not affect them.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from hirewood.functions.features import class_weight
from hirewood.schemas import FeatureLayout

_MIN_GAIN = 1e-12
_MAX_SUPPORTED_DEPTH = 30
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(18)])

# A (tree, path) pair. The path is a heap index: the root is 1, and p has children 2p and 2p + 1.
Node = tuple[int, int]


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bootstrapped Gini trees that sample sqrt(n) features per node."""

    trees: int = 10
    max_depth: int = 5
    max_bins: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or not 0 <= self.max_depth <= _MAX_SUPPORTED_DEPTH
            or self.max_bins < 2
        ):
            raise ValueError(
                f"A forest needs a tree, a depth of 0 to {_MAX_SUPPORTED_DEPTH} and two bins."
            )


class Bins(NamedTuple):
    """The minimum and maximum value in each bin of a feature.

    Given d distinct values, rank r maps to bin `r * max_bins // d`. Empty bins are dropped.
    """

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray, max_bins: int) -> "Bins":
        values = np.unique(column)
        _, starts = np.unique(
            np.arange(len(values)) * max_bins // len(values), return_index=True
        )
        return cls(values[starts], values[np.append(starts[1:], len(values)) - 1])


class Split(NamedTuple):
    """A node's split feature, left bins, and per-class sample counts for it and its left child.

    A leaf has slot -1. For a continuous feature, `left_bins` holds only the last left bin.
    """

    slot: int
    left_bins: Sequence[int]
    draws: Sequence[int]
    left_draws: Sequence[int]

    def child_draws(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self.left_draws), np.subtract(self.draws, self.left_draws)


@dataclass(frozen=True)
class Learner:
    layout: FeatureLayout
    settings: ForestSettings

    def grow(self, features: np.ndarray, labels: np.ndarray) -> list[dict]:
        """Train a forest on in-memory data and return its `nodes`."""
        hashes = _hash_rows(features, labels)
        _, unique_idx, row_counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        bins = [Bins.of(column, self.settings.max_bins) for column in features.T]
        class_counts = np.bincount(labels, minlength=2)
        splits = {}
        for node, histograms in self.histograms(
            features[unique_idx], labels[unique_idx], row_counts, bins, splits
        ):
            splits[node] = self.best_split(histograms, class_counts)
        return self.nodes(splits, bins, class_counts)

    def histograms(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        row_counts: np.ndarray,
        bins: Sequence[Bins],
        splits: Mapping[Node, Split],
    ) -> Iterator[tuple[Node, dict[int, np.ndarray]]]:
        """Yield each unsplit node with a bin-by-class histogram for each candidate feature.

        Rows must be distinct, with their frequencies in `row_counts`. If the caller adds a node's
        split to `splits` before resuming the generator, traversal continues into its children.
        """
        bin_ids = [
            np.searchsorted(bounds.highs, features[:, slot])
            for slot, bounds in enumerate(bins)
        ]
        bin_class_ids = [2 * ids + labels for ids in bin_ids]
        category_slots = self.layout.category_slots
        for tree, sample_counts in enumerate(
            self._draws(_hash_rows(features, labels), row_counts).astype(float)
        ):
            stack = [(1, np.flatnonzero(sample_counts))]
            while stack:
                path, rows = stack.pop()
                if len(rows) and (tree, path) not in splits:
                    counts = sample_counts[rows]
                    slots = _sample_feature_subset(
                        self.settings.seed, self.layout.width, tree, path
                    )
                    yield (tree, path), {
                        slot: _build_class_histogram(bin_class_ids[slot][rows], counts)
                        for slot in slots
                    }
                split = splits.get((tree, path))
                if (
                    split
                    and split.slot >= 0
                    and path.bit_length() < self.settings.max_depth
                ):
                    row_bins = bin_ids[split.slot][rows]
                    left_bins = split.left_bins
                    is_left = (
                        np.isin(row_bins, left_bins)
                        if split.slot in category_slots
                        else row_bins <= left_bins[0]
                    )
                    for side, child_counts in enumerate(split.child_draws()):
                        if child_counts.all():
                            stack.append((2 * path + side, rows[is_left != side]))

    def best_split(
        self, histograms: Mapping[int, np.ndarray], class_counts: np.ndarray
    ) -> Split:
        """Return the split with the highest weighted Gini gain; ties go to the lowest slot and bin."""
        node_counts = next(iter(histograms.values())).sum(axis=0).tolist()
        best = Split(-1, [], node_counts, [])
        best_gain = _MIN_GAIN
        weights = _class_weights(class_counts)
        category_slots = self.layout.category_slots
        for slot in sorted(histograms) if self.settings.max_depth else ():
            histogram = histograms[slot]
            is_categorical = slot in category_slots
            (nonempty_bins,) = np.logical_or(histogram[:, 0], histogram[:, 1]).nonzero()
            if len(nonempty_bins) < 2:
                continue
            if is_categorical:
                # With two classes, the best subset is a prefix of the categories sorted by positive rate.
                positive_rates = histogram[nonempty_bins, 1] / histogram[
                    nonempty_bins
                ].sum(axis=1)
                nonempty_bins = nonempty_bins[np.argsort(positive_rates, kind="stable")]
            cumulative_counts = histogram.take(nonempty_bins, axis=0).cumsum(axis=0)
            gains = _gini_gains(cumulative_counts * weights)
            if gains[split_idx := gains.argmax()] > best_gain:
                best_gain = gains[split_idx]
                midpoint = (
                    nonempty_bins[split_idx : split_idx + 1]
                    + nonempty_bins[split_idx + 1]
                    - 1
                ) // 2
                left_bins = (
                    np.sort(nonempty_bins[: split_idx + 1])
                    if is_categorical
                    else midpoint
                )
                best = Split(
                    slot,
                    left_bins.tolist(),
                    node_counts,
                    cumulative_counts[split_idx].tolist(),
                )
        return best

    def nodes(
        self,
        splits: Mapping[Node, Split],
        bins: Sequence[Bins],
        class_counts: np.ndarray,
    ) -> list[dict]:
        """Build `model_nodes` rows without `save_id`, numbered in preorder.

        On very small inputs a tree's bootstrap sample may be empty. That tree becomes a single
        leaf with the class counts of the full input.
        """
        forest, weights = [], _class_weights(class_counts)
        leaf_defaults = dict.fromkeys(
            ("left_child", "right_child", "feature_index", "num_categories"), -1
        )

        def add_subtree(
            tree: int, path: int, node_counts: Sequence[int], root_offset: int
        ) -> int:
            node = {
                "tree_no": tree,
                "node_no": len(forest) - root_offset,
                "split_values": [],
                **leaf_defaults,
            }
            node["class_stats"] = (node_counts * weights).tolist()
            forest.append(node)
            if (split := splits.get((tree, path))) and split.slot >= 0:
                left_counts, right_counts = split.child_draws()
                node |= self._test_of(split, bins[split.slot])
                node["left_child"] = add_subtree(
                    tree, 2 * path, left_counts, root_offset
                )
                node["right_child"] = add_subtree(
                    tree, 2 * path + 1, right_counts, root_offset
                )
            return node["node_no"]

        for tree in range(self.settings.trees):
            root_counts = splits[tree, 1].draws if (tree, 1) in splits else class_counts
            add_subtree(tree, 1, root_counts, len(forest))
        return forest

    def _draws(self, hashes: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
        """Sample Poisson bootstrap counts per tree and distinct row, with `row_counts` as the means."""
        num_trees = self.settings.trees
        seed = self.settings.seed
        salts = np.random.default_rng(seed).integers(
            2**64, size=num_trees, dtype=np.uint64
        )
        uniforms = (
            np.stack([pd.util.hash_array(hashes + salt) for salt in salts]) / 2.0**64
        )
        sample_counts = np.searchsorted(_POISSON_CDF, uniforms)
        for row in np.flatnonzero(row_counts > 1):
            sample_counts[:, row] = np.random.default_rng([seed, hashes[row]]).poisson(
                row_counts[row], num_trees
            )
        return sample_counts

    def _test_of(self, split: Split, bins: Bins) -> dict:
        condition = {"feature_index": split.slot}
        if split.slot in self.layout.category_slots:
            left_categories = bins.lows[split.left_bins].tolist()
            return condition | {
                "split_values": left_categories,
                "num_categories": int(bins.highs[-1]) + 1,
            }
        lower = bins.highs[split.left_bins[0]]
        upper = bins.lows[split.left_bins[0] + 1]
        return condition | {
            "split_values": [min(lower / 2 + upper / 2, math.nextafter(upper, lower))]
        }


def _hash_rows(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    # Adding 0 normalizes -0.0 to 0.0, as Spark does when it groups rows.
    pdf = pd.DataFrame(np.column_stack([features, labels]) + 0.0)
    return pd.util.hash_pandas_object(pdf, index=False).to_numpy()


# Feature subsets are the same for every batch, so cache them per worker.
@lru_cache(maxsize=65_536)
def _sample_feature_subset(
    seed: int, width: int, tree: int, path: int
) -> tuple[int, ...]:
    rng = np.random.default_rng([seed, tree, path])
    return tuple(rng.permutation(width)[: math.ceil(math.sqrt(width))].tolist())


def _build_class_histogram(
    bin_class_ids: np.ndarray, sample_counts: np.ndarray
) -> np.ndarray:
    histogram = np.bincount(bin_class_ids, sample_counts, (bin_class_ids.max() | 1) + 1)
    return histogram.astype(np.int64).reshape(-1, 2)


def _class_weights(class_counts: np.ndarray) -> np.ndarray:
    return class_weight(np.sum(class_counts), np.maximum(class_counts, 1))


def _gini_gains(cumulative_weights: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting after each bin but the last, from cumulative class weights."""
    weight = cumulative_weights[:, 0] + cumulative_weights[:, 1]
    employed = cumulative_weights[:, 1]
    left_weight = weight[:-1]
    right_weight = weight[-1] - weight[:-1]
    rate_diff = (
        employed[:-1] / left_weight - (employed[-1] - employed[:-1]) / right_weight
    )
    return 2 * left_weight * right_weight * (rate_diff / weight[-1]) ** 2
