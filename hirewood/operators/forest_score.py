"""Score rows with random forests stored in the `model_nodes` table.

A row goes left if its feature value is at most the node's threshold or is one of its left
categories. Class probabilities are the leaf class proportions averaged over the trees. The
predicted class is the most probable one, with ties going to the lowest class index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.limits import get_max_broadcast_bytes
from hirewood.operators.joins import salted_cogroup, cross_join_models
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.workspace import materialize

PREDICTION = "predicted_class int, employed_probability double"

_FIXED_NODE_BYTES = 64


class ForestScorer:
    """Scores each row with the forest identified by its `save_id`.

    If the forests fit within the broadcast limit, they are broadcast once and rows are scored
    without a shuffle. Otherwise rows and forests are cogrouped by `save_id`.
    """

    def __init__(self, nodes: DataFrame) -> None:
        spark = nodes.sparkSession
        node_bytes = _FIXED_NODE_BYTES + 8 * (
            F.size("class_stats") + F.size("split_values")
        )
        self._nodes = materialize(nodes)
        self._shared = None
        if (
            self._nodes.agg(F.sum(node_bytes)).first()[0] or 0
        ) <= get_max_broadcast_bytes(spark):
            self._shared = spark.sparkContext.broadcast(
                tuple(_flatten_forests(self._nodes.toArrow()))
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_class` and `employed_probability`; null where `save_id` has no forest."""
        broadcast_forests = self._shared
        if broadcast_forests is None:
            return self._score_by_shuffle(materialize(df))

        @F.arrow_udf(PREDICTION)
        def predict(save_ids: pa.Array, features: pa.Array) -> pa.Array:
            return _predict(
                _FlatForests(*broadcast_forests.value),
                save_ids,
                feature_matrix(features),
            )

        scored_df = block_filter_pushdown(
            df.withColumn("_scored", predict("save_id", "features")), "_scored"
        )
        return scored_df.select(*df.columns, "_scored.*")

    def score_with_each(self, df: DataFrame) -> DataFrame:
        """Return each row once per forest, with that forest's `save_id` and `predicted_class`."""
        broadcast_forests = self._shared
        if broadcast_forests is None:
            pairs_df = cross_join_models(df, self._nodes.select("save_id").distinct())
            return self.score(pairs_df).drop("employed_probability")

        @F.arrow_udf("array<struct<save_id: bigint, predicted_class: int>>")
        def predict(features: pa.Array) -> pa.Array:
            return _predict_per_forest(
                _FlatForests(*broadcast_forests.value), feature_matrix(features)
            )

        return df.select("*", F.inline(predict("features")))

    def _score_by_shuffle(self, df: DataFrame) -> DataFrame:
        def score_group(group: pa.Table, nodes: pa.Table) -> pa.Table:
            return with_predictions(group, feature_matrix(group["features"]), nodes)

        required_nodes_df = self._nodes.join(
            df.select("save_id").distinct(), "save_id", "left_semi"
        )
        schema = f"{df.schema.toNullable().toDDL()}, {PREDICTION}"
        return salted_cogroup(df, required_nodes_df, "save_id", score_group, schema)


def accuracy_aggregates() -> list[Column]:
    """Return the `scored_rows` and `correct_rows` aggregates for scored, labelled rows."""
    return [
        F.count("predicted_class").alias("scored_rows"),
        F.count_if(F.col("predicted_class") == F.col("label")).alias("correct_rows"),
    ]


def accuracy() -> Column:
    """Compute unweighted accuracy from `accuracy_aggregates`; null if no rows were scored."""
    return F.try_divide("correct_rows", "scored_rows").alias("accuracy")


def with_predictions(
    table: pa.Table, features: np.ndarray, nodes: pa.Table
) -> pa.Table:
    """Append one forest's predictions to `table` inside a task; null if `nodes` is empty."""
    save_id = nodes["save_id"][0] if nodes.num_rows else pa.scalar(None, pa.int64())
    prediction = _predict(
        _flatten_forests(nodes), pa.repeat(save_id, len(features)), features
    )
    for field, values in zip(prediction.type, prediction.flatten(), strict=True):
        table = table.append_column(field, values)
    return table


def feature_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert lists of doubles to a matrix, padding short and null lists with zeros."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


class _FlatForests(NamedTuple):
    """The nodes of multiple forests, stored in flat arrays.

    The node at index p has its left and right child in `children[2p]` and `children[2p + 1]`.
    Both entries of a leaf point to the leaf itself.
    """

    tree_saves: np.ndarray
    roots: np.ndarray
    children: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    by_category: np.ndarray
    left_categories: np.ndarray
    shares: np.ndarray


def _pack_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.int64) << 32) + low.astype(np.int64)


def _flatten_forests(nodes: pa.Table) -> _FlatForests:
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("save_id", "tree_no", "node_no")]
    )
    save_ids, tree_numbers, node_numbers, slots = (
        nodes[name].to_numpy()
        for name in ("save_id", "tree_no", "node_no", "feature_index")
    )
    is_tree_start = np.ones(len(save_ids), bool)
    is_tree_start[1:] = (save_ids[1:] != save_ids[:-1]) | (
        tree_numbers[1:] != tree_numbers[:-1]
    )
    tree_ids = is_tree_start.cumsum()
    node_idx = np.arange(len(save_ids))
    node_keys = _pack_key(tree_ids, node_numbers)
    children_by_side = [
        np.where(
            slots < 0,
            node_idx,
            node_keys.searchsorted(_pack_key(tree_ids, nodes[side].to_numpy())),
        )
        for side in ("left_child", "right_child")
    ]
    children = np.column_stack(children_by_side).ravel()

    is_categorical = (nodes["num_categories"].to_numpy() > 0) & (slots >= 0)
    value_node_idx = node_idx.repeat(
        pc.list_value_length(nodes["split_values"]).to_numpy()
    )
    values = pc.list_flatten(nodes["split_values"]).to_numpy()
    thresholds = np.zeros(len(save_ids))
    category_mask = is_categorical[value_node_idx]
    thresholds[value_node_idx] = values
    # Append a sentinel so the binary search needs no bounds check.
    left_categories = np.append(
        np.sort(_pack_key(value_node_idx[category_mask], values[category_mask])),
        2**63 - 1,
    )

    stats = feature_matrix(nodes["class_stats"], min_width=2)
    total_weight = stats.sum(axis=1, keepdims=True)
    probabilities = np.divide(
        stats, total_weight, out=np.zeros_like(stats), where=total_weight > 0
    )
    # On very small inputs MLlib may draw an empty sample for a tree. Exclude such trees from voting.
    roots = node_idx[(node_numbers == 0) & (total_weight[:, 0] > 0)]
    return _FlatForests(
        save_ids[roots],
        roots,
        children,
        slots,
        thresholds,
        is_categorical,
        left_categories,
        probabilities,
    )


def _predict(
    forests: _FlatForests, save_ids: pa.Array, features: np.ndarray
) -> pa.StructArray:
    ids = pc.fill_null(save_ids, 0).to_numpy()
    first_tree = forests.tree_saves.searchsorted(ids)
    tree_counts = forests.tree_saves.searchsorted(ids, side="right") - first_tree
    tree_counts[pc.is_null(save_ids).to_numpy(zero_copy_only=False)] = 0

    probabilities = np.zeros((len(ids), forests.shares.shape[1]))
    for num_trees in np.unique(tree_counts[tree_counts > 0]):
        rows = np.flatnonzero(tree_counts == num_trees)
        roots = (forests.roots[first_tree[rows] + tree] for tree in range(num_trees))
        votes = (
            forests.shares.take(_descend(forests, root_idx, features, rows), axis=0)
            for root_idx in roots
        )
        probabilities[rows] = sum(votes) / num_trees
    return pa.StructArray.from_arrays(
        [
            pa.array(probabilities.argmax(axis=1), pa.int32(), mask=tree_counts == 0),
            pa.array(probabilities[:, 1], mask=tree_counts == 0),
        ],
        ["predicted_class", "employed_probability"],
    )


def _predict_per_forest(forests: _FlatForests, features: np.ndarray) -> pa.ListArray:
    save_ids = np.unique(forests.tree_saves)
    num_rows = len(features)
    classes = np.empty((num_rows, len(save_ids)), np.int32)
    for forest_idx, save_id in enumerate(save_ids):
        prediction = _predict(forests, pa.repeat(save_id, num_rows), features)
        classes[:, forest_idx] = prediction.field("predicted_class")
    predictions = pa.StructArray.from_arrays(
        [np.tile(save_ids, num_rows), classes.ravel()], ["save_id", "predicted_class"]
    )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * len(save_ids), predictions
    )


def _descend(
    forests: _FlatForests, node_idx: np.ndarray, features: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    flat_features = features.ravel()
    row_offsets = rows * features.shape[1]
    while (slots := forests.slot.take(node_idx)).max() >= 0:
        values = flat_features.take(row_offsets + slots)
        goes_right = values > forests.threshold.take(node_idx)
        if (is_categorical := forests.by_category.take(node_idx)).any():
            keys = _pack_key(node_idx[is_categorical], values[is_categorical])
            left_keys = forests.left_categories
            goes_right[is_categorical] = left_keys[left_keys.searchsorted(keys)] != keys
        node_idx = forests.children.take(2 * node_idx + goes_right)
    return node_idx
