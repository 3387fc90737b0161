"""Fit a class-weighted decision tree level by level, evaluating every possible threshold.

MLlib picks thresholds from a sample. Here each level counts the labels per node, feature and
value, and running totals over the values give the left and right counts of every candidate split.
Only the best split of each node is collected to the driver.
"""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hirewood.functions.features import class_weight
from hirewood.operators.ordering import add_running_totals
from hirewood.workspace import empty_frame, materialize

TIE_TOLERANCE = 1e-12
MIN_GAIN = 1e-9

_SCHEMA = (
    "node_no int, node_depth int, feature_index int, threshold double, "
    "unemployed_rows bigint, employed_rows bigint"
)


@dataclass
class _Node:
    node_no: int
    node_depth: int
    feature_index: int | None
    threshold: float | None
    unemployed_rows: int
    employed_rows: int


def fit_exact_tree(rows: DataFrame, max_depth: int = 5) -> DataFrame:
    """Fit a Gini decision tree on `features` and `label` and return its nodes.

    Node n has children 2n and 2n+1. Gains within `TIE_TOLERANCE` of the best count as ties, which
    are broken by lowest feature index, then lowest threshold.
    """
    label_counts = [
        F.count_if(F.col("label") == label).alias(f"rows{label}") for label in (0, 1)
    ]
    points = materialize(rows.groupBy("features").agg(*label_counts))
    totals = points.agg(F.sum("rows0"), F.sum("rows1")).first()
    if totals[0] is None:
        return empty_frame(rows.sparkSession, _SCHEMA)

    weights = [class_weight(sum(totals), max(count, 1)) for count in totals]
    tree = {1: _Node(1, 0, None, None, *totals)}
    for depth in range(max_depth):
        impure_nodes = [
            node
            for node in tree.values()
            if node.node_depth == depth and node.unemployed_rows and node.employed_rows
        ]
        if not impure_nodes:
            break
        routed_points = points.withColumn("node_no", _route_to_leaf(tree, 1))
        for split in _find_best_splits(routed_points, impure_nodes, weights):
            node = tree[split.node_no]
            node.feature_index, node.threshold = split.feature_index, split.threshold
            left = (split.left0, split.left1)
            right = (
                node.unemployed_rows - split.left0,
                node.employed_rows - split.left1,
            )
            for child_no, counts in enumerate((left, right), start=2 * node.node_no):
                tree[child_no] = _Node(child_no, depth + 1, None, None, *counts)
    nodes = pa.Table.from_pylist([asdict(node) for node in tree.values()])
    return rows.sparkSession.createDataFrame(nodes, _SCHEMA)


def _route_to_leaf(tree: dict[int, _Node], node_no: int) -> Column:
    """Build an expression for the leaf that each row reaches in the current tree."""
    node = tree[node_no]
    if node.feature_index is None:
        return F.lit(node_no)
    goes_left = F.col("features")[node.feature_index] <= node.threshold
    return F.when(goes_left, _route_to_leaf(tree, 2 * node_no)).otherwise(
        _route_to_leaf(tree, 2 * node_no + 1)
    )


def _find_best_splits(
    routed_points: DataFrame, nodes: list[_Node], weights: list[float]
) -> list[Row]:
    counts = (
        routed_points.filter(F.col("node_no").isin([node.node_no for node in nodes]))
        .select("*", F.posexplode("features").alias("feature_index", "threshold"))
        .groupBy("node_no", "feature_index", "threshold")
        .agg(F.sum("rows0").alias("rows0"), F.sum("rows1").alias("rows1"))
    )
    candidates = add_running_totals(
        counts,
        ["node_no", "feature_index"],
        ["threshold"],
        {"left0": "rows0", "left1": "rows1"},
    )
    gain = F.col("gain")
    best_gain = F.col("best")
    node_window = Window.partitionBy("node_no")
    # All ties with the best gain fall in the top buckets of width `TIE_TOLERANCE`. Spark applies
    # the rank limit before the shuffle, so no task receives all candidates of a node.
    bucket_rank = F.dense_rank().over(
        node_window.orderBy(F.floor(gain / TIE_TOLERANCE).desc())
    )
    return (
        candidates.withColumn("gain", _gini_gain(nodes, weights))
        .filter(gain > MIN_GAIN - TIE_TOLERANCE)
        .withColumn("band", bucket_rank)
        .filter(F.col("band") <= 3)
        .withColumn("best", F.max(gain).over(node_window))
        .filter((best_gain > MIN_GAIN) & (gain >= best_gain - TIE_TOLERANCE))
        .groupBy("node_no")
        .agg(
            F.min(F.struct("feature_index", "threshold", "left0", "left1")).alias(
                "split"
            )
        )
        .select("node_no", "split.*")
        .collect()
    )


def _gini_gain(nodes: list[_Node], weights: list[float]) -> Column:
    """Return the Gini impurity decrease, or null at a node's maximum value (empty right child)."""

    def lookup_node_count(attribute: str) -> Column:
        pairs = ", ".join(
            f"{node.node_no}, {getattr(node, attribute)}L" for node in nodes
        )
        return F.expr(f"map({pairs})[node_no]")

    def weighted_gini(rows0: Column, rows1: Column) -> Column:
        weight0 = rows0 * weights[0]
        weight1 = rows1 * weights[1]
        return F.try_divide(2 * weight0 * weight1, weight0 + weight1)

    total0 = lookup_node_count("unemployed_rows")
    total1 = lookup_node_count("employed_rows")
    left0, left1 = F.col("left0"), F.col("left1")
    child_impurity = weighted_gini(left0, left1) + weighted_gini(
        total0 - left0, total1 - left1
    )
    return (weighted_gini(total0, total1) - child_impurity) / (
        total0 * weights[0] + total1 * weights[1]
    )
