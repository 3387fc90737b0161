"""Compute a saved forest's split gains and feature importances from its nodes' class weights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Smaller gains are rounding noise, which normalization could inflate to a tree's entire importance.
GAIN_EPSILON = 1e-12

_TREE_KEY = ["save_id", "tree_no"]


def with_gains(nodes: DataFrame) -> DataFrame:
    """Add each node's training `weight`, Gini `impurity` and `gain` (null for leaves).

    The gain is the node's impurity minus the weighted mean impurity of its two children.
    """
    weight = F.col("weight")
    impurity = F.col("impurity")
    total_weight = F.aggregate("class_stats", F.lit(0.0), lambda acc, x: acc + x)
    sum_of_squares = F.aggregate("class_stats", F.lit(0.0), lambda acc, x: acc + x * x)
    gini = F.coalesce(1 - F.try_divide(sum_of_squares, weight * weight), F.lit(0.0))
    node_stats = parents = nodes.withColumn("weight", total_weight).withColumn(
        "impurity", gini
    )
    for side in ("left", "right"):
        child_stats = F.struct(weight, (weight * impurity).alias("weighted")).alias(
            side
        )
        children = node_stats.select(
            *_TREE_KEY, F.col("node_no").alias(f"{side}_child"), child_stats
        )
        parents = parents.join(children, [*_TREE_KEY, f"{side}_child"], "left")
    # Stored weights may be rounded, so child weights may not sum to the parent's weight.
    left, right = F.col("left"), F.col("right")
    child_impurity = F.try_divide(
        left["weighted"] + right["weighted"], left["weight"] + right["weight"]
    )
    return parents.select(
        *node_stats.columns, (impurity - child_impurity).alias("gain")
    )


def feature_importances(nodes: DataFrame) -> DataFrame:
    """Compute `split_count` and `importance` per `save_id` and `feature_index` used in a split.

    Gains are multiplied by node weight, summed per feature and normalized within each tree.
    As in MLlib, importance is the mean of these shares over the trees with a positive gain.
    """
    gain = F.col("gain")
    tree_window = Window.partitionBy(*_TREE_KEY)
    forest_window = Window.partitionBy("save_id")
    weighted_gain = F.sum(F.when(gain > GAIN_EPSILON, gain * F.col("weight")))
    importance = F.coalesce(
        F.col("share") / F.sum("share").over(forest_window), F.lit(0.0)
    )
    # In both windows, each partition holds one row per feature.
    return (
        with_gains(nodes)
        .filter(F.col("feature_index") >= 0)
        .groupBy(*_TREE_KEY, "feature_index")
        .agg(F.count("*").alias("split_count"), weighted_gain.alias("gained"))
        .withColumn("share", F.col("gained") / F.sum("gained").over(tree_window))
        .groupBy("save_id", "feature_index")
        .agg(F.sum("split_count").alias("split_count"), F.sum("share").alias("share"))
        .select(
            "save_id", "feature_index", "split_count", importance.alias("importance")
        )
    )
