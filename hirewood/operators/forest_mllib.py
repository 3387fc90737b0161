"""Fit a single MLlib forest across all batches, and convert to and from MLlib's data formats."""

import json
import math
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.functions.features import class_weight
from hirewood.operators.forest_rule import ForestSettings
from hirewood.schemas import FeatureLayout
from hirewood.workspace import job_folder

FOREST_CLASS = "org.apache.spark.ml.classification.RandomForestClassificationModel"

# MLlib's sampling depends on partitioning, so partition size is fixed regardless of session config.
_PARTITION_ROWS = 125_000
_MIN_FIT_PARTITIONS = 8


def fit_large_forest(
    rows: DataFrame, save_id: Column, layout: FeatureLayout, settings: ForestSettings
) -> DataFrame:
    """Fit one forest on the `features` and `label` of all `rows` and return its nodes.

    `rows` must not be empty, and category indexes must be below `settings.max_bins`.
    """
    spark = rows.sparkSession
    features = F.col("features")
    total_count, employed_count, *observed_indexes = rows.agg(
        F.count("*"),
        F.sum("label"),
        *(
            F.sort_array(F.collect_set(features[slot]))
            for slot in layout.category_slots
        ),
    ).first()
    indexes_by_slot = dict(zip(layout.category_slots, observed_indexes, strict=True))

    # MLlib allows no more categories than rows, so reindex the observed categories contiguously.
    feature_cols = [features[slot] for slot in range(layout.width)]
    for slot, indexes in indexes_by_slot.items():
        dense_indexes = np.searchsorted(indexes, np.arange(indexes[-1] + 1)).tolist()
        feature_cols[slot] = _lookup(dense_indexes, feature_cols[slot])
    arities = {slot: len(indexes) for slot, indexes in indexes_by_slot.items()}
    class_count = (
        F.when(F.col("label") == 1, employed_count)
        .otherwise(total_count - employed_count)
        .cast("bigint")
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}

    # Bootstrap sampling depends on partitioning and row order; fix both for a reproducible fit.
    num_partitions = max(_MIN_FIT_PARTITIONS, math.ceil(total_count / _PARTITION_ROWS))
    training = _repartition_deterministically(rows, num_partitions).select(
        feature_vector(F.array(*feature_cols), layout, arities),
        F.col("label").cast("double").alias("label", metadata=label_metadata),
        class_weight(F.lit(total_count), class_count).alias("weight"),
    )
    model = RandomForestClassifier(
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
    ).fit(training)

    model_path = job_folder(spark, "mllib-forest")
    model.save(model_path)
    nodes = nodes_from_mllib(spark.read.parquet(f"{model_path}/data"), save_id)
    split_values = F.col("split_values")
    for slot, indexes in indexes_by_slot.items():
        original_indexes = F.transform("split_values", partial(_lookup, indexes))
        split_values = F.when(
            F.col("feature_index") == slot, original_indexes
        ).otherwise(split_values)
    return nodes.withColumn("split_values", split_values)


def feature_vector(
    features: Column, layout: FeatureLayout, arities: Mapping[int, int]
) -> Column:
    """Build the MLlib `features` vector, marking the slots in `arities` as nominal attributes."""
    attributes = {"numeric": [], "nominal": []}
    for slot, name in enumerate(layout.names):
        if slot in arities:
            attributes["nominal"].append(
                {"idx": slot, "name": name, "num_vals": arities[slot]}
            )
        else:
            attributes["numeric"].append({"idx": slot, "name": name})
    attrs_by_type = {
        attr_type: attrs for attr_type, attrs in attributes.items() if attrs
    }
    metadata = {"ml_attr": {"attrs": attrs_by_type, "num_attrs": layout.width}}
    return array_to_vector(features).alias("features", metadata=metadata)


def nodes_from_mllib(tree_data: DataFrame, save_id: Column) -> DataFrame:
    """Convert the `data` table of a saved MLlib forest to `model_nodes` rows."""
    return tree_data.select(
        save_id.cast("bigint").alias("save_id"),
        F.col("treeID").alias("tree_no"),
        F.col("nodeData.id").alias("node_no"),
        F.col("nodeData.impurityStats").alias("class_stats"),
        F.col("nodeData.leftChild").alias("left_child"),
        F.col("nodeData.rightChild").alias("right_child"),
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("split_values"),
        F.col("nodeData.split.numCategories").alias("num_categories"),
    )


def _repartition_deterministically(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort rows by content alone, salting duplicates to spread them evenly."""
    row_count, salt = F.col("copies"), F.col("part")
    num_salts = F.ceil(row_count / _PARTITION_ROWS)
    rows_per_salt = F.call_function("div", row_count + salt, num_salts).cast("int")
    return (
        rows.groupBy("features", "label")
        .agg(F.count("*").alias("copies"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .repartition(num_partitions, "features", "label", "part")
        .sortWithinPartitions(F.xxhash64("features"), "features", "label", "part")
        .select(
            "features", F.explode(F.array_repeat("label", rows_per_salt)).alias("label")
        )
    )


def _lookup(table: list[float], index: Column) -> Column:
    # A JSON literal is constant-folded and, unlike `lit` on a list, takes only one call to build.
    return F.get(
        F.from_json(F.lit(json.dumps(table)), "array<double>"), index.cast("int")
    )
