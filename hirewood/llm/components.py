"""Connected components for distributed graphs and for in-memory graphs within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.llm.frames import materialize
from hirewood.workspace import empty_frame


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node `id` with its `component`, the minimum id in its connected component.

    `edges` has columns `id` and `root`. Nodes that appear only in self-loops are omitted.

    Each node is contracted into its minimum neighbor until no edges remain. With randomly ordered
    ids, such as hashes, the number of iterations is logarithmic in the component size.
    """
    mappings = []
    remaining = _normalize_edges(edges, F.col("id"), F.col("root"))
    while not remaining.isEmpty():
        endpoints = remaining.select(
            F.explode(F.array("low", "high")).alias("id"), "low"
        )
        mapping = materialize(
            endpoints.groupBy("id").agg(F.min("low").alias("component")), "merges"
        )
        relabeled = remaining.join(mapping.toDF("high", "new_high"), "high")
        relabeled = relabeled.join(mapping.toDF("low", "new_low"), "low")
        remaining = _normalize_edges(relabeled, F.col("new_low"), F.col("new_high"))
        mappings.append(mapping)

    labels = empty_frame(edges.sparkSession, "id long, component long")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.select(
            "id", F.coalesce("later", "component").alias("component")
        )
    return labels


def min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each id's component. Edge endpoints `src` and `dst` index `ids`."""
    unique_ids, node_idx = np.unique(ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    src = node_idx[src]
    dst = node_idx[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while np.any(root[root] != root):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return unique_ids[root[node_idx]]


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered = edges.select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return materialize(ordered.filter("low != high").distinct(), "edges")
