"""Distributed forest training for batches too large for a single task.

Each tree level is one aggregation over save, tree, node, feature and bin, regardless of the number
of batches. The forests are identical to those that `forest_rule` trains within a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.operators.forest_fit import NODES_SCHEMA, arrow_schema
from hirewood.operators.forest_rule import Bins, Learner, Node, Split
from hirewood.operators.forest_score import accuracy, feature_matrix, with_predictions
from hirewood.operators.joins import salted_cogroup, lookup_join
from hirewood.operators.ordering import add_row_numbers
from hirewood.workspace import materialize

_NODE_COLUMNS = ["save_id", "tree", "path", "unemployed_rows", "employed_rows"]
_HISTOGRAM_COLUMNS = [*_NODE_COLUMNS, "slot", "bin", "unemployed", "employed"]
_SPLIT_SCHEMA = (
    "tree bigint, path bigint, slot bigint, left_bins array<bigint>, draws array<bigint>, "
    "left_draws array<bigint>"
)


def fit_level_by_level(rows: DataFrame, learner: Learner) -> DataFrame:
    """Fit a forest per `save_id` on `features` and `label`; return its `nodes` and `accuracy`."""
    distinct_rows = materialize(rows.groupBy("save_id", "features", "label").count())
    # One row per `save_id`, with the row size bounded by the forest settings.
    forest_states = materialize(_init_forests(distinct_rows, learner.settings.max_bins))
    for _ in range(max(learner.settings.max_depth, 1)):
        level_splits = _find_best_splits(
            _build_histograms(distinct_rows, forest_states, learner), learner
        )
        splits = F.concat("splits", F.coalesce("level", F.array()))
        updated_states = forest_states.join(level_splits, "save_id", "left").withColumn(
            "splits", splits
        )
        forest_states = materialize(updated_states.drop("level"))
    forests = materialize(_splits_to_nodes(forest_states, learner))
    return forests.join(_compute_accuracies(distinct_rows, forests), "save_id")


def _init_forests(distinct_rows: DataFrame, max_bins: int) -> DataFrame:
    """Build the initial state per `save_id`: `class_counts`, feature `bins` and empty `splits`."""
    feature_keys = ["save_id", "slot"]
    values = distinct_rows.select(
        "save_id", F.posexplode("features").alias("slot", "value")
    ).distinct()
    ranked = add_row_numbers(values, feature_keys, ["value"], "rank")
    bin_ranges = (
        lookup_join(ranked, ranked.groupBy(*feature_keys).count(), feature_keys)
        .groupBy(
            *feature_keys,
            F.call_function("div", (F.col("rank") - 1) * max_bins, "count"),
        )
        .agg(
            F.struct(F.min("value").alias("low"), F.max("value").alias("high")).alias(
                "span"
            )
        )
        .groupBy(*feature_keys)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    feature_bins = F.struct(
        "slot", F.col("spans.low").alias("lows"), F.col("spans.high").alias("highs")
    )
    bins = bin_ranges.groupBy("save_id").agg(
        F.sort_array(F.collect_list(feature_bins)).alias("bins")
    )
    count_aggs = (
        F.sum(F.col("count") * (F.col("label") == label).cast("int"))
        for label in (0, 1)
    )
    class_counts = distinct_rows.groupBy("save_id").agg(
        F.array(*count_aggs).alias("class_counts")
    )
    empty_splits = F.array().cast(f"array<struct<{_SPLIT_SCHEMA}>>")
    return class_counts.join(bins, "save_id").withColumn("splits", empty_splits)


def _build_histograms(
    distinct_rows: DataFrame, forest_states: DataFrame, learner: Learner
) -> DataFrame:
    def build_partial_histograms(group: pa.Table, forest: pa.Table) -> pa.Table:
        blocks = [np.zeros((len(_HISTOGRAM_COLUMNS), 0), np.int64)]
        if group.num_rows:
            save_id, splits, bins, class_counts = _unpack_forest(
                forest.to_struct_array()[0]
            )
            matrix = feature_matrix(group["features"])
            labels = np.array(group["label"])
            row_counts = np.array(group["count"])
            for node, histograms in learner.histograms(
                matrix, labels, row_counts, bins, splits
            ):
                for slot, bin_counts in histograms.items():
                    nonempty_bins = np.flatnonzero(bin_counts.any(axis=1))
                    columns = (
                        save_id,
                        *node,
                        *class_counts,
                        slot,
                        nonempty_bins,
                        *bin_counts[nonempty_bins].T,
                    )
                    blocks.append(np.stack(np.broadcast_arrays(*columns)))
        return pa.table(list(np.hstack(blocks)), _HISTOGRAM_COLUMNS)

    schema = ", ".join(f"{name} bigint" for name in _HISTOGRAM_COLUMNS)
    partial_histograms = salted_cogroup(
        distinct_rows, forest_states, "save_id", build_partial_histograms, schema
    )
    sums = (F.sum(name).alias(name) for name in ("unemployed", "employed"))
    return partial_histograms.groupBy(*_NODE_COLUMNS, "slot", "bin").agg(*sums)


def _find_best_splits(histograms: DataFrame, learner: Learner) -> DataFrame:
    """Find each node's best split from its histograms and collect them per `save_id` as `level`."""
    schema = f"save_id bigint, {_SPLIT_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def choose_split(group: pa.Table) -> pa.Table:
        save_id, tree, path, *class_counts = (
            group[name][0].as_py() for name in _NODE_COLUMNS
        )
        slots, bins, *bin_counts = (
            np.array(group[name]) for name in _HISTOGRAM_COLUMNS[len(_NODE_COLUMNS) :]
        )
        dense_counts = np.zeros((slots.max() + 1, bins.max() + 1, 2), np.int64)
        dense_counts[slots, bins] = np.column_stack(bin_counts)
        candidate_histograms = {
            slot: dense_counts[slot] for slot in np.unique(slots).tolist()
        }
        split = learner.best_split(candidate_histograms, np.array(class_counts))
        node_key = {"save_id": save_id, "tree": tree, "path": path}
        return pa.Table.from_pylist([node_key | split._asdict()], pa_schema)

    splits = histograms.groupBy(*_NODE_COLUMNS).applyInArrow(choose_split, schema)
    return splits.groupBy("save_id").agg(
        F.collect_list(F.struct(*pa_schema.names[1:])).alias("level")
    )


def _splits_to_nodes(forest_states: DataFrame, learner: Learner) -> DataFrame:
    schema = f"save_id bigint, {NODES_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for save_id, *forest in map(_unpack_forest, batch.to_struct_array()):
                nodes = [
                    {"save_id": save_id, **node} for node in learner.nodes(*forest)
                ]
                yield pa.RecordBatch.from_pylist(
                    [{"save_id": save_id, "nodes": nodes}], pa_schema
                )

    return forest_states.mapInArrow(build_nodes, schema)


def _compute_accuracies(distinct_rows: DataFrame, forests: DataFrame) -> DataFrame:
    def score_group(group: pa.Table, nodes: pa.Table) -> pa.Table:
        scored = with_predictions(group, feature_matrix(group["features"]), nodes)
        return scored.select(["save_id", "label", "count", "predicted_class"])

    schema = "save_id bigint, label int, count bigint, predicted_class int"
    scored = salted_cogroup(
        distinct_rows, forests.select(F.inline("nodes")), "save_id", score_group, schema
    )
    correct_count = F.col("count") * (F.col("predicted_class") == F.col("label")).cast(
        "int"
    )
    totals = F.sum("count").alias("scored_rows"), F.sum(correct_count).alias(
        "correct_rows"
    )
    return scored.groupBy("save_id").agg(*totals).select("save_id", accuracy())


def _unpack_forest(
    forest: pa.StructScalar,
) -> tuple[int, dict[Node, Split], list[Bins], np.ndarray]:
    splits = {
        (split.pop("tree"), split.pop("path")): Split(**split)
        for split in forest["splits"].as_py()
    }
    bins = [
        Bins(*(np.array(feature_bins[field].values) for field in Bins._fields))
        for feature_bins in forest["bins"]
    ]
    return (
        forest["save_id"].as_py(),
        splits,
        bins,
        np.array(forest["class_counts"].values),
    )
