"""Fit one class-weighted random forest per batch, with all batches running in parallel.

The number of batches grows with the data while each stays small, and an MLlib fit costs a dozen
Spark jobs regardless of row count. So Spark groups the rows by batch, and each forest is trained
in a single task with numpy. `forest_levels` trains the same forest for batches too large for a task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirewood.operators.forest_rule import Learner
from hirewood.operators.forest_score import PREDICTION, feature_matrix, with_predictions
from hirewood.operators.joins import salted_cogroup
from hirewood.schemas import TABLES, FeatureLayout

NODES_SCHEMA = f"nodes array<struct<{TABLES['model_nodes']}>>"

# One row per batch. The last three columns are null if no forest could be fitted.
FITS_SCHEMA = (
    "save_id bigint, training_rows bigint, widest_count bigint, accuracy double, "
    f"{NODES_SCHEMA}, categories array<struct<{TABLES['model_categories']}>>"
)


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def fit_in_tasks(rows: DataFrame, key: str, learner: Learner) -> DataFrame:
    """Index, fit and evaluate each batch, grouped by `key`, and return rows in `FITS_SCHEMA`.

    Each input row has its batch's `save_id`, the layout's leading features as `quantities`, its
    categorical columns, and a `label` if it is valid for training. Unlabelled rows still count
    towards the category indexes.
    """
    layout = learner.layout
    schema = arrow_schema(FITS_SCHEMA)
    node_schema = pa.schema(schema.field("nodes").type.value_type)

    def fit_batch(batch: pa.Table) -> pa.Table:
        save_key = {"save_id": batch["save_id"][0].as_py()}
        labelled = batch.filter(batch["label"].is_valid())
        category_lists = {
            column: _sort_values_by_frequency(batch[column])
            for column in layout.category_cells
        }
        max_cardinality = max(map(len, category_lists.values()), default=0)
        result = {
            **save_key,
            "training_rows": labelled.num_rows,
            "widest_count": max_cardinality,
        }
        if labelled.num_rows and max_cardinality <= min(
            labelled.num_rows, learner.settings.max_bins
        ):
            matrix = _encode_features(labelled, category_lists)
            labels = labelled["label"].to_numpy()
            nodes = [save_key | node for node in learner.grow(matrix, labels)]
            scored = with_predictions(
                labelled, matrix, pa.Table.from_pylist(nodes, node_schema)
            )
            result["accuracy"] = np.mean(scored["predicted_class"].to_numpy() == labels)
            result["nodes"] = nodes
            result["categories"] = [
                {
                    **save_key,
                    "field_name": column,
                    "known_values": known_values.to_pylist(),
                }
                for column, known_values in category_lists.items()
            ]
        return pa.Table.from_pylist([result], schema)

    projected = rows.select(
        key, "save_id", "quantities", *layout.category_cells, "label"
    )
    return projected.groupBy(key).applyInArrow(fit_batch, FITS_SCHEMA)


def score_in_tasks(
    rows: DataFrame,
    models: DataFrame,
    key: str,
    layout: FeatureLayout,
    columns: Sequence[str],
) -> DataFrame:
    """Score each row with the model matching its `key` and return `columns` plus the predictions.

    `rows` has the same format as in `fit_in_tasks`. Rows with no matching model, or with a category
    the model has not seen, are dropped.
    """

    def score_group(group: pa.Table, model: pa.Table) -> pa.Table:
        if not group.num_rows or not model.num_rows:
            return pa.table({})
        nodes = pa.Table.from_struct_array(pc.list_flatten(model["nodes"]))
        category_lists = {
            entry["field_name"].as_py(): entry["known_values"].values
            for entry in pc.list_flatten(model["categories"])
        }
        matrix = _encode_features(
            group, {column: category_lists[column] for column in layout.category_cells}
        )
        is_known = ~np.isnan(matrix).any(axis=1)
        return with_predictions(
            group.select(columns).filter(is_known), matrix[is_known], nodes
        )

    projected = rows.select(
        *dict.fromkeys([key, *columns]), "quantities", *layout.category_cells
    )
    schema = f"{rows.select(*columns).schema.toNullable().toDDL()}, {PREDICTION}"
    return salted_cogroup(
        projected, models.select(key, "nodes", "categories"), key, score_group, schema
    )


def _sort_values_by_frequency(values: pa.ChunkedArray) -> pa.ChunkedArray:
    counts = pa.Table.from_struct_array(pc.value_counts(values.drop_null()))
    return counts.sort_by([("counts", "descending"), ("values", "ascending")])["values"]


def _encode_features(rows: pa.Table, category_lists: dict[str, pa.Array]) -> np.ndarray:
    """Build the feature matrix, encoding unseen categories as NaN."""
    indexes = (
        pc.index_in(rows[column], known_values).to_numpy()
        for column, known_values in category_lists.items()
    )
    return np.column_stack([feature_matrix(rows["quantities"]), *indexes])
