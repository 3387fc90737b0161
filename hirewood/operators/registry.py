"""Model registry: resolve each model's latest save, validate it, and score with it."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirewood.functions.names import extract_model_id, model_name
from hirewood.operators.forest_score import ForestScorer
from hirewood.operators.parsing import with_json_object
from hirewood.schemas import CATEGORY_CELLS, FeatureLayout
from hirewood.workspace import materialize

# Required size fields in a save's metadata, mapped to their column names.
_SIZE_FIELDS = {
    "numFeatures": "num_features",
    "numClasses": "num_classes",
    "numTrees": "num_trees",
}

# Optional metadata fields: the batch file the model was fitted on, and the overflow index shared
# by all values that did not fit in a full category list.
SOURCE_FILE = "sourceFile"
SHARED_INDEX = "sharedCategoryIndex"


class LayoutMismatch(ValueError):
    """Raised when the input feature layout differs from the one the model was fitted on."""


@dataclass(frozen=True)
class SavedModels:
    """Rows of the tables `saved_models`, `model_nodes` and `model_categories`."""

    saves: DataFrame
    nodes: DataFrame
    categories: DataFrame

    def union(self, other: "SavedModels") -> "SavedModels":
        return SavedModels(
            self.saves.unionByName(other.saves),
            self.nodes.unionByName(other.nodes),
            self.categories.unionByName(other.categories),
        )

    def checked_saves(self) -> DataFrame:
        """Return every save with its `model_id`, parsed metadata, `trees_found` and `status`.

        The status is the first that applies of `bad_name`, `bad_metadata` and `missing_trees`,
        otherwise `ok`. An incomplete tree also counts as missing.
        """
        size_cols = {
            name: _positive_int(F.col("document")[key])
            for key, name in _SIZE_FIELDS.items()
        }
        has_all_sizes = F.least(*(size.isNotNull() for size in size_cols.values()))
        metadata_df = with_json_object(
            self.saves, "metadata_json", list(_SIZE_FIELDS)
        ).select(
            "model_name",
            "save_id",
            "saved_at",
            extract_model_id(F.col("model_name")).alias("model_id"),
            *(
                F.when(has_all_sizes, size).alias(name)
                for name, size in size_cols.items()
            ),
            _metadata_field(SOURCE_FILE).alias("source_file"),
            _metadata_field(SHARED_INDEX).try_cast("int").alias("shared_index"),
        )
        root_count = F.count_if(F.col("node_no") == 0).cast("int").alias("trees_found")
        tree_stats_df = self.nodes.groupBy("save_id").agg(
            root_count, _has_broken_node_links().alias("is_cut")
        )
        status = (
            F.when(F.col("model_id").isNull(), "bad_name")
            .when(F.col("num_trees").isNull(), "bad_metadata")
            .when(
                (F.col("trees_found") != F.col("num_trees")) | F.col("is_cut"),
                "missing_trees",
            )
            .otherwise("ok")
        )
        joined_df = metadata_df.join(tree_stats_df, "save_id", "left").fillna(
            0, ["trees_found"]
        )
        return joined_df.withColumn("status", status).drop("is_cut")

    @cached_property
    def registry(self) -> DataFrame:
        """The latest save per model name, with its validation status and `replaced_saves` count."""
        return materialize(get_latest_saves(self.checked_saves()))

    def usable(self, layout: FeatureLayout) -> DataFrame:
        """Return `model_id` and `save_id` of the latest saves that are valid and match `layout`."""
        return _filter_compatible_saves(self.registry, layout).select(
            "model_id", "save_id"
        )

    def broken(self) -> DataFrame:
        """Return `model_name` and `status` of the models whose latest save cannot be loaded."""
        return self.registry.filter(~_is_valid_save()).select("model_name", "status")

    def shared_indexes(self) -> DataFrame:
        """Return `shared`, the per-field index for unlisted values, for each `save_id` that has any."""
        categories_df = self.registry.select("save_id", "shared_index").join(
            self.categories, "save_id"
        )
        overflow_df = categories_df.filter(
            F.size("known_values") > F.col("shared_index")
        )
        by_field = overflow_df.groupBy("save_id").pivot(
            "field_name", list(CATEGORY_CELLS)
        )
        shared_col = F.struct(*CATEGORY_CELLS).alias("shared")
        return by_field.max("shared_index").select("save_id", shared_col)

    def scorer(self, saves_df: DataFrame) -> ForestScorer:
        """Build a scorer for the forests of the given `save_id`s."""
        return ForestScorer(self.nodes.join(saves_df, "save_id", "left_semi"))

    def only(self, model_id: int) -> "SavedModels":
        """Return a copy with `saves` filtered to one model."""
        matches_model = F.col("model_name") == model_name(F.lit(model_id))
        return replace(self, saves=self.saves.filter(matches_model))

    def current(self, model_id: int) -> Row:
        """Return a model's registry row, or raise `LookupError` if it is missing or invalid."""
        model = self.registry.filter(
            (F.col("model_id") == model_id) & _is_valid_save()
        ).first()
        if model is None:
            raise LookupError(f"Model {model_id} is missing or broken.")
        return model

    def score(self, model_id: int, df: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Score `df`, whose `features` follow `layout`, with the latest save of one model.

        Raises `LayoutMismatch` if the layout's width differs from the model's, since a forest
        would accept any sufficiently long vector and silently return meaningless predictions.
        """
        model = self.current(model_id)
        if model.num_features != layout.width:
            raise LayoutMismatch(
                f"Model {model_id} takes {model.num_features} features, not {layout.width}."
            )
        scorer = ForestScorer(self.nodes.filter(F.col("save_id") == model.save_id))
        keyed_df = df.withColumn("save_id", F.lit(model.save_id).cast("bigint"))
        return scorer.score(keyed_df).drop("save_id")


def get_latest_saves(saves_df: DataFrame) -> DataFrame:
    """Return the latest save per model name, valid or not, with a `replaced_saves` count.

    Ties go to the highest `save_id`.
    """
    other_cols = [
        name
        for name in saves_df.columns
        if name not in ("model_name", "saved_at", "save_id")
    ]
    latest = F.max(F.struct("saved_at", "save_id", *other_cols))
    return (
        saves_df.groupBy("model_name")
        .agg(latest.alias("latest"), (F.count("*") - 1).alias("replaced_saves"))
        .select("model_name", "latest.*", "replaced_saves")
    )


def _metadata_field(key: str) -> Column:
    return F.get_json_object("metadata_json", f"$.{key}")


def _has_broken_node_links() -> Column:
    """Return an aggregate that detects missing or orphaned nodes with an XOR checksum.

    In a complete tree, each child's hash cancels the hash of its parent's reference to it.
    """

    def hash_node_ref(col_name: str) -> Column:
        return F.when(F.col(col_name) > 0, F.xxhash64("tree_no", col_name)).otherwise(0)

    children_hash = hash_node_ref("left_child").bitwiseXOR(hash_node_ref("right_child"))
    return F.bit_xor(children_hash.bitwiseXOR(hash_node_ref("node_no"))) != 0


def _positive_int(value: Column) -> Column:
    return F.when(value.rlike(r"\A[1-9][0-9]*\z"), value.try_cast("int"))


def _is_valid_save() -> Column:
    return F.col("status") == "ok"


def _filter_compatible_saves(
    validated_df: DataFrame, layout: FeatureLayout
) -> DataFrame:
    return validated_df.filter(
        _is_valid_save() & (F.col("num_features") == layout.width)
    )
