"""Train one random forest per batch of applicant records and prepare it for saving."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewood.functions.clock import utc_now
from hirewood.functions.features import class_weight, pack_features
from hirewood.functions.names import model_name
from hirewood.operators.batch_list import BatchList
from hirewood.operators.categories import (
    apply_indexes,
    collect_category_lists,
    index_categories_by_join,
    index_categories_by_window,
    explode_category_lists,
)
from hirewood.operators.features import (
    check_fit,
    count_classes,
    encode_as_requests,
    fit_status,
    prepare_records,
)
from hirewood.operators.forest_fit import fit_in_tasks, score_in_tasks
from hirewood.operators.forest_levels import fit_level_by_level
from hirewood.operators.forest_mllib import FOREST_CLASS
from hirewood.operators.forest_rule import ForestSettings, Learner
from hirewood.operators.joins import lookup_join
from hirewood.operators.ordering import top_n_per_group
from hirewood.operators.registry import SavedModels
from hirewood.schemas import NUMBER_CELLS, TRAINER_LAYOUT, FeatureLayout
from hirewood.workspace import materialize, stage_as_parquet


@dataclass(frozen=True)
class FittedBatches:
    """The result of `fit_batches`.

    `batches` holds every batch with its `row_count`, `save_id`, `training_rows`, `status` and
    training `accuracy`. `forests` holds the `nodes` and `categories` of the `ready` batches.
    """

    batches: DataFrame
    forests: DataFrame
    layout: FeatureLayout
    settings: ForestSettings

    @property
    def ready(self) -> DataFrame:
        return self.batches.filter(F.col("status") == "ready")

    def report(self, model_id_col: str) -> DataFrame:
        """Return `batches` with `model_name`. The name and `accuracy` are null for skipped batches."""
        name = F.when(
            F.col("status") == "ready", model_name(F.col(model_id_col))
        ).alias("model_name")
        leading_cols = self.batches.drop("save_id", "accuracy").columns
        return self.batches.select(*leading_cols, name, "accuracy")

    def as_models(self, model_id_col: str, *extra_metadata: Column) -> SavedModels:
        """Return the forests as `SavedModels`, named from the `model_id_col` column of `batches`."""
        return SavedModels(
            build_save_metadata(
                self.ready,
                F.col(model_id_col),
                self.layout,
                self.settings,
                *extra_metadata,
            ),
            self.forests.select(F.inline("nodes")),
            self.forests.select(F.inline("categories")),
        )


def fit_batches(
    batch_list: BatchList,
    records: DataFrame,
    layout: FeatureLayout = TRAINER_LAYOUT,
    settings: ForestSettings = ForestSettings(),
) -> FittedBatches:
    """Fit a forest for each batch in `batch_list` on its `records` (15 raw columns).

    Batches that cannot be fitted are skipped, with the reason in their status. A regular-sized
    batch is indexed, fitted and evaluated after a single shuffle. For an oversized batch, each
    step is distributed across the cluster, which produces the same forest.
    """
    batches = materialize(
        batch_list.with_row_counts().select("*", new_save_id(F.col(batch_list.key)))
    )
    with_save_ids = replace(
        batch_list, batches=batches.select(batch_list.key, "save_id")
    )
    regular, oversized = with_save_ids.split(records)
    learner = Learner(layout, settings)
    fits = fit_in_tasks(_prepare_task_rows(regular, layout), batch_list.key, learner)
    if oversized is not None:
        fits = fits.unionByName(
            _fit_oversized(oversized, learner), allowMissingColumns=True
        )
    fits = stage_as_parquet(fits, "fits")
    count_cols = ["training_rows", "widest_count"]
    status = fit_status(F.col("row_count"), *map(F.col, count_cols), settings.max_bins)
    batch_results = (
        batches.join(fits, "save_id", "left")
        .fillna(0, count_cols)
        .select(*batches.columns, "training_rows", status, "accuracy")
    )
    forests = fits.filter(F.col("accuracy").isNotNull()).select(
        "save_id", "nodes", "categories"
    )
    return FittedBatches(batch_results, forests, layout, settings)


def score_batches(
    records: DataFrame, fits: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Score each valid training record with the nine-feature model that matches its `key`.

    Returns `key`, `columns`, `label` and the prediction. Records with no matching model or with
    a category unseen by that model are dropped.
    """
    rows = _prepare_task_rows(records, TRAINER_LAYOUT).filter("kept")
    return score_in_tasks(rows, fits, key, TRAINER_LAYOUT, [key, *columns, "label"])


def score_first_lines(
    records: DataFrame, fits: DataFrame, key: str, limit: int
) -> DataFrame:
    """Like `score_batches`, but only for the first `limit` training records per batch by `line_no`."""
    valid_rows = _prepare_task_rows(records, TRAINER_LAYOUT).filter("kept")
    rows = materialize(top_n_per_group(valid_rows, [key], ["line_no"], limit))
    return score_in_tasks(rows, fits, key, TRAINER_LAYOUT, [key, "line_no", "label"])


def build_indexed_rows(batch_list: BatchList, records: DataFrame) -> DataFrame:
    """Join valid training records to their batches, prepare them and index categories per batch."""
    regular, oversized = batch_list.split(records)
    rows = index_categories_by_window(prepare_records(regular), batch_list.key)
    if oversized is None:
        return rows
    return rows.unionByName(
        index_categories_by_join(prepare_records(oversized), batch_list.key)
    )


def build_weighted_rows(batch_list: BatchList, records: DataFrame) -> DataFrame:
    """Like `build_indexed_rows`, but add each label's `class_count` and class-balancing `weight`."""
    regular, oversized = batch_list.split(records)
    total_count = F.count("*").over(Window.partitionBy(batch_list.key))
    employed_count = F.sum("label").over(Window.partitionBy(batch_list.key))
    class_count = F.when(F.col("label") == 1, employed_count).otherwise(
        total_count - employed_count
    )
    rows = index_categories_by_window(
        prepare_records(regular), batch_list.key
    ).withColumns(
        {"class_count": class_count, "weight": class_weight(total_count, class_count)}
    )
    if oversized is None:
        return rows
    prepared = prepare_records(oversized)
    weights = count_classes(prepared.filter("kept"), [batch_list.key]).drop(
        "total_count"
    )
    indexed = index_categories_by_join(prepared, batch_list.key)
    return rows.unionByName(lookup_join(indexed, weights, [batch_list.key, "label"]))


def assemble_trainer_features(indexed: DataFrame) -> DataFrame:
    """Assemble the nine feature columns of prepared, indexed rows into `features`."""
    assembled = indexed.select("*", pack_features(TRAINER_LAYOUT))
    return assembled.drop(*TRAINER_LAYOUT.names, "age_defaulted", "drop_cause", "kept")


def new_save_id(key: Column) -> Column:
    """Generate a fresh `save_id` per key on every call, without reading the model directory."""
    return F.xxhash64(F.lit(uuid.uuid4().hex), key.cast("string")).alias("save_id")


def build_save_metadata(
    fitted: DataFrame,
    model_id: Column,
    layout: FeatureLayout,
    settings: ForestSettings,
    *extra_metadata: Column,
) -> DataFrame:
    """Build a `saved_models` row per `save_id` in `fitted`, with the layout and `extra_metadata`."""
    parameters = F.struct(
        F.lit(settings.trees).alias("numTrees"),
        F.lit(settings.max_depth).alias("maxDepth"),
        F.lit(settings.max_bins).alias("maxBins"),
        F.lit(settings.seed).alias("seed"),
        F.lit("gini").alias("impurity"),
    )
    metadata = F.struct(
        F.lit(FOREST_CLASS).alias("class"),
        F.unix_millis(F.current_timestamp()).alias("timestamp"),
        F.lit(fitted.sparkSession.version).alias("sparkVersion"),
        F.concat(F.lit("forest_"), F.hex("save_id")).alias("uid"),
        parameters.alias("paramMap"),
        F.struct().alias("defaultParamMap"),
        F.lit(layout.width).alias("numFeatures"),
        F.lit(2).alias("numClasses"),
        F.lit(settings.trees).alias("numTrees"),
        F.lit(list(layout.names)).alias("featureLayout"),
        *extra_metadata,
    )
    return fitted.select(
        "save_id",
        model_name(model_id).alias("model_name"),
        utc_now().alias("saved_at"),
        F.to_json(metadata).alias("metadata_json"),
    )


def _prepare_task_rows(records: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Convert records to the input schema of `fit_in_tasks`."""
    if layout != TRAINER_LAYOUT:
        return encode_as_requests(records).withColumnRenamed("features", "quantities")
    numeric_features = F.array("age_numeric", *NUMBER_CELLS)
    label = F.when(F.col("kept"), F.col("label"))
    return prepare_records(records).withColumns(
        {"quantities": numeric_features, "label": label}
    )


def _fit_oversized(records: DataFrame, learner: Learner) -> DataFrame:
    """Fit batches too large for one task; return `FITS_SCHEMA` rows without the all-null columns."""
    if learner.layout == TRAINER_LAYOUT:
        fits, rows = _index_oversized(records, learner.settings.max_bins)
    else:
        rows = materialize(encode_as_requests(records))
        fits = rows.groupBy("save_id").agg(F.count("*").alias("training_rows"))
    if rows.isEmpty():
        return fits
    return fits.join(fit_level_by_level(rows, learner), "save_id", "left")


def _index_oversized(records: DataFrame, max_bins: int) -> tuple[DataFrame, DataFrame]:
    """Return each batch's counts and `categories`, and the training rows of trainable batches."""
    prepared = materialize(prepare_records(records))
    save_ids = prepared.select("save_id").distinct()
    fit_checks = materialize(check_fit(save_ids, prepared, "save_id", max_bins))
    ready_ids = fit_checks.filter(F.col("status") == "ready").select("save_id")
    category_lists = materialize(
        collect_category_lists(lookup_join(prepared, ready_ids, ["save_id"]), "save_id")
    )
    categories = category_lists.groupBy("save_id").agg(
        F.collect_list(F.struct("*")).alias("categories")
    )
    counts = fit_checks.select(
        "save_id", F.col("kept_rows").alias("training_rows"), "widest_count"
    )
    rows = apply_indexes(
        prepared.filter("kept"), explode_category_lists(category_lists), ["save_id"]
    )
    return counts.join(categories, "save_id", "left"), assemble_trainer_features(rows)
