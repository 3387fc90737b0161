"""Saved model management: registry, retraining decisions and evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.names import employment_status, model_name
from hirewood.operators.categories import (
    apply_indexes,
    count_categories,
    explode_category_lists,
)
from hirewood.operators.features import encode_as_requests, prepare_records
from hirewood.operators.forest_gain import feature_importances
from hirewood.operators.forest_score import accuracy, accuracy_aggregates
from hirewood.operators.joins import lookup_join, cross_join_models
from hirewood.operators.ordering import add_running_totals
from hirewood.operators.registry import SavedModels
from hirewood.operators.training import assemble_trainer_features
from hirewood.plans.features import batch_fit_check
from hirewood.schemas import (
    CATEGORY_CELLS,
    REQUEST_LAYOUT,
    TRAINER_LAYOUT,
    FeatureLayout,
)
from hirewood.sources.batch_folder import BatchFolder, assign_model_numbers
from hirewood.sources.model_folder import load_models
from hirewood.sources.sinks import KeyedTable
from hirewood.workspace import job_folder, materialize

REGISTRY_SCHEMA = (
    "model_name string, save_id bigint, saved_at timestamp_ntz, model_id bigint, "
    "num_features int, num_classes int, num_trees int, trees_found int, status string"
)


def register_saves(models: SavedModels, path: str) -> DataFrame:
    """Upsert new models and newer versions into the registry table at `path` and return it."""
    table = KeyedTable(models.saves.sparkSession, path, REGISTRY_SCHEMA, ["model_name"])
    version = F.struct("saved_at", "save_id")
    stored_versions = table.read().select("model_name", version.alias("stored"))
    candidates = models.registry.join(stored_versions, "model_name", "left")
    table.upsert(
        candidates.filter(F.col("stored").isNull() | (version > F.col("stored")))
    )
    return table.read()


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version, superseded version count and load status."""
    models = load_models(spark, data_dir)
    registry = register_saves(models, job_folder(spark, "registry"))
    replaced_counts = models.registry.select("model_name", "replaced_saves")
    leading_columns = ["model_name", "save_id", "saved_at", "replaced_saves"]
    other_columns = [name for name in registry.columns if name not in leading_columns]
    return registry.join(replaced_counts, "model_name").select(
        *leading_columns, *other_columns
    )


def match_models(
    files: DataFrame, models: SavedModels, by_source: bool = False
) -> DataFrame:
    """Join each numbered batch file to its model's latest version and add a retraining `decision`.

    The decision is `train` if the model is missing, `repair` if it is broken, `refresh` if it is
    older than its file, and `keep` otherwise. With `by_source`, a model fitted on a different file
    gets `replace`. This happens when a new file sorts between others and shifts later numbers.
    """
    decision = (
        F.when(F.col("save_id").isNull(), "train")
        .when(F.col("status") != "ok", "repair")
        .when(
            F.lit(by_source) & (F.col("source_file") != F.col("file_name")), "replace"
        )
        .when(F.col("saved_at") < F.col("modified_at"), "refresh")
        .otherwise("keep")
    )
    return (
        files.withColumn("model_name", model_name(F.col("model_no")))
        .join(models.registry, "model_name", "left")
        .select(*files.columns, "model_name", "save_id", decision.alias("decision"))
    )


def retrain_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `match_models` decisions for a restarted trainer, with `skip` for untrainable files."""
    files = assign_model_numbers(BatchFolder(spark, data_dir).files())
    decision = F.when(F.col("status") == "ready", F.col("decision")).otherwise("skip")
    return (
        match_models(files, load_models(spark, data_dir))
        .join(
            batch_fit_check(spark, data_dir).select("file_name", "status"), "file_name"
        )
        .select(
            "file_name", "model_no", "model_name", "save_id", decision.alias("decision")
        )
    )


def score_records(records: DataFrame, models: SavedModels) -> DataFrame:
    """Score applicant records with each usable nine-feature model that can index their categories.

    If a model grouped a field's rare values into its last index, unseen values map to that index.
    """
    usable = models.usable(TRAINER_LAYOUT)
    model_keys = ["model_id", "save_id"]
    complete_rows = prepare_records(records).filter(
        F.col("kept") | (F.col("drop_cause") == "bad_label")
    )
    indexes = explode_category_lists(models.categories.join(usable, "save_id"))
    if models.registry.filter(F.col("shared_index").isNotNull()).isEmpty():
        encoded = apply_indexes(complete_rows, indexes, model_keys)
    else:
        overflow_models = usable.join(models.shared_indexes(), "save_id")
        row_model_pairs = cross_join_models(complete_rows, overflow_models)
        encoded = apply_indexes(
            row_model_pairs, indexes, model_keys, F.col("shared")
        ).drop("shared")
        strict_indexes = indexes.join(overflow_models, "save_id", "left_anti")
        encoded = encoded.unionByName(
            apply_indexes(complete_rows, strict_indexes, model_keys)
        )
    scored = (
        models.scorer(usable)
        .score(assemble_trainer_features(encoded))
        .drop("save_id", "features")
    )
    return scored.withColumn(
        "employment_label", employment_status(F.col("predicted_class"))
    )


def score_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved nine-feature model's prediction for every batch row it can score."""
    records = BatchFolder(spark, data_dir).numbered_records()
    return score_records(records, load_models(spark, data_dir)).select(
        "model_id",
        "file_name",
        "line_no",
        "predicted_class",
        "employed_probability",
        "employment_label",
    )


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and confusion matrix counts per saved nine-feature model and batch file."""
    folder = BatchFolder(spark, data_dir)
    predicted = F.col("predicted_class")
    label = F.col("label")
    counts = (
        score_records(folder.rows(), load_models(spark, data_dir))
        .filter(label.isNotNull())
        .groupBy("model_id", "file_id")
        .agg(
            *accuracy_aggregates(),
            F.count_if((predicted == 1) & (label == 1)).alias("true_employed"),
            F.count_if((predicted == 0) & (label == 0)).alias("true_unemployed"),
            F.count_if((predicted == 1) & (label == 0)).alias("false_employed"),
            F.count_if((predicted == 0) & (label == 1)).alias("false_unemployed"),
            F.count_if(predicted > 1).alias("predicted_other"),
        )
    )
    count_columns = counts.drop("model_id", "file_id", "correct_rows").columns
    with_file_names = folder.names().join(counts, "file_id")
    return with_file_names.select("model_id", "file_name", *count_columns, accuracy())


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the servable models by accuracy on all labelled batch rows."""
    models = load_models(spark, data_dir)
    usable = models.usable(REQUEST_LAYOUT)
    encoded = encode_as_requests(BatchFolder(spark, data_dir).records()).select(
        "features", "label"
    )
    scored = models.scorer(usable).score_with_each(encoded)

    def recall(label: int) -> Column:
        is_correct = F.col("predicted_class") == label
        return F.avg(F.when(F.col("label") == label, is_correct.cast("int")))

    metrics = scored.groupBy("save_id").agg(
        *accuracy_aggregates(),
        recall(1).alias("employed_recall"),
        recall(0).alias("unemployed_recall"),
    )
    leaderboard = materialize(
        usable.join(metrics, "save_id", "left").fillna(
            0, ["scored_rows", "correct_rows"]
        )
    )
    tie_counts = leaderboard.groupBy("correct_rows").count()
    running_counts = add_running_totals(
        tie_counts, [], [F.desc("correct_rows")], {"as_good": "count"}
    )
    return leaderboard.join(running_counts, "correct_rows").select(
        "model_id",
        "scored_rows",
        "correct_rows",
        accuracy(),
        "employed_recall",
        "unemployed_recall",
        (F.col("as_good") - F.col("count") + 1).cast("int").alias("accuracy_rank"),
    )


def model_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable model's feature importances, normalised to sum to 1.

    These reveal forests that rely on gender or age, or that overfit their batch's tool lists. A
    forest with no splits, such as one fitted on a single-class batch, has all-zero importances.
    """
    models = load_models(spark, data_dir)

    def explode_features(layout: FeatureLayout) -> DataFrame:
        names = F.posexplode(F.lit(list(layout.names))).alias(
            "feature_index", "feature_name"
        )
        return models.usable(layout).select("*", names)

    features = explode_features(TRAINER_LAYOUT).unionByName(
        explode_features(REQUEST_LAYOUT)
    )
    importances = feature_importances(
        models.nodes.join(features, "save_id", "left_semi")
    )
    return (
        features.join(importances, ["save_id", "feature_index"], "left")
        .fillna(0, ["split_count", "importance"])
        .select(
            "model_id", "feature_index", "feature_name", "split_count", "importance"
        )
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unseen categories and affected rows per saved nine-feature model, batch file and field.

    Scoring skips these rows, so the report shows each model's coverage of a new batch.
    """
    folder = BatchFolder(spark, data_dir)
    models = load_models(spark, data_dir)
    usable = models.usable(TRAINER_LAYOUT)
    field_keys = ["file_id", "field_name"]
    value_keys = ["field_name", "field_value"]
    counts = materialize(count_categories(folder.rows(), ["file_id"]))
    known_values = explode_category_lists(
        models.categories.join(usable, "save_id")
    ).select("model_id", *value_keys)

    def count_aggregates(prefix: str) -> tuple[Column, Column]:
        return F.sum("value_count").alias(f"{prefix}_rows"), F.count("*").alias(
            f"{prefix}_values"
        )

    seen_counts = (
        lookup_join(counts, known_values, value_keys)
        .groupBy("model_id", *field_keys)
        .agg(*count_aggregates("seen"))
    )
    non_empty_counts = counts.groupBy(*field_keys).agg(*count_aggregates("filled"))
    file_fields = _explode_category_fields(folder.names()).join(
        non_empty_counts, field_keys, "left"
    )
    return (
        lookup_join(
            file_fields,
            _explode_category_fields(usable.select("model_id")),
            ["field_name"],
        )
        .join(seen_counts, ["model_id", *field_keys], "left")
        .fillna(0)
        .select(
            "model_id",
            "file_name",
            "field_name",
            "filled_rows",
            (F.col("filled_rows") - F.col("seen_rows")).alias("unseen_rows"),
            (F.col("filled_values") - F.col("seen_values")).alias("unseen_values"),
        )
    )


def _explode_category_fields(df: DataFrame) -> DataFrame:
    return df.withColumn("field_name", F.explode(F.lit(list(CATEGORY_CELLS))))
