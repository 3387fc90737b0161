"""Training jobs that fit one forest per batch file, or one model over all files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.names import employment_status
from hirewood.operators.categories import apply_indexes, default_index_struct
from hirewood.operators.exact_tree import fit_exact_tree
from hirewood.operators.features import encode_as_requests, prepare_records
from hirewood.operators.forest_mllib import fit_large_forest
from hirewood.operators.forest_rule import ForestSettings
from hirewood.operators.forest_score import accuracy, accuracy_aggregates
from hirewood.operators.ordering import add_row_numbers
from hirewood.operators.registry import SHARED_INDEX, SOURCE_FILE, SavedModels
from hirewood.operators.training import (
    build_save_metadata,
    fit_batches,
    new_save_id,
    score_batches,
    score_first_lines,
    assemble_trainer_features,
)
from hirewood.plans.batch_files import PREVIEW_ROWS
from hirewood.plans.features import build_pooled_indexes
from hirewood.plans.models import match_models, score_records
from hirewood.schemas import REQUEST_LAYOUT, TABLES, TRAINER_LAYOUT, FeatureLayout
from hirewood.sources.batch_folder import BatchFolder, assign_model_numbers
from hirewood.sources.model_folder import load_models, save_models
from hirewood.workspace import empty_frame, job_folder, materialize

# Pooled forests hold out every fifth line of each file for testing and train on the rest.
HOLDOUT_INTERVAL = 5

_HOLDOUT_SCHEMA = "file_name string, line_no bigint, label int, employed_probability double, predicted_class int"


def train_folder(
    spark: SparkSession,
    batch_folder: str,
    model_folder: str,
    layout: FeatureLayout = TRAINER_LAYOUT,
    settings: ForestSettings = ForestSettings(),
    existing: SavedModels | None = None,
) -> DataFrame:
    """Fit a forest on each batch file, save it by model number, and return a per-file report.

    Files that cannot be fitted are skipped but still consume a model number. Only models fitted
    with `REQUEST_LAYOUT` can be served. If `existing` is given, a file is excluded when its model
    is complete, up to date and was trained on that file; the other files get a `decision` column.
    """
    folder = BatchFolder(spark, batch_folder)
    files = assign_model_numbers(folder.files())
    if existing is not None:
        outdated = match_models(files, existing, by_source=True).filter(
            "decision != 'keep'"
        )
        files = outdated.drop("model_name", "save_id")
    fitted = fit_batches(folder.listed(files), folder.rows(), layout, settings)
    save_models(
        fitted.as_models("model_no", F.col("file_name").alias(SOURCE_FILE)),
        model_folder,
    )
    report = folder.with_header_faults(fitted.report("model_no"))
    report = report.drop("file_id", "modified_at", "row_count")
    if existing is None:
        return report
    return report.withColumn(
        "decision", F.expr("if(status = 'ready', decision, 'skip')")
    )


def train_batch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one forest per batch file, and report its training accuracy."""
    return train_folder(spark, data_dir, job_folder(spark, "models"))


def retrain_outdated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on only the files whose saved model is missing, invalid or stale."""
    existing = load_models(spark, data_dir)
    return train_folder(spark, data_dir, job_folder(spark, "models"), existing=existing)


def batch_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training row with the forest fitted on its file."""
    folder = BatchFolder(spark, data_dir)
    records = folder.numbered_records()
    forests = _fit_forest_per_file(folder)
    return _predictions_with_class_names(
        score_batches(records, forests, "file_name", "line_no")
    )


def preview_predictions(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `rows` rows of `batch_model_predictions` per file, as a spot check."""
    folder = BatchFolder(spark, data_dir)
    records = folder.numbered_records()
    forests = _fit_forest_per_file(folder)
    return _predictions_with_class_names(
        score_first_lines(records, forests, "file_name", rows)
    )


def next_batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each file's forest on the next trainable file by modification time.

    Training accuracy is overly optimistic, as most tool lists occur only once. Test rows with a
    category unseen in the training file cannot be encoded and aren't scored.
    """
    folder = BatchFolder(spark, data_dir)
    fitted = fit_batches(folder.listed(folder.files()), folder.rows())
    train_files = add_row_numbers(
        fitted.ready, [], ["modified_at", "file_name"], "place"
    )
    test_files = train_files.select(
        (F.col("place") - 1).alias("place"),
        "file_id",
        F.col("file_name").alias("test_file"),
        F.col("training_rows").alias("test_rows"),
    )
    pairs = materialize(train_files.drop("file_id").join(test_files, "place"))
    scored = score_batches(
        folder.rows(), fitted.forests.join(pairs, "save_id"), "file_id"
    )
    test_metrics = scored.groupBy("file_id").agg(*accuracy_aggregates())
    return pairs.join(test_metrics, "file_id", "left").select(
        F.col("file_name").alias("train_file"),
        "test_file",
        "training_rows",
        "test_rows",
        F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"),
        F.col("accuracy").alias("train_accuracy"),
        accuracy().alias("test_accuracy"),
    )


def train_pooled(
    records: DataFrame,
    model_folder: str,
    model_id: int = 1,
    layout: FeatureLayout = TRAINER_LAYOUT,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit one forest on numbered batch records, save it, and score the holdout rows.

    Scoring uses the model reloaded from `model_folder`. If there are no training rows, no model is
    saved and the result is empty.
    """
    spark = records.sparkSession
    save_id = new_save_id(F.lit(model_id))
    if layout == TRAINER_LAYOUT:
        encoded, vocabularies = _index_pooled(records, settings.max_bins)
        categories = vocabularies.select(save_id, "field_name", "known_values")
        extra_metadata = [F.lit(settings.max_bins - 1).alias(SHARED_INDEX)]
    else:
        encoded = encode_as_requests(records)
        extra_metadata = []
        categories = empty_frame(spark, TABLES["model_categories"])

    is_holdout = F.col("line_no") % HOLDOUT_INTERVAL == 0
    training_rows = materialize(encoded.filter(~is_holdout))
    if training_rows.isEmpty():
        return empty_frame(spark, _HOLDOUT_SCHEMA)
    nodes = fit_large_forest(training_rows, save_id, layout, settings)
    save_id_df = spark.range(1).select(save_id)
    metadata = build_save_metadata(
        save_id_df, F.lit(model_id), layout, settings, *extra_metadata
    )
    save_models(SavedModels(metadata, nodes, categories), model_folder)
    loaded_model = load_models(spark, model_folder).only(model_id)
    if layout == TRAINER_LAYOUT:
        scored = score_records(records.filter(is_holdout), loaded_model).dropna(
            subset=["label"]
        )
    else:
        scored = loaded_model.score(model_id, encoded.filter(is_holdout), layout)
    return _select_predictions(scored)


def train_pooled_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one nine-feature forest over all batch files and return its holdout predictions."""
    records = BatchFolder(spark, data_dir).numbered_records()
    return train_pooled(records, job_folder(spark, "pooled-model"))


def train_serving_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of one forest fitted over all batch files on the request features."""
    records = BatchFolder(spark, data_dir).numbered_records()
    return train_pooled(
        records, job_folder(spark, "serving-model"), layout=REQUEST_LAYOUT
    )


def grow_reproducible_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one deterministic decision tree over all batch files as an interpretable baseline."""
    return fit_exact_tree(encode_as_requests(BatchFolder(spark, data_dir).records()))


def _fit_forest_per_file(folder: BatchFolder) -> DataFrame:
    fitted = fit_batches(folder.listed(), folder.rows())
    return fitted.forests.join(fitted.ready, "save_id")


def _index_pooled(records: DataFrame, max_bins: int) -> tuple[DataFrame, DataFrame]:
    """Return the training rows encoded with the pooled indexes, and each field's `known_values`."""
    # A vocabulary holds one value per bin and omits the rarer values that share the last bin.
    indexes = build_pooled_indexes(records, max_bins).filter(
        F.col("frequency_rank") < max_bins
    )
    valid_records = prepare_records(records).filter("kept")
    indexed = apply_indexes(
        valid_records, indexes, [], unlisted=default_index_struct(max_bins - 1)
    )
    entries = F.sort_array(F.collect_list(F.struct("category_index", "field_value")))
    vocabularies = indexes.groupBy("field_name").agg(
        entries["field_value"].alias("known_values")
    )
    return assemble_trainer_features(indexed), vocabularies


def _select_predictions(scored: DataFrame) -> DataFrame:
    predicted = (
        (F.col("employed_probability") > 0.5).cast("int").alias("predicted_class")
    )
    return scored.select(
        "file_name", "line_no", "label", "employed_probability", predicted
    )


def _predictions_with_class_names(scored: DataFrame) -> DataFrame:
    class_name = employment_status(F.col("predicted_class"))
    return _select_predictions(scored).withColumn("employment_label", class_name)
