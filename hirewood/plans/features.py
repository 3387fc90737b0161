"""Feature preparation steps for the batch files, with reports on the rows they drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.features import pack_features, unpack_features
from hirewood.limits import get_task_count
from hirewood.operators.categories import (
    count_categories,
    rank_categories,
    rank_categories_per_batch,
)
from hirewood.operators.features import (
    check_fit,
    count_classes,
    encode_as_requests,
    prepare_records,
)
from hirewood.operators.forest_mllib import feature_vector
from hirewood.operators.forest_rule import ForestSettings
from hirewood.operators.training import (
    build_indexed_rows,
    assemble_trainer_features,
    build_weighted_rows,
)
from hirewood.schemas import (
    CATEGORY_INDEXES,
    NUMBER_CELLS,
    REQUEST_LAYOUT,
    TRAINER_LAYOUT,
)
from hirewood.sources.batch_folder import BatchFolder

DROP_CAUSES = ("missing_category", "missing_number", "bad_label")

# The percentile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category values by frequency per batch file and field, breaking ties by value."""
    folder = BatchFolder(spark, data_dir)
    counts = count_categories(folder.rows(), ["file_id"])
    ranked = rank_categories_per_batch(folder.listed(), counts)
    index = F.col("category_index").cast("int")
    return ranked.select("file_name", "field_name", "field_value", "value_count", index)


def build_pooled_indexes(
    records: DataFrame, max_bins: int = ForestSettings.max_bins
) -> DataFrame:
    """Build one category index per field over all `records`; overflow values share the last bin."""
    ranked = rank_categories(count_categories(records, []), [])
    return ranked.withColumnRenamed("category_index", "frequency_rank").withColumn(
        "category_index", F.least("frequency_rank", F.lit(max_bins - 1)).cast("int")
    )


def pooled_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category indexes pooled over all batch files, capped at the forest's bin limit."""
    return build_pooled_indexes(BatchFolder(spark, data_dir).records())


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine training features and the label of each complete row, indexed per file."""
    folder = BatchFolder(spark, data_dir)
    indexed = build_indexed_rows(folder.listed(), folder.numbered_rows())
    return indexed.select("file_name", "line_no", *TRAINER_LAYOUT.names, "label")


def build_training_vectors(features: DataFrame) -> DataFrame:
    """Assemble the output of `training_features` into MLlib vectors with categorical metadata."""
    max_indexes = features.agg(*map(F.max, CATEGORY_INDEXES)).first()
    slots = zip(TRAINER_LAYOUT.category_slots, max_indexes, strict=True)
    arities = {slot: (index or 0) + 1 for slot, index in slots}
    vector = feature_vector(pack_features(TRAINER_LAYOUT), TRAINER_LAYOUT, arities)
    return features.select("*", vector).drop(*TRAINER_LAYOUT.names)


def dropped_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept for training and the rows dropped, by first cause, per batch file."""
    folder = BatchFolder(spark, data_dir)
    is_trainable = F.col("kept")
    counts = (
        prepare_records(folder.rows())
        .groupBy("file_id")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(F.col("drop_cause") == cause).alias(cause)
                for cause in DROP_CAUSES
            ),
            F.count_if(is_trainable).alias("kept_rows"),
            F.count_if(is_trainable & F.col("age_defaulted")).alias("age_defaulted"),
        )
    )
    return folder.names().join(counts, "file_id", "left").drop("file_id").fillna(0)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count and balanced class weight per batch file and label."""
    folder = BatchFolder(spark, data_dir)
    weights = count_classes(prepare_records(folder.rows()).filter("kept"), ["file_id"])
    return folder.names().join(weights, "file_id").drop("file_id")


def weighted_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature array, label and class weight of each training row."""
    folder = BatchFolder(spark, data_dir)
    weighted = build_weighted_rows(folder.listed(), folder.numbered_rows())
    assembled = assemble_trainer_features(weighted)
    return assembled.select(
        "file_name", "line_no", "features", "label", "class_count", "weight"
    )


def batch_fit_check(
    spark: SparkSession, data_dir: str, max_bins: int = ForestSettings.max_bins
) -> DataFrame:
    """Report whether a forest can be fitted on each batch file, with the reason if it cannot."""
    folder = BatchFolder(spark, data_dir)
    report = check_fit(
        folder.names(), prepare_records(folder.rows()), "file_id", max_bins
    )
    return report.drop("file_id", "employed_rows")


def serving_features_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled batch rows as the twelve serving features to avoid training-serving skew."""
    encoded = encode_as_requests(BatchFolder(spark, data_dir).numbered_records())
    return encoded.select(
        "file_name", "line_no", *unpack_features(REQUEST_LAYOUT), "label"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the four numeric features over all training rows."""
    quantiles = F.expr(
        f"array({', '.join(f'{percent / 100}D' for percent in range(1, 100))})"
    )
    training_rows = prepare_records(BatchFolder(spark, data_dir).records()).filter(
        "kept"
    )
    # Each task emits one sketch per feature, so a fixed partition count bounds the sketch count.
    return (
        training_rows.select(*NUMBER_CELLS)
        .repartition(get_task_count(spark))
        .unpivot([], list(NUMBER_CELLS), "feature_name", "value")
        .groupBy("feature_name")
        .agg(
            F.percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("values"),
            F.count("*").alias("row_count"),
        )
        .select(
            "feature_name",
            F.posexplode("values").alias("percentile_no", "approx_value"),
            "row_count",
        )
        .withColumn("percentile_no", F.col("percentile_no") + 1)
    )
