"""Import and export of MLlib random forests, each stored in a directory named after the model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.clock import to_utc
from hirewood.functions.names import unescape_path
from hirewood.operators.forest_gain import with_gains
from hirewood.operators.forest_mllib import nodes_from_mllib
from hirewood.operators.registry import SavedModels
from hirewood.schemas import TABLES
from hirewood.sources.batch_folder import stored_name
from hirewood.sources.folders import has_glob_match
from hirewood.workspace import empty_frame

_TREE_CLASS = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"

# Partitioned writes name their directories `column=value`, so match both layouts.
_METADATA_GLOB = "*/{metadata,content=metadata}/part-*"
_TREE_FILES = "*/{data,content=data}/part-*"

# The subset of MLlib's tree schema required for scoring.
_TREE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


def has_mllib_models(spark: SparkSession, folder: str) -> bool:
    return has_glob_match(spark, f"{folder}/{_METADATA_GLOB}")


def read_mllib_models(spark: SparkSession, folder: str) -> SavedModels:
    """Read the MLlib forests under `folder`, one saved model per directory.

    All models are read as tables in a single job. Corrupt files are skipped, so a damaged
    directory is reported by the registry instead of failing the load.
    """
    model_dir = F.element_at(
        F.split(unescape_path(F.col("_metadata.file_path")), "/"), -3
    )
    model_name = F.regexp_replace(model_dir, r"\Amodel=", "")
    metadata_glob = f"{folder}/{_METADATA_GLOB}"
    tree_glob = f"{folder}/{_TREE_FILES}"
    reader = spark.read.option("ignoreCorruptFiles", True)
    metadata_df = reader.text(metadata_glob, wholetext=True).select(model_name, "value")
    if has_glob_match(spark, tree_glob):
        paths = [metadata_glob, tree_glob]
        nodes = nodes_from_mllib(
            reader.schema(_TREE_DATA_SCHEMA).parquet(tree_glob), F.xxhash64(model_name)
        )
    else:
        paths = [metadata_glob]
        nodes = empty_frame(spark, TABLES["model_nodes"])
    saves = (
        spark.read.load(paths, "binaryFile")
        .groupBy(
            F.xxhash64(model_name).alias("save_id"), model_name.alias("model_name")
        )
        .agg(to_utc(F.max("modificationTime")).alias("saved_at"))
        .join(metadata_df.toDF("model_name", "metadata_json"), "model_name", "left")
    )
    return SavedModels(saves, nodes, empty_frame(spark, TABLES["model_categories"]))


def write_model_directories(models: SavedModels, folder: str) -> None:
    """Bulk-export the current version of each model to its own directory in a new `folder`.

    Each model can then be deployed or removed independently. This format omits category lists.
    """
    current_df = models.registry.select(
        "save_id", stored_name(F.col("model_name")).alias("model")
    )
    nodes = with_gains(models.nodes.join(current_df, "save_id", "left_semi")).join(
        current_df, "save_id"
    )
    trees_df = nodes.select(
        "model", F.col("tree_no").alias("treeID"), _node_data_struct()
    )
    trees_df.withColumn("content", F.lit("data")).write.partitionBy(
        "model", "content"
    ).parquet(folder)
    metadata_df = models.saves.join(current_df, "save_id").select(
        "model", "metadata_json"
    )
    writer = metadata_df.withColumn("content", F.lit("metadata")).write.mode("append")
    writer.partitionBy("model", "content").text(folder)


def write_mllib_model(models: SavedModels, model_id: int, path: str) -> None:
    """Write a model to the new directory `path`, for `RandomForestClassificationModel.load`.

    MLlib requires contiguous node IDs per tree, parents first, which both trainers produce.
    """
    is_current = F.col("save_id") == models.current(model_id).save_id
    nodes = models.nodes.filter(is_current)
    tree_id = F.col("tree_no").alias("treeID")
    tree_metadata = F.struct(
        F.lit(_TREE_CLASS).alias("class"),
        F.unix_millis(F.current_timestamp()).alias("timestamp"),
        F.lit(nodes.sparkSession.version).alias("sparkVersion"),
        F.format_string("tree_%d", "tree_no").alias("uid"),
        F.struct().alias("paramMap"),
        F.struct().alias("defaultParamMap"),
    )
    with_gains(nodes).select(tree_id, _node_data_struct()).write.parquet(f"{path}/data")
    nodes.filter(F.col("node_no") == 0).select(
        tree_id, F.to_json(tree_metadata).alias("metadata"), F.lit(1.0).alias("weights")
    ).write.parquet(f"{path}/treesMetadata")
    _to_metadata_line(models.saves.filter(is_current)).write.text(f"{path}/metadata")


def _to_metadata_line(saved_model_df: DataFrame) -> DataFrame:
    return saved_model_df.select(F.translate("metadata_json", "\r\n", "  "))


def _node_data_struct() -> Column:
    stats = F.col("class_stats")
    split = F.struct(
        F.col("feature_index").alias("featureIndex"),
        F.col("split_values").alias("leftCategoriesOrThreshold"),
        F.col("num_categories").alias("numCategories"),
    )
    # Row counts aren't stored, so use the weight instead. MLlib marks leaves with a gain of -1.
    return F.struct(
        F.col("node_no").alias("id"),
        (F.array_position(stats, F.array_max(stats)) - 1.0).alias("prediction"),
        "impurity",
        stats.alias("impurityStats"),
        F.round("weight").cast("bigint").alias("rawCount"),
        F.coalesce("gain", F.lit(-1.0)).alias("gain"),
        F.col("left_child").alias("leftChild"),
        F.col("right_child").alias("rightChild"),
        split.alias("split"),
    ).alias("nodeData")
