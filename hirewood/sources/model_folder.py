"""Model storage: the `saved_models`, `model_nodes` and `model_categories` tables.

Writes are append-only. The latest saved version of a model supersedes earlier ones for all
readers, so a running service never sees a partially replaced model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.clock import utc_now
from hirewood.operators.registry import SavedModels
from hirewood.operators.training import new_save_id
from hirewood.schemas import TABLES
from hirewood.sources.folders import read_or_empty
from hirewood.sources.mllib_models import has_mllib_models, read_mllib_models
from hirewood.sources.tables import table_path


def load_models(spark: SparkSession, folder: str) -> SavedModels:
    """Load the model versions currently in `folder`, or an empty result if there are none.

    Includes MLlib forests saved there, each in its own directory. Corrupt tree files are
    skipped, which invalidates only the models they contain.
    """

    def read_model_table(name: str, **options: bool) -> DataFrame:
        return read_or_empty(spark, table_path(folder, name), TABLES[name], **options)

    nodes = read_model_table("model_nodes", ignoreCorruptFiles=True)
    categories = read_model_table("model_categories", ignoreCorruptFiles=True)
    models = SavedModels(read_model_table("saved_models"), nodes, categories)
    if has_mllib_models(spark, folder):
        return models.union(read_mllib_models(spark, folder))
    return models


def save_models(models: SavedModels, folder: str) -> None:
    """Append models, writing `saved_models` last so an interrupted run exposes no partial model."""
    tables = {
        "model_nodes": models.nodes,
        "model_categories": models.categories,
        "saved_models": models.saves,
    }
    for name, df in tables.items():
        df.write.mode("append").parquet(table_path(folder, name))


def retire_models(model_names_df: DataFrame, folder: str) -> None:
    """Retire each `model_name` by appending a tombstone version with no metadata or trees."""
    model_names_df.select(
        new_save_id(F.col("model_name")),
        "model_name",
        utc_now().alias("saved_at"),
        F.lit(None).cast("string").alias("metadata_json"),
    ).write.mode("append").parquet(table_path(folder, "saved_models"))
