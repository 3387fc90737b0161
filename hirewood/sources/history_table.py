"""Read and write the prediction history, an append-only Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.names import parse_logged_model_id
from hirewood.sources.folders import read_or_empty
from hirewood.sources.sinks import append_if_absent
from hirewood.workspace import empty_frame

SCHEMA = (
    "entry_id bigint, request_id bigint, list_pos int, logged_at timestamp_ntz, "
    "model_ref string, model_id bigint, input_data string, employment_status string, "
    "history_pos bigint"
)

# Imported entries are keyed by `entry_id`; answers are keyed by `request_id` and `list_pos`.
KEY = ["entry_id", "request_id", "list_pos"]
ORDER = ["logged_at", *KEY]


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, SCHEMA).drop("epoch")


def log_answers(answers: DataFrame, path: str) -> None:
    """Append one entry for each `ok` answer that isn't in the history yet.

    The `history_pos` column is also stored, if present.
    """
    entries = answers.filter(F.col("outcome") == "ok").select(
        "request_id",
        "list_pos",
        F.col("received_at").alias("logged_at"),
        F.col("model_id").cast("string").alias("model_ref"),
        "model_id",
        F.col("body").alias("input_data"),
        "employment_status",
        *(name for name in answers.columns if name == "history_pos"),
    )
    append_if_absent(_conform_to_schema(entries), path, KEY, "logged_at")


def import_entries(prediction_history: DataFrame, path: str) -> None:
    """Append the rows of a `prediction_history` table that aren't in the history yet."""
    append_if_absent(to_history_entries(prediction_history), path, KEY, "logged_at")


def to_history_entries(prediction_history: DataFrame) -> DataFrame:
    """Convert the rows of a `prediction_history` table to this table's schema."""
    return _conform_to_schema(
        prediction_history.withColumn(
            "model_id", parse_logged_model_id(F.col("model_ref"))
        )
    )


def _conform_to_schema(entries: DataFrame) -> DataFrame:
    return empty_frame(entries.sparkSession, SCHEMA).unionByName(
        entries, allowMissingColumns=True
    )
