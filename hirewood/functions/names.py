"""Naming conventions for batch files, models and predicted classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A model name is this prefix plus the model id. The service returns one of the three statuses.
MODEL_PREFIX = "rf_employment_model_"
EMPLOYED = "Employed"
UNEMPLOYED = "Unemployed"
OTHER = "Other"

# Reports group every non-numeric `model_ref` under this id.
NO_MODEL_ID = -1

_MODEL_ID_PATTERN = "[1-9][0-9]{0,17}"


def batch_file_name(batch_no: Column) -> Column:
    return F.concat(F.lit("output"), batch_no.cast("string"), F.lit(".csv"))


def extract_batch_no(file_name: Column) -> Column:
    """Extract the batch number from a name in `batch_file_name` format; null otherwise."""
    return _extract_number(file_name, r"output([0-9]{1,9})\.csv").cast("int")


def is_batch_file(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def unescape_path(path: Column) -> Column:
    """Percent-decode a file URI or partition directory name, preserving plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def model_name(model_id: Column) -> Column:
    return F.concat(F.lit(MODEL_PREFIX), model_id.cast("string"))


def extract_model_id(name: Column) -> Column:
    """Extract the model id from a name in `model_name` format; null otherwise."""
    return _extract_number(name, f"{MODEL_PREFIX}({_MODEL_ID_PATTERN})")


def parse_canonical_model_id(text: Column) -> Column:
    """Parse a model id in canonical form. Models are looked up by name, so `03` returns null."""
    return _extract_number(text, f"({_MODEL_ID_PATTERN})")


def parse_logged_model_id(model_ref: Column) -> Column:
    """Parse a history entry's model id. Recaps compare ids numerically, so `03` is model 3."""
    return _extract_number(model_ref, "([0-9]{1,18})")


def coalesce_model_id(model_id: Column) -> Column:
    return F.coalesce(model_id, F.lit(NO_MODEL_ID))


def reporting_model_id() -> Column:
    """Return the `model_id` that reports use to group history entries."""
    return coalesce_model_id(parse_logged_model_id(F.col("model_ref"))).alias(
        "model_id"
    )


def employment_status(predicted_class: Column) -> Column:
    """Map a predicted class to its employment status label."""
    return (
        F.when(predicted_class == 1, EMPLOYED)
        .when(predicted_class == 0, UNEMPLOYED)
        .otherwise(OTHER)
    )


def status_counts() -> list[Column]:
    """Return the `employed_count` and `unemployed_count` aggregates, ignoring other statuses."""
    status = F.col("employment_status")
    return [
        F.count_if(status == EMPLOYED).alias("employed_count"),
        F.count_if(status == UNEMPLOYED).alias("unemployed_count"),
    ]


def _extract_number(text: Column, pattern: str) -> Column:
    digits = F.regexp_extract(text, rf"\A{pattern}\z", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")
