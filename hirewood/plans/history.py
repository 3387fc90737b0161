"""Store, export and summarise the prediction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.features import FLAGS
from hirewood.functions.names import (
    EMPLOYED,
    UNEMPLOYED,
    reporting_model_id,
    status_counts,
    parse_canonical_model_id,
)
from hirewood.operators.answers import ModelService
from hirewood.operators.joins import lookup_join
from hirewood.operators.ordering import add_row_numbers, add_running_totals
from hirewood.operators.requests import parse_bodies
from hirewood.plans.serving import REPLAY_ORDER, replay_service, serve
from hirewood.sources import history_table
from hirewood.sources.model_folder import load_models
from hirewood.sources.request_log import read_requests
from hirewood.sources.tables import read_table, repartition_small_scan
from hirewood.workspace import job_folder, materialize

EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Columns returned for each entry in a `/history` response.
_RESPONSE_COLUMNS = ["model_id", "input_data", "employment_status"]


def export_entries(history: DataFrame, output_dir: str) -> DataFrame:
    """Write history entries as JSON records to a new `output_dir` and return them.

    Each record includes a 1-based `history_pos` so that readers can restore the log order.
    """
    numbered = add_row_numbers(
        history.drop("history_pos"), [], history_table.ORDER, "history_pos"
    )
    numbered.write.option("timestampNTZFormat", EXPORT_TIME_FORMAT).json(output_dir)
    return numbered


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the full prediction history, numbered in log order."""
    history = history_table.to_history_entries(
        read_table(spark, data_dir, "prediction_history")
    )
    return export_entries(history, job_folder(spark, "history-export")).select(
        "entry_id",
        "history_pos",
        "logged_at",
        "model_ref",
        "model_id",
        "input_data",
        "employment_status",
    )


def write_history_response(
    spark: SparkSession, service_dir: str, request_id: int, output_dir: str
) -> DataFrame:
    """Write the full response for one `/history` call to a new `output_dir` and return it.

    `service_dir` is the output directory of `replay_service`. Entries are written as JSON records
    and appear in log order when the files are read in name order.
    """
    calls = spark.read.parquet(f"{service_dir}/responses").filter(
        F.col("route") == "history"
    )
    call = calls.filter(F.col("request_id") == request_id).first()
    if call is None:
        raise LookupError(f"Request {request_id} is no call for the history.")
    history = history_table.read_history(spark, f"{service_dir}/history")
    entries = history.filter(F.col("history_pos") <= call.history_size).orderBy(
        "history_pos"
    )
    entries.select(*_RESPONSE_COLUMNS).write.json(output_dir)
    return entries.select("history_pos", *_RESPONSE_COLUMNS)


def serve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served history entry with the first `/history` call that received it.

    Responses are cumulative, so a call's full response is every entry up to its `history_size`. A
    call that receives no new entries has one placeholder row with `history_pos` 0.
    """
    service_dir = job_folder(spark, "service")
    responses = replay_service(
        read_requests(spark, data_dir), load_models(spark, data_dir), service_dir
    )
    calls = responses.filter(F.col("route") == "history")
    first_request_id = F.min(F.struct(*REPLAY_ORDER))["request_id"].alias("request_id")
    first_calls = materialize(
        calls.filter("history_size > 0").groupBy("history_size").agg(first_request_id)
    )
    history = history_table.read_history(spark, f"{service_dir}/history")
    entries = history.select("history_pos", *_RESPONSE_COLUMNS)

    # A reverse running count gives each entry the `call_no` of the first call that received it.
    markers = first_calls.withColumns(
        {"history_pos": F.col("history_size"), "calls": F.lit(1)}
    )
    merged = markers.unionByName(
        entries.withColumn("calls", F.lit(0)), allowMissingColumns=True
    )
    reverse_order = [F.desc("history_pos"), F.desc("calls")]
    timeline = materialize(
        add_running_totals(merged, [], reverse_order, {"call_no": "calls"})
    )
    call_lookup = timeline.filter("calls = 1").select("call_no", *first_calls.columns)
    matched = lookup_join(
        timeline.filter("calls = 0").drop(*first_calls.columns),
        call_lookup,
        ["call_no"],
    )
    call_keys = ["request_id", "history_size"]
    placeholders = calls.join(first_calls, call_keys, "left_anti").select(
        *call_keys, F.lit(0).alias("history_pos")
    )
    return matched.select(*call_keys, *entries.columns).unionByName(
        placeholders, allowMissingColumns=True
    )


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge predictions for the request log into the history and return before/after counts."""
    history_dir = job_folder(spark, "history")
    history_table.import_entries(
        read_table(spark, data_dir, "prediction_history"), history_dir
    )
    serve(read_requests(spark, data_dir), load_models(spark, data_dir), history_dir)
    return (
        history_table.read_history(spark, history_dir)
        .groupBy("model_ref", "employment_status")
        .agg(
            F.count("entry_id").alias("entries_before"),
            F.count("request_id").alias("entries_added"),
            F.count("*").alias("entries_after"),
        )
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each logged request with the latest version of its model and flag any changes."""
    requests = _read_entries(spark, data_dir).select(
        "entry_id",
        "model_ref",
        F.col("employment_status").alias("old_status"),
        parse_canonical_model_id(F.col("model_ref")).alias("model_id"),
        "features",
    )
    predictions = ModelService(load_models(spark, data_dir)).answer(requests)
    status = F.col("employment_status")
    return predictions.select(
        "entry_id",
        "model_ref",
        "old_status",
        "outcome",
        status.alias("new_status"),
        (status != F.col("old_status")).alias("changed"),
    )


def history_recap_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's prediction counts by status and its first and last log timestamps."""
    is_other = ~F.col("employment_status").isin(EMPLOYED, UNEMPLOYED)
    return (
        read_table(spark, data_dir, "prediction_history")
        .groupBy(reporting_model_id())
        .agg(
            *status_counts(),
            F.count_if(is_other).alias("other_count"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
    )


def history_outcomes_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's prediction counts and Employed rate by age, gender and other flags."""
    count_columns = ["entry_count", "employed_count", "unemployed_count"]
    binary_count = F.col("employed_count") + F.col("unemployed_count")
    return (
        _read_entries(spark, data_dir)
        .filter(F.col("json_error").isNull())
        .groupBy(
            reporting_model_id(), *(F.col("flags")[flag].alias(flag) for flag in FLAGS)
        )
        .agg(F.count("*").alias("entry_count"), *status_counts())
        .unpivot(["model_id", *count_columns], list(FLAGS), "flag_name", "flag_value")
        .groupBy("model_id", "flag_name", "flag_value")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("employed_share", F.try_divide("employed_count", binary_count))
    )


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = repartition_small_scan(
        read_table(spark, data_dir, "prediction_history"), "entry_id"
    )
    return parse_bodies(entries, "input_data")
