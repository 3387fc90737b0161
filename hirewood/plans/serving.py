"""Batch scoring service over a request table. See `streaming.service` for the streaming version."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewood.functions.names import (
    EMPLOYED,
    OTHER,
    UNEMPLOYED,
    model_name,
    coalesce_model_id,
)
from hirewood.operators.agreement import count_agreement
from hirewood.operators.answers import (
    ModelService,
    score_matched_requests,
    score_with_trainer_models,
    compute_recap_counts,
)
from hirewood.operators.joins import lookup_join
from hirewood.operators.ordering import add_running_totals
from hirewood.operators.registry import SavedModels
from hirewood.operators.requests import (
    SCORING_ROUTES,
    explode_model_calls,
    parse_requests,
)
from hirewood.operators.responses import (
    group_answers_by_request,
    model_list_json,
    with_responses,
)
from hirewood.schemas import REQUEST_LAYOUT
from hirewood.sources.history_table import to_history_entries, log_answers
from hirewood.sources.model_folder import load_models
from hirewood.sources.request_log import read_requests
from hirewood.sources.sinks import append_if_absent
from hirewood.sources.tables import read_table
from hirewood.workspace import job_folder, materialize, materialize_partitioned

REPLAY_ORDER = ["received_at", "request_id"]
RECAP_COUNTS = ["employed_count", "unemployed_count"]


def answer_requests(
    requests: DataFrame, models: SavedModels, *routes: str
) -> DataFrame:
    """Score requests on `routes` (both scoring routes by default), one row per model call."""
    calls = explode_model_calls(parse_requests(requests, *(routes or SCORING_ROUTES)))
    return ModelService(models).answer(calls)


def serve(
    requests: DataFrame, models: SavedModels, history: str, *routes: str
) -> DataFrame:
    """Run `answer_requests` and log each `ok` prediction once to the `history` table."""
    predictions = materialize(answer_requests(requests, models, *routes))
    log_answers(predictions, history)
    return predictions


def serve_single_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer and log every request to `/predict-employed/<model>`."""
    requests = read_requests(spark, data_dir)
    models = load_models(spark, data_dir)
    served_model_id = F.when(F.col("outcome") == "ok", F.col("model_id")).alias(
        "model_id"
    )
    predictions = serve(requests, models, job_folder(spark, "history"), "single")
    return predictions.select(
        "request_id", "model_ref", "outcome", served_model_id, "employment_status"
    )


def serve_multi_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer and log every request to `/predict-multi-models`, once per listed model."""
    requests = read_requests(spark, data_dir)
    models = load_models(spark, data_dir)
    predictions = serve(requests, models, job_folder(spark, "history"), "multi")
    return predictions.select(
        "request_id", "list_pos", "model_id", "outcome", "employment_status"
    )


def serve_from_folder(
    requests: DataFrame, model_dir: str, history: str, broken_models_path: str
) -> DataFrame:
    """Run `serve` with the models in `model_dir`, recording load failures in `broken_models_path`.

    A load failure affects only calls to that model. Returns one row per call; `model_id` is -1 if
    the call has no valid model ID, and null if the request is invalid.
    """
    models = load_models(requests.sparkSession, model_dir)
    append_if_absent(models.broken(), broken_models_path, ["model_name", "status"])
    requested_id = F.when(
        F.col("outcome") != "invalid_request", coalesce_model_id(F.col("model_id"))
    )
    return serve(requests, models, history).select(
        "request_id",
        "list_pos",
        requested_id.alias("model_id"),
        "outcome",
        "employment_status",
    )


def serve_by_field_name(
    requests: DataFrame, models: SavedModels, history: str
) -> DataFrame:
    """Score calls to nine-feature models and log the predictions to the `history` table."""
    calls = explode_model_calls(parse_requests(requests, *SCORING_ROUTES))
    predictions = materialize(score_with_trainer_models(calls, models))
    log_answers(predictions, history)
    call_cols = ["request_id", "list_pos", "model_id"]
    return predictions.select(
        *call_cols, "unknown_fields", "employed_probability", "employment_status"
    )


def serve_trainer_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests that target the trainer's models, extracting features by field name."""
    requests = read_requests(spark, data_dir)
    models = load_models(spark, data_dir)
    return serve_by_field_name(requests, models, job_folder(spark, "history"))


def answer_recaps(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Count `history` entries for each recap request's models as of the time it was received."""
    recaps = materialize(
        parse_requests(requests, "recap").select(
            "request_id",
            F.col("reason").isNull().alias("is_valid"),
            F.col("received_at").alias("logged_at"),
            "recap_ids",
        )
    )
    recap_counts = recaps.join(
        compute_recap_counts(recaps, history, ["logged_at"]), "request_id", "left"
    )
    return recap_counts.select(
        "request_id", "is_valid", *_counts_where(F.col("is_valid"))
    )


def serve_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request to `/aggregate-predict` from the prediction history of that moment."""
    history = to_history_entries(read_table(spark, data_dir, "prediction_history"))
    return answer_recaps(read_requests(spark, data_dir), history)


def replay_service(
    requests: DataFrame, models: SavedModels, output_dir: str
) -> DataFrame:
    """Replay a request log through all four routes in arrival order, from an empty history.

    Writes the `history` and `responses` tables under `output_dir` and returns the responses: each
    request's outcome, HTTP status, JSON body and resulting history size. A `/history` response
    covers the entries up to that `history_pos`, which `write_history_response` writes separately.
    Use one output directory per log; rerunning after the log has grown appends only new rows.
    """
    # Deduplication partitions the requests by ID. Co-partition the other join inputs to avoid
    # shuffling the request bodies again.
    parsed = materialize_partitioned(
        parse_requests(requests).drop("url_path", "bad_keys")
    )
    num_partitions = max(parsed.rdd.getNumPartitions(), 1)
    predictions = ModelService(models).answer(
        explode_model_calls(parsed).drop("body", "route", "model_ref")
    )
    predictions = materialize_partitioned(
        predictions.repartition(num_partitions, "request_id")
    )
    is_valid_recap = (F.col("route") == "recap") & F.col("reason").isNull()
    entries = predictions.filter(F.col("outcome") == "ok")

    history_sizes = _compute_history_sizes(parsed, entries).repartition(
        num_partitions, "request_id"
    )
    history_sizes = materialize_partitioned(
        history_sizes.sortWithinPartitions("request_id")
    )
    # A request appends its entries to the history, so count positions back from `history_size`.
    offset_from_end = (
        F.row_number().over(
            Window.partitionBy("request_id").orderBy(F.desc("list_pos"))
        )
        - 1
    )
    indexed = entries.withColumn("later", offset_from_end).join(
        history_sizes, "request_id"
    )
    indexed = indexed.withColumn("history_pos", F.col("history_size") - F.col("later"))
    log_answers(
        indexed.join(parsed.select("request_id", "body"), "request_id"),
        f"{output_dir}/history",
    )

    recap_counts = compute_recap_counts(
        parsed.filter(is_valid_recap), entries, REPLAY_ORDER
    )
    handled_requests = with_responses(
        parsed.select(*REPLAY_ORDER, "route", "model_ref", "reason", model_list_json())
        .join(history_sizes, "request_id")
        .join(group_answers_by_request(predictions), "request_id", "left")
        .join(
            recap_counts.repartition(num_partitions, "request_id"), "request_id", "left"
        )
        .fillna(0, ["entries_added", *RECAP_COUNTS])
    )
    responses = handled_requests.select(
        "request_id",
        "received_at",
        "route",
        "outcome",
        "entries_added",
        "history_size",
        *_counts_where(is_valid_recap),
        "http_status",
        "response",
    )
    append_if_absent(responses, f"{output_dir}/responses", ["request_id"])
    return requests.sparkSession.read.schema(responses.schema).parquet(
        f"{output_dir}/responses"
    )


def serve_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full request log and return each request's outcome and effect on the history."""
    return _replay(spark, data_dir).drop("received_at", "http_status", "response")


def service_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status and JSON response body for each request in the log."""
    return _replay(spark, data_dir).select(
        "request_id", "route", "http_status", "response"
    )


def serve_with_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each single-model request with the model version active when it was received."""
    models = load_models(spark, data_dir)
    model_versions = materialize(
        models.checked_saves().select(
            "model_name",
            F.col("saved_at").alias("received_at"),
            "save_id",
            F.when(F.col("status") == "ok", F.col("num_features")).alias(
                "num_features"
            ),
            F.lit(1).alias("saves"),
        )
    )
    calls = parse_requests(read_requests(spark, data_dir), "single").select(
        model_name(F.col("model_ref")).alias("model_name"),
        *REPLAY_ORDER,
        "model_ref",
        "features",
        F.lit(0).alias("saves"),
    )
    # As-of join: the running count of saves per model name identifies each request's version.
    timeline = materialize(
        add_running_totals(
            materialize(calls).unionByName(model_versions, allowMissingColumns=True),
            ["model_name"],
            ["received_at", F.asc_nulls_first("request_id"), "save_id"],
            {"generation": "saves"},
        )
    )
    version_key = ["model_name", "generation"]
    matched = lookup_join(
        timeline.filter(F.col("saves") == 0).drop("save_id", "num_features"),
        timeline.filter(F.col("saves") == 1).select(
            *version_key, "save_id", "num_features"
        ),
        version_key,
        "left",
    )
    scorer = models.scorer(
        model_versions.filter(F.col("num_features") == REQUEST_LAYOUT.width)
    )
    predictions = score_matched_requests(matched, scorer)
    return predictions.select(
        "request_id", "model_ref", "save_id", "outcome", "employment_status"
    )


def multi_model_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a plurality vote per multi-model request, with one vote per model that scored it."""
    vote_col_names = {
        status: f"{status.lower()}_votes" for status in (EMPLOYED, UNEMPLOYED, OTHER)
    }
    vote_aggs = [
        F.count_if(F.col("employment_status") == status).cast("int").alias(name)
        for status, name in vote_col_names.items()
    ]
    vote_counts = _votes(spark, data_dir).groupBy("request_id").agg(*vote_aggs)
    votes = {status: F.col(name) for status, name in vote_col_names.items()}
    max_votes = F.greatest(*votes.values())
    num_winners = sum((count == max_votes).cast("int") for count in votes.values())
    winner = F.coalesce(
        *(F.when(count == max_votes, status) for status, count in votes.items())
    )
    return vote_counts.withColumns(
        {
            "verdict": F.when(num_winners > 1, "Tie").otherwise(winner),
            "unanimous": max_votes == sum(votes.values()),
        }
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agreement rate for each model pair over the requests both scored."""
    counts = count_agreement(_votes(spark, data_dir))
    return counts.withColumn(
        "agreement", F.col("agreed_requests") / F.col("shared_requests")
    )


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `ok` predictions for multi-model requests, deduplicating each request's model IDs."""
    parsed = parse_requests(read_requests(spark, data_dir), "multi")
    calls = explode_model_calls(
        parsed.withColumn("listed_ids", F.array_distinct("listed_ids"))
    )
    return (
        ModelService(load_models(spark, data_dir))
        .answer(calls)
        .filter(F.col("outcome") == "ok")
    )


def _compute_history_sizes(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `history_size` per `request_id` after its `entries` are appended."""
    increments = entries.select(*REPLAY_ORDER, F.lit(1).alias("added")).unionByName(
        parsed.select(*REPLAY_ORDER, F.lit(0).alias("added"))
    )
    entry_counts = increments.groupBy(*REPLAY_ORDER).agg(F.sum("added").alias("added"))
    timeline = add_running_totals(
        entry_counts, [], REPLAY_ORDER, {"history_size": "added"}
    )
    return timeline.select("request_id", "history_size")


def _replay(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_requests(spark, data_dir)
    models = load_models(spark, data_dir)
    return replay_service(requests, models, job_folder(spark, "service"))


def _counts_where(condition: Column) -> list[Column]:
    return [
        F.when(condition, F.coalesce(name, F.lit(0))).alias(name)
        for name in RECAP_COUNTS
    ]
