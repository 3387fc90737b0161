"""The streaming scoring service, run standalone or alongside the trainer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirewood.operators.answers import ModelService
from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.requests import (
    SCORING_ROUTES,
    explode_model_calls,
    parse_requests,
    select_rejected_requests,
)
from hirewood.schemas import REQUEST_LAYOUT
from hirewood.sources.history_table import log_answers, read_history
from hirewood.sources.model_folder import load_models
from hirewood.sources.request_log import stream_requests
from hirewood.sources.sinks import append_if_absent, epoch_partition_path
from hirewood.streaming.runner import await_all, start_stream
from hirewood.streaming.trainer import StreamTrainer
from hirewood.workspace import job_folder, materialize


def start_service(
    requests: DataFrame,
    model_folder: str,
    folder: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Score the `requests` stream with the models that each request specifies.

    Under `folder`, predictions are appended to the `history` table, and rejected requests and
    failed calls to the `errors` table. Each micro-batch uses the latest saved model versions.
    """
    service, loaded_files = None, None

    def process_batch(parsed: DataFrame, epoch: int) -> None:
        nonlocal service, loaded_files
        models = load_models(requests.sparkSession, model_folder)
        if (
            files := {*models.saves.inputFiles(), *models.nodes.inputFiles()}
        ) != loaded_files:
            service, loaded_files = ModelService(models), files
        parsed = materialize(parsed)
        responses = materialize(service.answer(explode_model_calls(parsed)))
        log_answers(responses, epoch_partition_path(f"{folder}/history", epoch))
        errors_path = epoch_partition_path(f"{folder}/errors", epoch)
        append_if_absent(
            _build_error_rows(parsed, responses),
            errors_path,
            ["request_id", "list_pos"],
        )

    parsed = parse_requests(requests, *SCORING_ROUTES, "unknown")
    return start_stream(parsed, folder, process_batch, trigger_seconds)


def read_prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prediction history that the service wrote under `folder`."""
    return read_history(spark, f"{folder}/history").select(
        "request_id",
        "list_pos",
        "model_id",
        "logged_at",
        "input_data",
        "employment_status",
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full request log as a stream and return the prediction history."""
    folder = job_folder(spark, "service")
    await_all(start_service(stream_requests(spark, data_dir), data_dir, folder))
    return read_prediction_history(spark, folder)


def start_retraining_service(
    messages: DataFrame,
    requests: DataFrame,
    folder: str,
    limits: BatchLimits = BatchLimits(),
    trigger_seconds: float | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run the trainer in `folder/trainer` and the service in `folder/service` concurrently.

    Each request is scored once per requested model, using that model's latest saved version.
    The service starts after the trainer's first micro-batch, so the initial models are available.
    """
    trainer = StreamTrainer(
        messages.sparkSession, f"{folder}/trainer", limits, REQUEST_LAYOUT
    )
    training_query = trainer.start(messages, trigger_seconds)
    while training_query.lastProgress is None and not training_query.awaitTermination(
        timeout=1
    ):
        continue
    serving_query = start_service(
        requests, trainer.model_folder, f"{folder}/service", trigger_seconds
    )
    return training_query, serving_query


def _build_error_rows(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Union rejected requests (with `list_pos` 0) and calls that reference no usable model."""
    failed_calls = responses.filter(
        ~F.col("outcome").isin("ok", "invalid_request")
    ).select(
        "request_id",
        "list_pos",
        "model_ref",
        "model_id",
        F.col("outcome").alias("reason"),
        "body",
    )
    rejected_requests = select_rejected_requests(parsed).withColumn(
        "list_pos", F.lit(0)
    )
    return failed_calls.unionByName(rejected_requests, allowMissingColumns=True)
