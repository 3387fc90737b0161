"""CLI commands. Each function's docstring is used as the help text of its command."""

from contextlib import suppress
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.forest_rule import ForestSettings
from hirewood.operators.requests import SCORING_ROUTES
from hirewood.plans import batching, producer, recovery, serving, training
from hirewood.plans.batch_files import import_batches, store_typed_batches
from hirewood.plans.chain import run_pipeline
from hirewood.plans.history import write_history_response, export_entries
from hirewood.plans.messages import append_dead_letters
from hirewood.plans.models import register_saves, score_records
from hirewood.plans.reports import REPORTS
from hirewood.plans.requests import quarantine_requests
from hirewood.schemas import REQUEST_LAYOUT, TRAINER_LAYOUT
from hirewood.sources.batch_folder import BatchFolder
from hirewood.sources.history_table import import_entries, read_history
from hirewood.sources.mllib_models import write_mllib_model
from hirewood.sources.model_folder import load_models
from hirewood.sources.request_log import read_requests, stream_requests
from hirewood.sources.survey_files import read_survey_lines
from hirewood.sources.tables import read_table, stream_table
from hirewood.sources.topics import open_topic, read_validated_messages, read_messages
from hirewood.streaming import monitors
from hirewood.streaming.ingest import ingest_backlog, ingest_live
from hirewood.streaming.runner import await_all
from hirewood.streaming.service import (
    read_prediction_history,
    start_retraining_service,
    start_service,
)
from hirewood.streaming.trainer import StreamTrainer

LAYOUTS = {"trainer": TRAINER_LAYOUT, "request": REQUEST_LAYOUT}
TOPIC_MONITORS = {
    "windows": monitors.WindowMetrics,
    "class-weights": monitors.ClassWeights,
    "categories": monitors.CategoryFrequencies,
}
Layout = Literal[*LAYOUTS]


def publish(spark: SparkSession, source: str, topic: str, quarantine: str) -> DataFrame:
    """Publish every record of the CSV files in SOURCE to TOPIC as a JSON message.

    TOPIC is kafka://host:port/name, or a folder used in place of the broker.
    Records that cannot be published are appended to the table QUARANTINE.
    """
    published = producer.publish(
        read_survey_lines(spark, source), open_topic(topic), quarantine
    )
    return published.groupBy("file_name").count()


def ingest(
    spark: SparkSession,
    topic: str,
    folder: str,
    size: int = BatchLimits.size,
    age_seconds: float = BatchLimits.age_seconds,
    max_batches: int | None = None,
    live: bool = False,
) -> DataFrame:
    """Ingest messages from TOPIC into numbered CSV batches under FOLDER/batches.

    By default it consumes the backlog, using broker timestamps, and stops.
    With --live it starts at the latest offset, uses wall-clock time and runs continuously.
    --max-batches ends the run after that many batches per topic. A later run on the
    same FOLDER resumes where this one stopped.
    """
    consume = ingest_live if live else ingest_backlog
    return consume(
        spark, open_topic(topic), folder, BatchLimits(size, age_seconds), max_batches
    )


def ingest_strictly(
    spark: SparkSession,
    topic_folder: str,
    folder: str,
    size: int = BatchLimits.size,
    age_seconds: float = BatchLimits.age_seconds,
) -> DataFrame:
    """Write each recorded topic's batches to FOLDER, stopping at its first invalid message."""
    messages = read_messages(spark, topic_folder)
    return batching.ingest_strictly(messages, folder, BatchLimits(size, age_seconds))


def rerun(
    spark: SparkSession,
    topic_folder: str,
    folder: str,
    size: int = BatchLimits.size,
    age_seconds: float = BatchLimits.age_seconds,
) -> DataFrame:
    """Batch all recorded topics together, overwriting batches with the same number in FOLDER."""
    messages = read_messages(spark, topic_folder)
    return batching.rerun_consumer(messages, folder, BatchLimits(size, age_seconds))


def dead_letters(spark: SparkSession, topic_folder: str, table: str) -> DataFrame:
    """Append recorded messages that cannot be consumed to TABLE, with their rejection reasons."""
    return append_dead_letters(read_validated_messages(spark, topic_folder), table)


def resume_groups(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Deliver each consumer group's unread messages to FOLDER and store its new offsets.

    DATA_DIR contains the tables consumer_commits and topic_messages.
    """
    commits = read_table(spark, data_dir, "consumer_commits")
    return recovery.resume_groups(commits, read_messages(spark, data_dir), folder)


def load_batches(spark: SparkSession, batches: str, table: str) -> DataFrame:
    """Load the CSV batches in BATCHES into the typed TABLE, partitioned by batch."""
    return store_typed_batches(BatchFolder(spark, batches).numbered_records(), table)


def import_csv(
    spark: SparkSession, source: str, batches: str, skipped: str
) -> DataFrame:
    """Import the CSV files in SOURCE as batches in BATCHES, resolving columns by name.

    Files missing a field required for training are recorded in the table SKIPPED instead.
    """
    rows = import_batches(read_survey_lines(spark, source), batches, skipped)
    return rows.groupBy("file_name", "row_status").count()


def train(
    spark: SparkSession,
    batches: str,
    models: str,
    layout: Layout = "trainer",
    trees: int = ForestSettings.trees,
    max_depth: int = ForestSettings.max_depth,
    seed: int = ForestSettings.seed,
    only_outdated: bool = False,
) -> DataFrame:
    """Train a random forest on each CSV batch in BATCHES and save it in the folder MODELS.

    The service requires --layout request; trainer-layout models are served by score-by-name.
    --only-outdated skips batches whose model is complete and up to date.
    """
    settings = ForestSettings(trees, max_depth, seed=seed)
    existing_models = load_models(spark, models) if only_outdated else None
    return training.train_folder(
        spark, batches, models, LAYOUTS[layout], settings, existing_models
    )


def train_pooled(
    spark: SparkSession,
    batches: str,
    models: str,
    model_id: int,
    layout: Layout = "request",
) -> DataFrame:
    """Train one random forest on all BATCHES, save it as MODEL_ID and score the held-out rows."""
    records = BatchFolder(spark, batches).numbered_records()
    return training.train_pooled(records, models, model_id, LAYOUTS[layout])


def train_stream(
    spark: SparkSession,
    topic: str,
    folder: str,
    size: int = BatchLimits.size,
    age_seconds: float = BatchLimits.age_seconds,
    layout: Layout = "trainer",
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Split TOPIC into batches, train a model on each and save it in FOLDER/models.

    With --trigger-seconds it runs continuously; otherwise it stops once it has caught up.
    """
    trainer = StreamTrainer(
        spark, folder, BatchLimits(size, age_seconds), LAYOUTS[layout]
    )
    messages = open_topic(topic).stream(spark)
    if trigger_seconds is None:
        trainer.catch_up(messages)
    else:
        with suppress(KeyboardInterrupt):
            await_all(trainer.start(messages, trigger_seconds))
        trainer.finish()
    return trainer.report()


def register(spark: SparkSession, models: str, table: str) -> DataFrame:
    """Validate the models in MODELS and store each name's current version in the registry TABLE."""
    return register_saves(load_models(spark, models), table)


def export_model(spark: SparkSession, models: str, model_id: int, path: str) -> None:
    """Export one model from MODELS to the new directory PATH in MLlib's native format."""
    write_mllib_model(load_models(spark, models), model_id, path)


def score_batches(spark: SparkSession, batches: str, models: str) -> DataFrame:
    """Score the rows of BATCHES with each compatible trainer-layout model in MODELS."""
    records = BatchFolder(spark, batches).numbered_records()
    return score_records(records, load_models(spark, models))


def score(
    spark: SparkSession,
    requests: str,
    models: str,
    history: str,
    route: Literal["both", *SCORING_ROUTES] = "both",
) -> DataFrame:
    """Serve the scoring requests in REQUESTS using MODELS and log them in the table HISTORY."""
    routes = SCORING_ROUTES if route == "both" else [route]
    requests_df = read_requests(spark, requests)
    return serving.serve(requests_df, load_models(spark, models), history, *routes)


def score_and_check(
    spark: SparkSession, requests: str, models: str, history: str, broken: str
) -> DataFrame:
    """Like score, but also record each model in MODELS that fails to load in the table BROKEN."""
    return serving.serve_from_folder(
        read_requests(spark, requests), models, history, broken
    )


def score_by_name(
    spark: SparkSession, requests: str, models: str, history: str
) -> DataFrame:
    """Serve the REQUESTS that target a trainer-layout model in MODELS and log them in HISTORY."""
    requests_df = read_requests(spark, requests)
    return serving.serve_by_field_name(requests_df, load_models(spark, models), history)


def recap(spark: SparkSession, requests: str, history: str) -> DataFrame:
    """Serve the recap requests in REQUESTS from the table HISTORY."""
    return serving.answer_recaps(
        read_requests(spark, requests), read_history(spark, history)
    )


def serve(spark: SparkSession, requests: str, models: str, folder: str) -> DataFrame:
    """Serve REQUESTS for all four routes; write FOLDER/history and FOLDER/responses."""
    requests_df = read_requests(spark, requests)
    return serving.replay_service(requests_df, load_models(spark, models), folder)


def fetch_history(
    spark: SparkSession, service: str, request_id: int, folder: str
) -> DataFrame:
    """Write the entries returned for the /history request REQUEST_ID to the new FOLDER as JSON.

    SERVICE is the output folder of the serve command.
    """
    return write_history_response(spark, service, request_id, folder)


def serve_stream(
    spark: SparkSession,
    requests: str,
    models: str,
    folder: str,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Serve scoring requests as they arrive in REQUESTS; write FOLDER/history and FOLDER/errors.

    With --trigger-seconds it runs continuously and picks up newly saved models.
    """
    await_all(
        start_service(stream_requests(spark, requests), models, folder, trigger_seconds)
    )
    return read_prediction_history(spark, folder)


def retrain_and_serve(
    spark: SparkSession,
    topic: str,
    requests: str,
    folder: str,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Train on TOPIC while serving REQUESTS with the latest version of each requested model."""
    messages = open_topic(topic).stream(spark)
    requests_df = stream_requests(spark, requests)
    await_all(
        *start_retraining_service(
            messages, requests_df, folder, trigger_seconds=trigger_seconds
        )
    )
    return read_prediction_history(spark, f"{folder}/service")


def quarantine(spark: SparkSession, requests: str, table: str) -> DataFrame:
    """Append the REQUESTS that the service rejects to TABLE, with their rejection reasons."""
    return quarantine_requests(read_requests(spark, requests), table)


def import_history(spark: SparkSession, data_dir: str, history: str) -> None:
    """Append the table prediction_history in DATA_DIR to the table HISTORY, skipping duplicates."""
    import_entries(read_table(spark, data_dir, "prediction_history"), history)


def export_history(spark: SparkSession, history: str, folder: str) -> DataFrame:
    """Export the table HISTORY to the new FOLDER as JSON records, in log order."""
    return export_entries(read_history(spark, history), folder)


def monitor(
    spark: SparkSession,
    kind: Literal[*TOPIC_MONITORS, "accuracy", "recap"],
    source: str,
    folder: str,
    models: str | None = None,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Maintain a table of stream metrics in FOLDER.

    SOURCE is a topic or, for recap, a folder containing the table prediction_history.
    The accuracy monitor requires --models. With --trigger-seconds the command runs continuously.
    """
    if kind == "recap":
        stream_monitor = monitors.RunningRecap(spark, folder)
        stream = stream_table(spark, source, "prediction_history")
    elif kind == "accuracy":
        if models is None:
            raise ValueError("The accuracy monitor needs --models.")
        stream_monitor = monitors.LiveAccuracy(
            spark, folder, load_models(spark, models)
        )
        stream = open_topic(source).stream(spark)
    else:
        stream_monitor = TOPIC_MONITORS[kind](spark, folder)
        stream = open_topic(source).stream(spark)
    await_all(stream_monitor.start(stream, trigger_seconds))
    return stream_monitor.read()


def chain(
    spark: SparkSession,
    source: str,
    requests: str,
    folder: str,
    size: int = BatchLimits.size,
) -> DataFrame:
    """Run the full pipeline in the new FOLDER: publish SOURCE, batch, train, serve and recap."""
    return run_pipeline(
        read_survey_lines(spark, source), read_requests(spark, requests), folder, size
    )


def report(spark: SparkSession, name: Literal[*REPORTS], data_dir: str) -> DataFrame:
    """Run a read-only report over the tables or CSV files in DATA_DIR."""
    return REPORTS[name](spark, data_dir)


COMMANDS = (
    publish,
    ingest,
    ingest_strictly,
    rerun,
    dead_letters,
    resume_groups,
    load_batches,
    import_csv,
    train,
    train_pooled,
    train_stream,
    register,
    export_model,
    score_batches,
    score,
    score_and_check,
    score_by_name,
    recap,
    serve,
    fetch_history,
    serve_stream,
    retrain_and_serve,
    quarantine,
    import_history,
    export_history,
    monitor,
    chain,
    report,
)
