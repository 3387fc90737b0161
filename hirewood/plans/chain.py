"""End-to-end pipeline in which each stage reads the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.names import batch_file_name, extract_batch_no, status_counts
from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.forest_rule import ForestSettings
from hirewood.operators.ordering import add_row_numbers
from hirewood.operators.training import fit_batches
from hirewood.plans.messages import append_dead_letters
from hirewood.plans.producer import publish
from hirewood.plans.serving import answer_requests
from hirewood.schemas import REQUEST_LAYOUT
from hirewood.sources.batch_folder import BatchFolder, write_sorted_messages
from hirewood.sources.folders import list_child_names
from hirewood.sources.history_table import log_answers, read_history
from hirewood.sources.model_folder import load_models, save_models
from hirewood.sources.request_log import read_requests
from hirewood.sources.survey_files import read_survey_lines
from hirewood.sources.topics import FolderTopic, read_validated_messages
from hirewood.workspace import job_folder, stage_as_parquet


def run_pipeline(
    lines: DataFrame,
    requests: DataFrame,
    output_dir: str,
    batch_size: int = BatchLimits.size,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Publish, batch, train, serve and summarise, writing stage outputs to a new `output_dir`.

    The source is read all at once, so batches are split by size only. Forests are fitted on the
    request features, and the batch number is used as the model id. Returns one row per batch.
    """
    spark = lines.sparkSession
    if list_child_names(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} is in use; the records would be published twice."
        )
    topic_dir, batches_dir, models_dir, history_dir = (
        f"{output_dir}/{name}" for name in ("topic", "batches", "models", "history")
    )

    publish(lines, FolderTopic(topic_dir), f"{output_dir}/quarantine")

    # The topic is new and was written in one commit, so it contains no duplicates.
    validated = stage_as_parquet(
        read_validated_messages(spark, topic_dir), "checked-messages"
    )
    append_dead_letters(validated, f"{output_dir}/dead_letters")
    valid_messages = validated.filter(F.col("reason").isNull()).select(
        "msg_offset", "payload"
    )
    numbered = add_row_numbers(valid_messages, [], ["msg_offset"], "line_no")
    file_name = batch_file_name(F.ceil(F.col("line_no") / batch_size))
    write_sorted_messages(
        numbered.withColumn("file_name", file_name), batches_dir, ["file_name"]
    )

    batches = BatchFolder(spark, batches_dir)
    files = batches.names().withColumn("batch_no", extract_batch_no(F.col("file_name")))
    fitted = fit_batches(
        batches.listed(files), batches.rows(), REQUEST_LAYOUT, settings
    )
    save_models(fitted.as_models("batch_no"), models_dir)

    log_answers(answer_requests(requests, load_models(spark, models_dir)), history_dir)

    summary = (
        read_history(spark, history_dir)
        .groupBy(F.col("model_id").cast("int").alias("batch_no"))
        .agg(F.count("*").alias("answers"), *status_counts())
    )
    report = fitted.report("batch_no").select(
        "batch_no", "row_count", "training_rows", "accuracy"
    )
    return report.join(summary, "batch_no", "left").fillna(0, summary.columns)


def survey_to_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the survey files and return accuracy and prediction counts per batch."""
    lines = read_survey_lines(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return run_pipeline(lines, requests, job_folder(spark, "chain"))
