"""A combined consumer and trainer that fits and saves a model per batch of the merged stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirewood.operators.batch_list import BatchList
from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.forest_rule import ForestSettings
from hirewood.operators.messages import decode_payloads
from hirewood.operators.training import fit_batches
from hirewood.schemas import TRAINER_LAYOUT, FeatureLayout
from hirewood.sources.model_folder import retire_models, save_models
from hirewood.sources.sinks import KeyedTable
from hirewood.sources.tables import stream_table
from hirewood.streaming.consumer import Consumer
from hirewood.workspace import job_folder

_REPORT_SCHEMA = (
    "batch_no int, row_count bigint, training_rows bigint, status string, model_name string, "
    "accuracy double"
)


class StreamTrainer:
    """Fits a model on each batch from the consumer and saves it under the batch number.

    A redelivered batch is refitted, and the new model version replaces the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: BatchLimits = BatchLimits(),
        layout: FeatureLayout = TRAINER_LAYOUT,
        settings: ForestSettings = ForestSettings(),
    ) -> None:
        self.model_folder = f"{folder}/models"
        self._layout, self._settings = layout, settings
        self._report = KeyedTable(
            spark, f"{folder}/report", _REPORT_SCHEMA, ["batch_no"]
        )
        self._consumer = Consumer(spark, folder, limits, sink=self, merged=True)

    def start(
        self, messages: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        return self._consumer.start(messages, trigger_seconds)

    def catch_up(self, messages: DataFrame) -> None:
        self._consumer.catch_up(messages)

    def finish(self) -> None:
        """Fit the final partial batch after stopping a query with a processing-time trigger."""
        self._consumer.finish()

    def report(self) -> DataFrame:
        """Return the row counts, training status, model name and accuracy of each batch."""
        return self._report.read().filter(F.col("row_count") > 0)

    def write(self, messages: DataFrame, batches: DataFrame) -> None:
        records = decode_payloads(messages.select("batch_no", "payload"))
        batch_list = BatchList(
            "batch_no", batches.select("batch_no"), batches.drop("feed")
        )
        fitted = fit_batches(batch_list, records, self._layout, self._settings)
        save_models(fitted.as_models("batch_no"), self.model_folder)
        self._retire_models(fitted.batches.filter(F.col("status") != "ready"))
        self._report.upsert(fitted.report("batch_no"))

    def withdraw(self, batches: DataFrame) -> None:
        self._retire_models(batches)
        self._report.upsert(batches)

    def _retire_models(self, batches: DataFrame) -> None:
        trained_batches = self._report.read().filter(F.col("model_name").isNotNull())
        stale_models = trained_batches.join(batches, "batch_no", "left_semi")
        if not stale_models.isEmpty():
            retire_models(stale_models, self.model_folder)


def stream_train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch all topics as one stream, fit and save a model per batch, and return the report."""
    trainer = StreamTrainer(spark, job_folder(spark, "stream-trainer"))
    trainer.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return trainer.report()
