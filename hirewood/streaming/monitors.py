"""Monitoring tables that are updated incrementally by streaming queries.

Windows never close: late rows are counted in their original window, and duplicates count once.
Each micro-batch upserts only the rows that it changed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirewood.functions.clock import MICROS_PER_SECOND, epoch_micros, window_start
from hirewood.functions.names import reporting_model_id, status_counts
from hirewood.operators.categories import count_categories, rank_categories
from hirewood.operators.features import (
    count_classes,
    encode_as_requests,
    prepare_records,
)
from hirewood.operators.forest_score import accuracy, accuracy_aggregates
from hirewood.operators.joins import lookup_join
from hirewood.operators.messages import (
    MESSAGE_KEY,
    validate_messages,
    decode_valid_messages,
    deduplicate_messages,
)
from hirewood.operators.registry import SavedModels
from hirewood.schemas import REQUEST_LAYOUT
from hirewood.sources.model_folder import load_models
from hirewood.sources.sinks import KeyedTable
from hirewood.sources.tables import stream_table
from hirewood.streaming.runner import await_all, start_stream
from hirewood.workspace import job_folder, materialize

WINDOW_SECONDS = 10
LATE_AFTER_SECONDS = 10
MINUTE, HOUR = 60, 3600


class Monitor(ABC):
    """Base class for a table under `folder` and the streaming query that maintains it."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    def start(
        self, source: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        changes = self._changes(source)
        return start_stream(
            changes, self._folder, self._store, trigger_seconds, "update"
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data currently available in the `source` stream and return the table."""
        await_all(self.start(source))
        return self.read()

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _changes(self, source: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to `_store`."""

    def _store(self, changes: DataFrame, epoch: int) -> None:
        # The changes are totals from the state store, not deltas, so replays are idempotent.
        self._table.upsert(changes)


class WindowMetrics(Monitor):
    """Total, invalid and late message counts per topic and 10-second window of send time."""

    schema = (
        "topic string, window_start timestamp_ntz, message_count bigint, bad_count bigint, "
        "late_count bigint"
    )
    keys = ("topic", "window_start")

    def _changes(self, source: DataFrame) -> DataFrame:
        event_time = F.coalesce("sent_at", "arrived_at")
        delay_micros = epoch_micros(F.col("arrived_at")) - epoch_micros(event_time)
        flagged_df = validate_messages(source).select(
            *MESSAGE_KEY,
            window_start(event_time, WINDOW_SECONDS).alias("window_start"),
            F.col("reason").isNotNull().alias("is_bad"),
            (delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("is_late"),
        )
        return (
            deduplicate_messages(flagged_df)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("message_count"),
                F.count_if("is_bad").alias("bad_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )


class ClassWeights(Monitor):
    """Training record counts and balanced class weights per topic and label."""

    schema = (
        "topic string, label int, class_count bigint, total_count bigint, weight double"
    )
    keys = ("topic", "label")

    def _changes(self, source: DataFrame) -> DataFrame:
        prepared = prepare_records(decode_valid_messages(validate_messages(source)))
        return count_classes(prepared.filter("kept"), ["topic"])


class CategoryFrequencies(Monitor):
    """The frequency of each category value across all topics.

    Only counts are stored. One message can shift every index, so indexes are computed on read.
    """

    schema = "field_name string, field_value string, value_count bigint"
    keys = ("field_name", "field_value")

    def read(self) -> DataFrame:
        return rank_categories(super().read(), [])

    def _changes(self, source: DataFrame) -> DataFrame:
        return count_categories(decode_valid_messages(validate_messages(source)), [])


class RunningRecap(Monitor):
    """Hourly counts of Employed and Unemployed predictions per model, with running totals."""

    schema = (
        "model_id bigint, hour_start timestamp_ntz, employed_count bigint, "
        "unemployed_count bigint, employed_total bigint, unemployed_total bigint"
    )
    keys = ("model_id", "hour_start")

    def _changes(self, source: DataFrame) -> DataFrame:
        hour = window_start(F.col("logged_at"), HOUR).alias("hour_start")
        return source.groupBy(reporting_model_id(), hour).agg(*status_counts())

    def _store(self, changes: DataFrame, epoch: int) -> None:
        """Upsert changed hours and the model's later hours, whose totals late rows also affect."""
        changes = materialize(changes)
        first_changed = changes.groupBy("model_id").agg(
            F.min("hour_start").alias("since")
        )
        unchanged = (
            self.read()
            .select(*changes.columns)
            .join(changes, list(self.keys), "left_anti")
        )
        # Each window partition has one row per hour, regardless of the model's prediction volume.
        running_window = Window.partitionBy("model_id").orderBy("hour_start")
        hourly_totals = lookup_join(
            changes.unionByName(unchanged), first_changed, ["model_id"]
        ).withColumns(
            {
                "employed_total": F.sum("employed_count").over(running_window),
                "unemployed_total": F.sum("unemployed_count").over(running_window),
            }
        )
        self._table.upsert(hourly_totals.filter(F.col("hour_start") >= F.col("since")))


class LiveAccuracy(Monitor):
    """Per-minute accuracy of each served model on labelled messages."""

    schema = (
        "model_id bigint, minute_start timestamp_ntz, scored_rows bigint, correct_rows bigint, "
        "accuracy double, epoch bigint"
    )
    keys = ("model_id", "minute_start")

    def __init__(self, spark: SparkSession, folder: str, models: SavedModels) -> None:
        super().__init__(spark, folder)
        self._served = models.usable(REQUEST_LAYOUT)
        self._scorer = models.scorer(self._served)

    def read(self) -> DataFrame:
        return super().read().drop("epoch")

    def _changes(self, source: DataFrame) -> DataFrame:
        return encode_as_requests(
            decode_valid_messages(validate_messages(source), "arrived_at")
        )

    def _store(self, changes: DataFrame, epoch: int) -> None:
        """Add the micro-batch's counts to the stored totals, skipping rows that include it."""
        minute = window_start(F.col("arrived_at"), MINUTE).alias("minute_start")
        scored = self._scorer.score_with_each(
            changes.select(minute, "features", "label")
        )
        batch_counts = materialize(
            scored.groupBy("save_id", "minute_start").agg(*accuracy_aggregates())
        )
        count_cols = ["scored_rows", "correct_rows"]
        stored_df = self._table.read().select(
            *self.keys, F.struct(*count_cols, "epoch").alias("stored")
        )
        totals = {
            name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
            for name in count_cols
        }
        self._table.upsert(
            batch_counts.join(self._served, "save_id")
            .join(stored_df, list(self.keys), "left")
            .filter(F.col("stored").isNull() | (F.col("stored.epoch") < epoch))
            .withColumns({**totals, "epoch": F.lit(epoch)})
            .select("*", accuracy())
        )


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `WindowMetrics` over all recorded messages."""
    monitor = WindowMetrics(spark, job_folder(spark, "window-metrics"))
    return monitor.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `ClassWeights` over all recorded messages."""
    monitor = ClassWeights(spark, job_folder(spark, "class-weights"))
    return monitor.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `CategoryFrequencies` and category indexes over all recorded messages."""
    monitor = CategoryFrequencies(spark, job_folder(spark, "category-frequencies"))
    return monitor.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_running_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `RunningRecap` over the full prediction history."""
    monitor = RunningRecap(spark, job_folder(spark, "running-recap"))
    return monitor.catch_up(stream_table(spark, data_dir, "prediction_history"))


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `LiveAccuracy` for the saved models over all recorded messages."""
    monitor = LiveAccuracy(
        spark, job_folder(spark, "live-accuracy"), load_models(spark, data_dir)
    )
    return monitor.catch_up(stream_table(spark, data_dir, "topic_messages"))
