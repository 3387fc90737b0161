"""Ingestion jobs that run the consumer to write numbered CSV batches."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirewood.functions.clock import utc_now
from hirewood.operators.batch_rule import BatchLimits
from hirewood.sources.topics import FolderTopic, Topic
from hirewood.streaming.consumer import Consumer
from hirewood.streaming.runner import await_all
from hirewood.workspace import job_folder

BATCHES_PER_RUN = 3
LIVE_TRIGGER_SECONDS = 1.0


def ingest_backlog(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    limits: BatchLimits = BatchLimits(),
    max_batches: int | None = None,
) -> DataFrame:
    """Ingest the backlog of `topic` into `folder` using broker timestamps; return the batches."""
    consumer = Consumer(spark, folder, limits, max_batches)
    consumer.catch_up(topic.stream(spark))
    return consumer.batches()


def ingest_topic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each topic into CSV batches (10,000 messages or 10 seconds); return a row per batch."""
    return ingest_backlog(spark, FolderTopic(data_dir), job_folder(spark, "consumer"))


def ingest_limited_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest up to three batches per topic, twice; the second run resumes from persisted state."""
    folder = job_folder(spark, "limited-consumer")

    def run_consumer(run_no: int) -> DataFrame:
        consumer = Consumer(spark, folder, max_batches=BATCHES_PER_RUN)
        consumer.catch_up(FolderTopic(data_dir).stream(spark))
        progress = consumer.progress()
        return progress.select(
            "topic", F.lit(run_no).alias("run_no"), *progress.columns[1:]
        )

    return run_consumer(1).unionByName(run_consumer(2))


def start_live_ingest(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    limits: BatchLimits = BatchLimits(),
    max_batches: int | None = None,
) -> tuple[Consumer, StreamingQuery]:
    """Subscribe to `topic` at its latest offset and batch new messages by processing time.

    Messages in the same micro-batch are read together, so they share one arrival timestamp.
    """
    messages = topic.stream_new(spark, folder).withColumn("arrived_at", utc_now())
    consumer = Consumer(spark, folder, limits, max_batches)
    return consumer, consumer.start(messages, LIVE_TRIGGER_SECONDS)


def ingest_live(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    limits: BatchLimits = BatchLimits(),
    max_batches: int | None = None,
) -> DataFrame:
    """Run `start_live_ingest` until interrupted or the active feeds have closed `max_batches`.

    Then flush the remaining partial batches and return all batches.
    """
    consumer, query = start_live_ingest(spark, topic, folder, limits, max_batches)
    with suppress(KeyboardInterrupt):
        await_all(query, until=lambda: consumer.has_finished)
    consumer.finish()
    return consumer.batches()
