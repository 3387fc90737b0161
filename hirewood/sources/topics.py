"""Message topics backed by Kafka or by a folder that emulates the broker.

Both produce a stream with the `topic_messages` schema.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.clock import to_utc, utc_now
from hirewood.limits import get_max_trigger_bytes
from hirewood.operators.joins import lookup_join
from hirewood.operators.messages import validate_messages
from hirewood.schemas import TABLES
from hirewood.sources.folders import read_or_empty
from hirewood.sources.sinks import KeyedTable
from hirewood.sources.tables import read_table, stream_table, table_path

KAFKA_SCHEME = "kafka://"

# Assumed message size, since the Kafka source limits micro-batches by message count, not bytes.
_MESSAGE_BYTES = 512


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `topic_messages` table without deduplicating redelivered messages."""
    return read_table(spark, data_dir, "topic_messages")


def read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages and add a rejection `reason` to each invalid one."""
    return validate_messages(read_messages(spark, data_dir))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by `topic_messages` in `folder`. Publishes to `name` but streams all topics."""

    folder: str
    name: str = "applicants"

    def publish(self, messages: DataFrame) -> None:
        """Append each `payload` at the topic's last offset plus its 1-based `sequence_no`."""
        published_df = self._log(messages.sparkSession).filter(
            F.col("topic") == self.name
        )
        last_offset = published_df.agg(
            F.coalesce(F.max("msg_offset"), F.lit(-1))
        ).first()[0]
        messages.select(
            F.lit(self.name).alias("topic"),
            (F.col("sequence_no") + last_offset).alias("msg_offset"),
            utc_now().alias("arrived_at"),
            utc_now().alias("sent_at"),
            "payload",
        ).write.mode("append").parquet(table_path(self.folder, "topic_messages"))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset."""
        return stream_table(spark, self.folder, "topic_messages")

    def stream_new(self, spark: SparkSession, state_folder: str) -> DataFrame:
        """Stream only messages past the offsets recorded when `state_folder` was first used."""
        log_df = self._log(spark)
        schema = "topic string, joined_after bigint"
        start_offsets = KeyedTable(
            spark, f"{state_folder}/start_offsets", schema, ["topic"]
        )
        if start_offsets.is_new():
            latest_offset = F.max("msg_offset").alias("joined_after")
            start_offsets.upsert(log_df.groupBy("topic").agg(latest_offset))
        is_new = F.coalesce(F.col("msg_offset") > F.col("joined_after"), F.lit(True))
        joined_df = lookup_join(
            self.stream(spark),
            start_offsets.read(),
            ["topic"],
            "left",
            past_rows=log_df,
        )
        return joined_df.filter(is_new).drop("joined_after")

    def _log(self, spark: SparkSession) -> DataFrame:
        path = table_path(self.folder, "topic_messages")
        return read_or_empty(spark, path, TABLES["topic_messages"])


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package."""

    servers: str
    name: str

    def publish(self, messages: DataFrame) -> None:
        """Send each `payload` as a UTF-8 value with no key, in `sequence_no` order per task."""
        value = F.encode("payload", "UTF-8").alias("value")
        writer = messages.sortWithinPartitions("sequence_no").select(value).write
        writer.format("kafka").options(**self.write_options()).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset."""
        return self._stream(spark, "earliest")

    def stream_new(self, spark: SparkSession, state_folder: str) -> DataFrame:
        """Stream only new messages. Start offsets are checkpointed, so `state_folder` is unused."""
        return self._stream(spark, "latest")

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.linger.ms": "5",
            "kafka.batch.size": "65536",
        }

    def _stream(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.read_options(starting_offsets)
        )
        max_offsets = max(1, get_max_trigger_bytes(spark) // _MESSAGE_BYTES)
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", max_offsets).load()
        )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open a topic from a `kafka://host:port[,host:port]/name` address or a folder path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the `topic_messages` schema.

    Offsets are ordered only within a partition, so each partition is a separate feed: `<topic>-<n>`.
    """
    return records.select(
        F.concat_ws("-", "topic", "partition").alias("topic"),
        F.col("offset").alias("msg_offset"),
        to_utc(F.col("timestamp")).alias("arrived_at"),
        F.when(F.col("timestampType") == 0, to_utc(F.col("timestamp"))).alias(
            "sent_at"
        ),
        F.col("value").cast("string").alias("payload"),
    )
