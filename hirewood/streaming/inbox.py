"""Storage for consumed messages, both before and after they are batched.

The inbox also deduplicates redeliveries, so the stream needs no per-message state. It tracks each
micro-batch's offset range per topic, and reads stored keys only where a new micro-batch overlaps
one of those ranges. A micro-batch's ranges are computed lazily, when the next one arrives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.limits import get_dedup_horizon
from hirewood.operators.joins import lookup_join
from hirewood.operators.messages import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    select_invalid_messages,
    validate_messages,
    deduplicate_messages,
)
from hirewood.sources.folders import list_child_names, read_or_empty
from hirewood.sources.sinks import append_if_absent, epoch_partition_path, last_epoch
from hirewood.workspace import empty_frame, materialize

_SCHEMA = (
    "topic string, msg_offset bigint, arrived_at timestamp_ntz, payload string, reason string, "
    "epoch bigint"
)

# Offset ranges at least this many micro-batches old are merged per topic to bound their number.
_RECENT_EPOCHS = 64


def incoming(messages: DataFrame) -> DataFrame:
    """Return the inbox's input stream, deduplicated in-stream if a dedup horizon is set."""
    arrivals = messages.select(*ARRIVAL_ORDER, "payload")
    return (
        arrivals
        if get_dedup_horizon(messages.sparkSession) is None
        else deduplicate_messages(arrivals)
    )


class Inbox:
    """The `inbox` and `dead_letters` tables under `folder`, partitioned by micro-batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._messages = f"{folder}/inbox"
        self._dead_letters = f"{folder}/dead_letters"
        self.last_epoch = last_epoch(spark, self._messages)
        self._spans: DataFrame | None = None
        self._last_landed: DataFrame | None = None

    def add(self, arrivals: DataFrame, epoch: int) -> bool:
        """Validate and store a micro-batch's new messages, copying invalid ones to `dead_letters`.

        Idempotent: a replay appends only the missing messages, and returns False if there are none.
        """
        existing_count = (
            self.read([epoch]).count() if epoch <= self.last_epoch else None
        )
        if get_dedup_horizon(arrivals.sparkSession) is None:
            arrivals = deduplicate_messages(arrivals, self._stored_among(arrivals))
        append_if_absent(
            validate_messages(arrivals),
            epoch_partition_path(self._messages, epoch),
            MESSAGE_KEY,
        )
        self.last_epoch = epoch
        stored_df = self._last_landed = self.read([epoch])
        append_if_absent(
            select_invalid_messages(stored_df),
            epoch_partition_path(self._dead_letters, epoch),
            MESSAGE_KEY,
        )
        return existing_count is None or stored_df.count() > existing_count

    def read(self, epochs: Sequence[int] | None = None) -> DataFrame:
        """Read the given micro-batches (all by default) without listing other partitions."""
        reader = self._spark.read.schema(_SCHEMA).option("basePath", self._messages)
        if epochs is None and self.last_epoch >= 0:
            return reader.parquet(self._messages)
        if not epochs:
            return empty_frame(self._spark, _SCHEMA)
        return reader.parquet(
            *(epoch_partition_path(self._messages, epoch) for epoch in epochs)
        )

    def dead_letter_topics(self) -> DataFrame:
        """Return the `topic` of each dead-lettered message."""
        return read_or_empty(self._spark, self._dead_letters, "topic string").select(
            "topic"
        )

    def version(self) -> str:
        """Return a token that changes on every append. Only the last micro-batch can gain files."""
        file_names = list_child_names(
            self._spark, epoch_partition_path(self._messages, self.last_epoch)
        )
        file_count = sum(name.startswith("part-") for name in file_names)
        return f"{self.last_epoch}.{file_count}"

    def _stored_among(self, arrivals: DataFrame) -> DataFrame | None:
        """Return stored keys that `arrivals` may duplicate, or `None` if no ranges overlap."""
        if self.last_epoch < 0:
            return None
        if self._spans is None:
            self._note_spans(self.read(None))
        elif self._last_landed is not None:
            self._note_spans(self._last_landed)
        bounds = F.min(_offset_or_default()).alias("low"), F.max(
            _offset_or_default()
        ).alias("high")
        joined_ranges = self._spans.join(
            arrivals.groupBy(_topic()).agg(*bounds), "_topic"
        )
        overlaps = materialize(
            joined_ranges.filter("low <= last_offset AND high >= first_offset")
        )
        epochs_df = overlaps.select(
            F.explode(F.sequence("first_epoch", "last_epoch"))
        ).distinct()
        if not (epochs := sorted(epoch for (epoch,) in epochs_df.collect())):
            return None
        stored_keys = self.read(epochs).select(*MESSAGE_KEY, _topic())
        offset_ranges = overlaps.select("_topic", "low", "high").distinct()
        in_range = _offset_or_default().between(F.col("low"), F.col("high"))
        return lookup_join(stored_keys, offset_ranges, ["_topic"]).filter(in_range)

    def _note_spans(self, stored_df: DataFrame) -> None:
        range_cols = {"offset": _offset_or_default(), "epoch": F.col("epoch")}
        lower_bounds = {f"first_{name}": value for name, value in range_cols.items()}
        upper_bounds = {f"last_{name}": value for name, value in range_cols.items()}
        ranges = stored_df.withColumns(lower_bounds | upper_bounds).select(
            _topic(), *lower_bounds, *upper_bounds
        )
        if self._spans is not None:
            ranges = ranges.unionByName(self._spans)
        age = F.least(
            self.last_epoch - F.col("last_epoch"), F.lit(_RECENT_EPOCHS)
        ).alias("age")
        merged = ranges.groupBy("_topic", age).agg(
            *(F.min(name).alias(name) for name in lower_bounds),
            *(F.max(name).alias(name) for name in upper_bounds),
        )
        self._spans = materialize(merged.drop("age"))


# Offset ranges are only used for pruning, so a null's default may safely collide with a real value.
def _topic() -> Column:
    return F.coalesce("topic", F.lit("")).alias("_topic")


def _offset_or_default() -> Column:
    return F.coalesce("msg_offset", F.lit(-1))
