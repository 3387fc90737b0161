"""Streaming consumer that groups messages into numbered batches, limited by size or age.

In addition to the stream's checkpoint, the consumer's folder contains:

- `inbox`: validated, deduplicated messages, partitioned by micro-batch;
- `dead_letters`: invalid messages and their rejection reasons;
- `ledger`: one row per batch, with the state needed to resume after it.

Each batching pass reopens only the batches affected by new messages: a feed's tail (its trailing
incomplete batch) and, if a message arrives far out of order, every batch from its position onward.
The output is therefore independent of micro-batch boundaries and restarts. Undelivered batches from
a previous run are reused as they are, unless the inbox or the limits have changed since.

A run reads the ledger once, then tracks each feed's head: its last closed batch and its tail.
Regardless of history size, a micro-batch reads only the heads, its own messages and those of the
tails it extends. The ledger is read again only when a late message precedes a feed's head.
"""

import logging
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirewood.functions.names import batch_file_name
from hirewood.limits import group_rows, get_dedup_horizon
from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.batching import (
    with_file_positions,
    assign_batches,
    offset_range,
    assign_batches_by_boundaries,
    summarize_batches,
)
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.messages import ARRIVAL_ORDER, deduplicate_messages
from hirewood.sources.batch_folder import (
    write_name_mapping,
    write_empty_batch_files,
    write_sorted_messages,
)
from hirewood.sources.sinks import KeyedTable
from hirewood.streaming.inbox import Inbox, incoming
from hirewood.streaming.runner import await_all, start_stream
from hirewood.workspace import materialize

_log = logging.getLogger(__name__)

# `written_by` is the ID of the run that delivered the batch, or null while it is undelivered.
# `cut_by` is the ID of the run that built it; `run_batch_no` is its per-feed number in that run.
# `cut_basis` is a fingerprint of the batching rule and the inbox version it was built from.
_LEDGER_SCHEMA = (
    "feed string, batch_no int, row_count bigint, first_offset bigint, last_offset bigint, "
    "closed_by string, last_message struct<arrived_at: timestamp_ntz, topic: string, "
    "msg_offset: bigint>, epochs array<bigint>, written_by string, cut_by string, "
    "run_batch_no bigint, cut_basis string"
)
_BATCH_KEY = ["feed", "batch_no"]
_HEAD_COLUMNS = ["batch_no", "last_message", "cut_by", "run_batch_no"]

# The ledger is rarely read, so frequent full snapshots are not worth the write cost.
_SNAPSHOT_INTERVAL = 1024


class BatchSink(Protocol):
    """Destination for batches. A batch may be redelivered, which overwrites its previous version."""

    def write(self, messages: DataFrame, batches: DataFrame) -> None:
        """Write `batches` (`feed`, `batch_no`, `row_count`) and their messages (`batch_pos`).

        Each batch is either in a single partition or ordered across consecutive partitions.
        """

    def withdraw(self, batches: DataFrame) -> None:
        """Retract `batches` whose messages moved to earlier batches because of a late arrival."""


@dataclass(frozen=True)
class CsvSink:
    """Writes each feed's batches as `topic=<feed>/file_name=output<n>.csv` under `folder`."""

    folder: str

    def write(self, messages: DataFrame, batches: DataFrame) -> None:
        rows = with_file_positions(messages).withColumnRenamed("feed", "topic")
        write_name_mapping(batches, self.folder, ["feed"])
        write_sorted_messages(rows, self.folder, ["topic", "file_name"])

    def withdraw(self, batches: DataFrame) -> None:
        file_name = batch_file_name(F.col("batch_no")).alias("file_name")
        files = batches.select(F.col("feed").alias("topic"), file_name)
        write_empty_batch_files(files, self.folder, files.columns)


class Consumer:
    """A single consumer run. Later runs on the same `folder` resume batch numbering and age timers.

    Each topic is a separate feed, ordered by offset. With `merged`, all topics form one feed,
    ordered by arrival. A batch is delivered when it closes, and the tail is flushed when the run
    ends. A run delivers at most `max_batches` per feed; remaining messages stay in the inbox.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: BatchLimits = BatchLimits(),
        max_batches: int | None = None,
        sink: BatchSink | None = None,
        merged: bool = False,
    ) -> None:
        self._folder = folder
        self._limits = limits
        self._max_batches = max_batches
        self._sink = sink or CsvSink(f"{folder}/batches")
        self._feed = F.lit("all") if merged else F.col("topic")
        self._order = ARRIVAL_ORDER if merged else ["msg_offset"]
        self._inbox = Inbox(spark, folder)
        self._ledger = KeyedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, _BATCH_KEY, _SNAPSHOT_INTERVAL
        )
        self._heads: DataFrame | None = None
        self._cut_epoch = -1
        self._busy = threading.Lock()
        self._run_id = uuid.uuid4().hex
        self.has_finished = False

    def start(
        self, messages: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start consuming the `messages` stream, delivering batches after every micro-batch.

        With `trigger_seconds`, the query runs until stopped, and `finish` then flushes the tails.
        Otherwise any micro-batch may be the last, so each one flushes them. `has_finished` is set
        once every feed in a micro-batch has closed `max_batches` batches; idle feeds are ignored.
        """
        with_tails = trigger_seconds is None

        def process_micro_batch(micro_batch: DataFrame, epoch: int) -> None:
            with self._busy:
                if self._inbox.add(micro_batch, epoch):
                    self._cut_epoch = min(self._cut_epoch, epoch - 1)
                if with_tails or not self.has_finished:
                    self._cut(with_tails)

        # A previous run may have left messages in the inbox.
        if self._inbox.last_epoch >= 0:
            self._cut(with_tails)
        return start_stream(
            incoming(messages), self._folder, process_micro_batch, trigger_seconds
        )

    def catch_up(self, messages: DataFrame) -> None:
        """Consume all currently available messages, then stop.

        Backlog files arrive in any order, so all are ingested first and each batch is built once.
        """
        await_all(start_stream(incoming(messages), self._folder, self._inbox.add))
        self.finish()

    def finish(self) -> None:
        """Flush the batches that are still due, including tails. Call after the query has stopped."""
        # Stopping a query doesn't wait for the Python callback of its last micro-batch.
        with self._busy:
            self._cut(with_tails=True)

    def batches(self) -> DataFrame:
        """Return the batches delivered so far, with their actual row counts."""
        return (
            self._ledger.read()
            .filter(F.col("written_by").isNotNull())
            .select(
                F.col("feed").alias("topic"),
                "batch_no",
                batch_file_name(F.col("batch_no")).alias("file_name"),
                "row_count",
                "first_offset",
                "last_offset",
                "closed_by",
            )
        )

    def progress(self) -> DataFrame:
        """Return, per feed, this run's totals, the last offset any run delivered, and the backlog."""
        is_current_run = F.col("written_by") == self._run_id
        is_pending = F.col("written_by").isNull()
        ledger = self._ledger.read()
        totals = ledger.groupBy("feed").agg(
            F.count_if(is_current_run).cast("int").alias("batches_written"),
            F.sum(F.when(is_current_run, F.col("row_count"))).alias("rows_written"),
            F.max(F.when(~is_pending, F.col("last_offset"))).alias("last_offset"),
            F.sum(F.when(is_pending, F.col("row_count"))).alias("rows_waiting"),
        )
        # Every message up to the last batching pass is either in a recorded batch or a dead letter.
        unbatched_topics = self._inbox.read(self._uncut_epochs()).select("topic")
        return (
            unbatched_topics.union(self._inbox.dead_letter_topics())
            .select(self._feed.alias("feed"))
            .union(ledger.select("feed"))
            .distinct()
            .join(totals, "feed", "left")
            .fillna(0, ["batches_written", "rows_written", "rows_waiting"])
            .withColumnRenamed("feed", "topic")
        )

    def _cut(self, with_tails: bool) -> None:
        """Batch the pending messages, write the due batches to the sink, then update the ledger."""
        fingerprint, ledger_rows = self._basis(), None
        if self._ledger.is_new():
            recorded = self._ledger.read().withColumn("is_reopened", F.lit(False))
            head_schema = recorded.select(*_HEAD_COLUMNS).schema
            pending = self._good_messages(None).withColumn(
                "head", F.lit(None).cast(head_schema)
            )
        else:
            recorded, pending = self._unsettled(with_tails)
            if self._heads is None:
                ledger_rows = _reuse_reopened_batches(recorded, fingerprint)

        # Batch assignment needs only keys and timestamps; payloads are read only by the sink.
        if ledger_rows is None:
            ledger_rows = _build_ledger_rows(self._assign(pending), fingerprint)
        batches = materialize(self._mark_due(ledger_rows, with_tails))
        if self._max_batches is not None:
            self.has_finished |= self._has_reached_limit(batches)

        due_batches = batches.filter(F.col("written_by").isNotNull())
        batch_count, row_count, max_size = due_batches.agg(
            F.count("*"), F.sum("row_count"), F.max("row_count")
        ).first()
        if batch_count:
            messages = self._messages_of(due_batches, pending, max_size)
            self._sink.write(
                messages.select(*_BATCH_KEY, "batch_pos", "payload"),
                due_batches.select(*_BATCH_KEY, "row_count"),
            )
            _log.info("Delivered %d batches with %d rows.", batch_count, row_count)
        self._record(recorded, batches)

    def _messages_of(
        self, due_batches: DataFrame, pending: DataFrame, max_size: int
    ) -> DataFrame:
        """Return the due messages with their batch positions. No batch exceeds `max_size` rows."""
        boundary_columns = (
            F.col("last_message")[name].alias(name) for name in self._order
        )
        boundaries = due_batches.select(*_BATCH_KEY, *boundary_columns)
        if max_size <= group_rows(due_batches.sparkSession) and fits_broadcast(
            boundaries
        ):
            return assign_batches_by_boundaries(
                pending, boundaries, "feed", self._order
            )
        return self._assign(self._only_due(pending, due_batches), "payload")

    def _record(self, recorded: DataFrame, batches: DataFrame) -> None:
        """Replace the reopened batches with `batches` in the ledger and update the feed heads."""
        reopened = recorded.filter("is_reopened").select(*_BATCH_KEY)
        tombstones = reopened.join(batches, _BATCH_KEY, "left_anti").withColumn(
            "row_count", F.lit(0)
        )
        if not tombstones.isEmpty():
            self._sink.withdraw(tombstones)
        self._ledger.upsert(batches.unionByName(tombstones, allowMissingColumns=True))

        current = (
            recorded.filter("NOT is_reopened").drop("is_reopened").unionByName(batches)
        )
        latest_batch = F.max_by(F.struct(*current.columns), "batch_no").alias("batch")
        self._heads = (
            current.groupBy("feed", _is_tail_batch())
            .agg(latest_batch)
            .select("batch.*")
        )
        self._cut_epoch = self._inbox.last_epoch

    def _assign(self, pending: DataFrame, *columns: str) -> DataFrame:
        """Assign messages to batches, numbered after each feed's `head` (last finalized batch)."""
        head = F.col("head")
        messages = pending.select(
            *("feed", *ARRIVAL_ORDER, "epoch", *columns),
            F.coalesce(head["last_message"]["arrived_at"], "arrived_at").alias("clock"),
            F.coalesce(head["batch_no"], F.lit(0)).alias("before"),
            F.when(head["cut_by"] == self._run_id, head["run_batch_no"])
            .otherwise(0)
            .alias("own"),
        )
        assigned = assign_batches(messages, "feed", self._order, self._limits, "clock")
        batch_numbers = {
            "run_batch_no": F.col("own") + F.col("batch_no"),
            "batch_no": (F.col("before") + F.col("batch_no")).cast("int"),
        }
        return assigned.withColumns(batch_numbers).drop(
            "before", "own", "clock", "row_no"
        )

    def _basis(self) -> str:
        """Return a fingerprint of all the inputs that determine batch boundaries."""
        rule = self._limits.size, self._limits.age_micros, *self._order
        return " ".join([*map(str, rule), self._inbox.version()])

    def _mark_due(self, batches: DataFrame, with_tails: bool) -> DataFrame:
        is_due = F.lit(with_tails) | ~_is_tail_batch()
        run_id = F.lit(self._run_id)
        if self._max_batches is not None:
            is_due &= F.col("run_batch_no") <= self._max_batches
        return batches.withColumns(
            {"written_by": F.when(is_due, run_id), "cut_by": run_id}
        )

    def _only_due(self, messages: DataFrame, due_batches: DataFrame) -> DataFrame:
        cutoffs = due_batches.groupBy("feed").agg(
            F.max(self._place(F.col("last_message"))).alias("last_due")
        )
        joined = lookup_join(messages, cutoffs, ["feed"])
        return joined.filter(self._place(F.struct(*ARRIVAL_ORDER)) <= F.col("last_due"))

    def _has_reached_limit(self, batches: DataFrame) -> bool:
        closed_count = F.max(
            F.col("run_batch_no") - _is_tail_batch().cast("int")
        ).alias("closed")
        min_closed_count = (
            batches.groupBy("feed").agg(closed_count).agg(F.min("closed")).first()[0]
        )
        return (min_closed_count or 0) >= self._max_batches

    def _good_messages(self, epochs: Sequence[int] | None) -> DataFrame:
        valid_messages = self._inbox.read(epochs).filter(F.col("reason").isNull())
        if get_dedup_horizon(valid_messages.sparkSession) is not None:
            # Duplicates that arrive after their key expires from the dedup state reach the inbox.
            valid_messages = deduplicate_messages(valid_messages)
        return valid_messages.withColumn("feed", self._feed)

    def _unsettled(self, with_tails: bool) -> tuple[DataFrame, DataFrame]:
        """Return recorded batches (including all heads) with `is_reopened`, and pending messages."""
        is_first_pass = self._heads is None
        known_batches = self._recorded() if is_first_pass else self._heads
        if is_first_pass:
            latest_epoch = F.coalesce(F.max(F.array_max("epochs")), F.lit(-1))
            self._cut_epoch = known_batches.agg(latest_epoch).first()[0]
        new_epochs = self._uncut_epochs()

        sort_key = self._place(F.struct(*ARRIVAL_ORDER))
        batch_end = self._place(F.col("last_message"))
        new_messages = self._good_messages(new_epochs)
        earliest_by_feed = materialize(
            new_messages.groupBy("feed").agg(F.min(sort_key).alias("new"))
        )
        can_broadcast = fits_broadcast(earliest_by_feed)
        earliest_new = F.col("new")
        may_be_due = F.lit(is_first_pass) | (F.lit(with_tails) & _is_tail_batch())
        is_reopened = F.col("written_by").isNull() & may_be_due
        is_reopened |= earliest_new.isNotNull() & (
            _is_tail_batch() | (batch_end > earliest_new)
        )

        def flag_reopened(batches: DataFrame) -> DataFrame:
            joined = lookup_join(
                batches, earliest_by_feed, ["feed"], "left", can_broadcast
            )
            return materialize(
                joined.select(*batches.columns, is_reopened.alias("is_reopened"))
            )

        recorded = flag_reopened(known_batches)
        if not (
            is_first_pass
            or recorded.filter(F.col("is_reopened") & ~_is_tail_batch()).isEmpty()
        ):
            recorded = flag_reopened(self._recorded())
        reopened_epochs = (
            recorded.filter("is_reopened").select(F.explode("epochs")).distinct()
        )
        epochs = {epoch for (epoch,) in reopened_epochs.collect()}.union(new_epochs)
        messages = self._good_messages(sorted(epochs))
        head = F.max_by(F.struct(*_HEAD_COLUMNS), "batch_no").alias("head")
        heads = recorded.filter("NOT is_reopened").groupBy("feed").agg(head)
        is_pending = F.col("head").isNull() | (
            sort_key > self._place(F.col("head.last_message"))
        )
        return recorded, lookup_join(messages, heads, ["feed"], "left").filter(
            is_pending
        )

    def _uncut_epochs(self) -> range:
        return range(self._cut_epoch + 1, self._inbox.last_epoch + 1)

    def _recorded(self) -> DataFrame:
        return self._ledger.read().filter(F.col("row_count") > 0)

    def _place(self, message: Column) -> Column:
        """Return the sort key that orders a message within its feed."""
        return F.struct(*(message[name].alias(name) for name in self._order))


def _build_ledger_rows(assigned: DataFrame, fingerprint: str) -> DataFrame:
    return summarize_batches(
        assigned,
        ["feed"],
        *offset_range(),
        F.max_by(F.struct(*ARRIVAL_ORDER), "batch_pos").alias("last_message"),
        F.collect_set("epoch").alias("epochs"),
        F.max("run_batch_no").alias("run_batch_no"),
        F.lit(fingerprint).alias("cut_basis"),
    )


def _reuse_reopened_batches(recorded: DataFrame, fingerprint: str) -> DataFrame | None:
    """Renumber the reopened batches for a new run, or return `None` if they may be stale."""
    reopened = recorded.filter("is_reopened").drop("is_reopened")
    # A null feed never matches a head in the join, so it is always rebatched from the start.
    is_reusable = F.col("cut_basis").eqNullSafe(fingerprint) & F.col("feed").isNotNull()
    if not reopened.agg(F.bool_and(is_reusable)).first()[0]:
        return None
    base_numbers = reopened.groupBy("feed").agg((F.min("batch_no") - 1).alias("before"))
    run_batch_no = (F.col("batch_no") - F.col("before")).cast("bigint")
    return (
        lookup_join(reopened, base_numbers, ["feed"])
        .withColumn("run_batch_no", run_batch_no)
        .drop("before")
    )


def _is_tail_batch() -> Column:
    return F.col("closed_by") == "end"
