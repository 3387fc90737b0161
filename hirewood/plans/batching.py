"""Split recorded messages into batches. The streaming consumer is in `streaming.consumer`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.clock import window_start
from hirewood.functions.csv_text import join_record
from hirewood.functions.names import is_batch_file
from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.batching import (
    with_file_positions,
    assign_batches,
    cut_slices,
    offset_range,
    summarize_batches,
)
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.messages import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    validate_messages,
    decode_payloads,
    select_valid_messages,
    deduplicate_messages,
    with_payloads,
)
from hirewood.operators.ordering import add_row_numbers, sort_into_slices
from hirewood.schemas import CELLS, FIELDS
from hirewood.sources.batch_folder import (
    BatchFolder,
    write_name_mapping,
    assign_model_numbers,
    write_batch_files,
    write_empty_batch_files,
    write_message_batches,
)
from hirewood.sources.folders import has_glob_match
from hirewood.sources.topics import read_validated_messages, read_messages
from hirewood.workspace import job_folder, materialize

PROGRESS_INTERVAL = 100
LIMITS_TO_COMPARE = tuple(
    BatchLimits(size, age_seconds)
    for size in (100, 1_000, 10_000)
    for age_seconds in (10, 60)
)


def assign_topic_batches(
    valid_messages: DataFrame, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Assign batches per topic in offset order; return each message's key, arrival time and batch."""
    arrivals = valid_messages.select(*MESSAGE_KEY, "arrived_at")
    return assign_batches(arrivals, "topic", ["msg_offset"], limits)


def batch_csv_lines(
    spark: SparkSession, data_dir: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Return the exact CSV lines the consumer writes per topic and batch; line 1 is the header."""
    messages = read_messages(spark, data_dir)
    assigned = assign_topic_batches(
        select_valid_messages(validate_messages(messages), "arrived_at"), limits
    )
    records = decode_payloads(with_payloads(assigned, deduplicate_messages(messages)))
    header = F.struct(
        F.lit(1).cast("bigint").alias("line_no"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(",".join(FIELDS)).alias("line_text"),
    )
    record = F.struct("line_no", "msg_offset", "line_text")
    output_lines = F.when(F.col("batch_pos") == 1, F.array(header, record)).otherwise(
        F.array(record)
    )
    return (
        with_file_positions(records)
        .withColumn("line_text", join_record(map(F.col, CELLS)))
        .select("topic", F.col("batch_no").cast("int"), F.inline(output_lines))
    )


def single_consumer_batches(
    spark: SparkSession, data_dir: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Summarize the batches of a single consumer that reads all topics in arrival order."""
    valid_messages = select_valid_messages(
        read_validated_messages(spark, data_dir), "arrived_at"
    )
    return summarize_batches(
        assign_batches(valid_messages, None, ARRIVAL_ORDER, limits),
        [],
        F.count_distinct("topic").alias("topic_count"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def fixed_window_batches(
    spark: SparkSession, data_dir: str, window_seconds: int = 10, size: int = 10_000
) -> DataFrame:
    """Batch messages by tumbling arrival-time window, split into chunks of at most `size` messages.

    Unlike size-or-age batches, each window's chunks are independent of other windows, so any
    part of a backlog can be reprocessed on its own.
    """
    valid_messages = select_valid_messages(
        read_validated_messages(spark, data_dir), "arrived_at"
    )
    start = window_start(F.col("arrived_at"), window_seconds).alias("window_start")
    window_keys = ["topic", "window_start"]
    chunks = (
        add_row_numbers(
            valid_messages.select(*MESSAGE_KEY, start),
            window_keys,
            ["msg_offset"],
            "place",
        )
        .groupBy(
            *window_keys, F.ceil(F.col("place") / size).cast("int").alias("piece_no")
        )
        .agg(F.count("*").alias("row_count"), *offset_range())
    )
    batch_no = F.col("batch_no").cast("int")
    return add_row_numbers(
        chunks, ["topic"], ["window_start", "piece_no"], "batch_no"
    ).select(
        *window_keys, "piece_no", batch_no, "row_count", "first_offset", "last_offset"
    )


def compare_batch_limits(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[BatchLimits] = LIMITS_TO_COMPARE,
) -> DataFrame:
    """Compute batch statistics on recorded traffic for each candidate pair of limits, for tuning."""
    valid_messages = select_valid_messages(
        read_validated_messages(spark, data_dir), "arrived_at"
    )
    sliced = sort_into_slices(valid_messages, MESSAGE_KEY).drop("msg_offset")
    closed_by = F.col("closed_by")
    row_count = F.col("row_count")
    metrics = [
        F.count_if(closed_by == "size").alias("size_closed"),
        F.count_if(closed_by == "age").alias("age_closed"),
        F.count_if(closed_by == "end").alias("tails"),
        F.count_if(row_count == 1).alias("one_row_batches"),
        F.coalesce(F.max(row_count), F.lit(0)).alias("largest_batch"),
        F.coalesce(F.sum(row_count), F.lit(0)).alias("total_rows"),
    ]

    def evaluate_limits(limits: BatchLimits) -> DataFrame:
        return summarize_batches(cut_slices(sliced, "topic", limits), ["topic"]).agg(
            F.lit(limits.size).alias("size_limit"),
            F.lit(limits.age_seconds).alias("age_seconds"),
            *metrics,
        )

    return reduce(DataFrame.unionByName, map(evaluate_limits, candidates))


def ingest_progress(
    spark: SparkSession, data_dir: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Report progress at every 100th valid message per topic, with the row count of closed batches."""
    valid_messages = select_valid_messages(
        read_validated_messages(spark, data_dir), "arrived_at"
    )
    rows_buffered = F.when(F.col("closed_by").isNull(), F.col("batch_pos")).otherwise(0)
    return (
        assign_topic_batches(valid_messages, limits)
        .filter(F.col("row_no") % PROGRESS_INTERVAL == 0)
        .select(
            "topic",
            F.col("row_no").alias("rows_so_far"),
            "msg_offset",
            "arrived_at",
            F.col("batch_no").cast("int"),
            (F.col("row_no") - rows_buffered).alias("rows_closed"),
        )
    )


def ingest_strictly(
    messages: DataFrame, output_dir: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Write each topic's batches up to its first invalid message; return a reconciliation report."""
    validated = materialize(
        deduplicate_messages(
            validate_messages(messages).select(*ARRIVAL_ORDER, "reason")
        )
    )
    invalid_messages = validated.filter(F.col("reason").isNotNull())
    stop_offsets = materialize(
        invalid_messages.groupBy("topic").agg(F.min("msg_offset").alias("stop_offset"))
    )
    can_broadcast = fits_broadcast(stop_offsets)
    validated = lookup_join(validated, stop_offsets, ["topic"], "left", can_broadcast)
    assigned = materialize(
        assign_topic_batches(validated.filter(_is_before_stop()), limits)
    )
    report = materialize(_reconcile_message_counts(validated, assigned))

    to_write = lookup_join(assigned, report.select("topic", "rows_written"), ["topic"])
    to_write = with_file_positions(
        to_write.filter(F.col("row_no") <= F.col("rows_written"))
    )
    consumed = lookup_join(
        messages, stop_offsets, ["topic"], "left", can_broadcast
    ).filter(_is_before_stop())
    write_name_mapping(report, output_dir, ["topic"])
    write_message_batches(
        with_payloads(to_write, deduplicate_messages(consumed)),
        output_dir,
        ["topic", "file_name"],
    )
    return report


def ingest_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict ingestion; report each topic's stop offset and written, buffered and unread counts."""
    return ingest_strictly(
        read_messages(spark, data_dir), job_folder(spark, "strict-ingest")
    )


def rerun_consumer(
    messages: DataFrame, output_dir: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Batch all topics as a single consumer, write to `output_dir` and return the file names.

    Numbering restarts at 1. Batches with the same names are overwritten; other files are preserved.
    """
    if has_glob_match(messages.sparkSession, f"{output_dir}/output*.csv"):
        raise FileExistsError(
            f"{output_dir} holds plain batch files, which Spark cannot replace."
        )
    valid_messages = select_valid_messages(validate_messages(messages), "arrived_at")
    assigned = with_file_positions(
        materialize(assign_batches(valid_messages, None, ARRIVAL_ORDER, limits))
    )
    batched = with_payloads(assigned, deduplicate_messages(messages))
    write_message_batches(batched, output_dir, ["file_name"], limits.size)
    return assigned.filter(F.col("batch_pos") == 1).select("file_name")


def rerun_into_batch_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rerunning the consumer changes an existing batch directory and its model numbers.

    The existing directory is copied first, so the input is not modified. The report is meant to
    show that stale files from the previous run still count toward the trainer's model numbering.
    """
    input_folder = BatchFolder(spark, data_dir)
    output_dir = job_folder(spark, "rerun")
    entry_counts = input_folder.with_row_counts(
        input_folder.entries().drop("modified_at")
    )
    before = materialize(entry_counts.withColumnRenamed("row_count", "rows_before"))
    records = lookup_join(
        input_folder.numbered_rows(), before, ["file_id"], small=fits_broadcast(before)
    )
    non_empty_files = before.withColumnRenamed("rows_before", "row_count").filter(
        F.col("row_count") > 0
    )
    write_batch_files(records, output_dir, ["file_name"], non_empty_files)
    write_empty_batch_files(
        before.filter(F.col("rows_before") == 0), output_dir, ["file_name"]
    )

    written_files = rerun_consumer(read_messages(spark, data_dir), output_dir)
    written_files = written_files.withColumn("is_new", F.lit(True))
    state = (
        F.when(F.col("is_new").isNull(), "kept")
        .when(F.col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    entries = materialize(before.join(written_files, "file_name", "full"))
    output_folder = BatchFolder.of_own_batches(spark, output_dir)
    after = output_folder.with_csv_names(output_folder.row_counts()).withColumnRenamed(
        "row_count", "rows_after"
    )
    model_numbers = assign_model_numbers(
        entries.select("file_name").filter(is_batch_file(F.col("file_name")))
    )
    return (
        entries.join(after.drop("file_id"), "file_name", "left")
        .fillna(0, ["rows_after"])
        .join(model_numbers, "file_name", "left")
        .select(
            "file_name",
            state.alias("file_state"),
            "rows_before",
            "rows_after",
            "model_no",
        )
    )


def _is_before_stop() -> Column:
    return F.col("stop_offset").isNull() | (F.col("msg_offset") < F.col("stop_offset"))


def _reconcile_message_counts(validated: DataFrame, assigned: DataFrame) -> DataFrame:
    """Count the written, buffered and unread messages per topic."""
    stop_offset = F.col("stop_offset")
    position = F.struct("row_no", "batch_no")
    totals = validated.groupBy("topic", "stop_offset").agg(
        F.count_if(_is_before_stop()).alias("rows_read"),
        F.count_if(F.col("msg_offset") > stop_offset).alias("messages_unread"),
    )
    last_positions = assigned.groupBy("topic").agg(
        F.max(position).alias("last_read"),
        F.max(F.when(F.col("closed_by").isNotNull(), position)).alias("last_closed"),
    )
    # A fully consumed topic flushes its final partial batch; a stopped topic leaves it buffered.
    last_written = F.when(stop_offset.isNull(), F.col("last_read")).otherwise(
        F.col("last_closed")
    )
    rows_written = F.coalesce(last_written["row_no"], F.lit(0))
    return totals.join(last_positions, "topic", "left").select(
        "topic",
        "stop_offset",
        F.coalesce(last_written["batch_no"], F.lit(0)).alias("batches_written"),
        rows_written.alias("rows_written"),
        (F.col("rows_read") - rows_written).alias("rows_buffered"),
        "messages_unread",
    )
