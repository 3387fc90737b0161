"""Resume consumer groups from their committed offsets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.limits import group_rows
from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.messages import (
    MESSAGE_KEY,
    select_valid_messages,
    deduplicate_messages,
)
from hirewood.operators.ordering import add_running_totals
from hirewood.plans.batching import assign_topic_batches
from hirewood.schemas import TABLES
from hirewood.sources.sinks import KeyedTable, append_if_absent
from hirewood.sources.tables import read_table
from hirewood.sources.topics import read_validated_messages, read_messages
from hirewood.workspace import job_folder, materialize

CONSUMER_KEY = ["group_name", "topic"]
_BATCH_KEY = ["topic", "batch_no"]

# Join consumer groups on buckets of 2^16 offsets so a high-volume topic is not a single hot key.
OFFSET_BUCKET_BITS = 16


def get_resume_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset (`resume_after`) and commit times per group and topic."""
    offset = F.col("last_offset")
    latest_commit = F.max(F.when(offset.isNotNull(), F.struct("committed_at", offset)))
    return commits.groupBy(*CONSUMER_KEY).agg(
        latest_commit["last_offset"].alias("resume_after"),
        F.min("committed_at").alias("joined_at"),
        F.max("committed_at").alias("committed_at"),
    )


def resume_groups(
    commits: DataFrame, messages: DataFrame, output_dir: str
) -> DataFrame:
    """Write each group's unread messages and new position to `output_dir`, and return a summary.

    A group without a committed offset receives only messages that arrived after it joined. A
    stored position is treated as a commit with the same timestamp as the group's last one, so a
    rerun does not reread messages, while a later commit to an earlier offset still rewinds the group.
    """
    spark = commits.sparkSession
    positions = KeyedTable(
        spark, f"{output_dir}/positions", TABLES["consumer_commits"], CONSUMER_KEY
    )
    resume_offsets = materialize(
        get_resume_offsets(commits.unionByName(positions.read()))
    )
    unread = _select_unread_messages(resume_offsets, messages)
    append_if_absent(unread, f"{output_dir}/delivered", ["group_name", *MESSAGE_KEY])

    read_stats = unread.groupBy(*CONSUMER_KEY).agg(
        F.count("*").alias("messages_read"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_read"),
    )
    new_positions = materialize(
        resume_offsets.join(read_stats, CONSUMER_KEY, "left").withColumn(
            "last_offset", F.coalesce("last_read", "resume_after")
        )
    )
    positions.upsert(new_positions)
    return new_positions.select(
        *CONSUMER_KEY,
        F.when(F.col("resume_after").isNull(), "latest")
        .otherwise("committed")
        .alias("start_mode"),
        "resume_after",
        F.coalesce("messages_read", F.lit(0)).alias("messages_read"),
        "first_offset",
        F.col("last_offset").alias("new_position"),
    )


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group and report its start offset, message count and new position."""
    return resume_groups(
        read_table(spark, data_dir, "consumer_commits"),
        read_messages(spark, data_dir),
        job_folder(spark, "resume"),
    )


def recover_lost_buffers(
    spark: SparkSession, data_dir: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Return messages to replay after a crash: committed by a group but not yet in a closed batch."""
    valid_messages = select_valid_messages(
        read_validated_messages(spark, data_dir), "arrived_at"
    )
    batched = materialize(assign_topic_batches(valid_messages, limits))
    open_batches = materialize(
        _find_open_batches(read_table(spark, data_dir, "consumer_commits"), batched)
    )

    # Any number of groups may have crashed in the same batch. Salt the join by group so each
    # bucket's messages fit in one task, and replicate the batch for every salt value.
    num_groups = F.count("*")
    num_salts = F.col("parts")
    replay_batches = open_batches.groupBy(*_BATCH_KEY).agg(
        F.max("resume_after").alias("furthest"),
        F.least(num_groups, F.ceil(num_groups * limits.size / group_rows(spark))).alias(
            "parts"
        ),
    )
    lost_keys = materialize(
        batched.join(replay_batches, _BATCH_KEY)
        .filter(F.col("msg_offset") <= F.col("furthest"))
        .select(*MESSAGE_KEY, "batch_no", "parts")
    )
    payloads = read_messages(spark, data_dir).select(*MESSAGE_KEY, "payload")
    messages = deduplicate_messages(
        lookup_join(payloads, lost_keys, MESSAGE_KEY, small=fits_broadcast(lost_keys))
    )
    replicated = messages.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        lookup_join(
            open_batches,
            replay_batches,
            _BATCH_KEY,
            small=fits_broadcast(replay_batches),
        )
        .withColumn("part", F.pmod(F.xxhash64("group_name"), num_salts))
        .join(replicated.hint("merge"), [*_BATCH_KEY, "part"])
        .filter(F.col("msg_offset") <= F.col("resume_after"))
        .select("group_name", *MESSAGE_KEY, F.col("batch_no").cast("int"), "payload")
    )


def _find_open_batches(commits: DataFrame, batched: DataFrame) -> DataFrame:
    """Return the first `batch_no` not closed by `resume_after`, per group and topic with an offset."""
    crash_offsets = (
        get_resume_offsets(commits)
        .filter(F.col("resume_after").isNotNull())
        .select(
            *CONSUMER_KEY,
            F.col("resume_after").alias("msg_offset"),
            F.lit(0).alias("closes"),
        )
    )
    batch_ends = batched.filter(F.col("closed_by").isNotNull()).select(
        *MESSAGE_KEY, F.lit(1).alias("closes")
    )
    timeline = add_running_totals(
        crash_offsets.unionByName(batch_ends, allowMissingColumns=True),
        ["topic"],
        ["msg_offset", F.asc_nulls_first("group_name")],
        {"closed": "closes"},
    )
    return timeline.filter(F.col("closes") == 0).select(
        *CONSUMER_KEY,
        F.col("msg_offset").alias("resume_after"),
        (F.col("closed") + 1).alias("batch_no"),
    )


def _select_unread_messages(
    resume_offsets: DataFrame, messages: DataFrame
) -> DataFrame:
    def is_unread(offset_col: str, arrival_col: str) -> Column:
        after_commit = F.col(offset_col) > F.col("resume_after")
        return F.coalesce(after_commit, F.col(arrival_col) > F.col("joined_at"))

    offset_bucket = F.shiftright("msg_offset", OFFSET_BUCKET_BITS).alias("stretch")
    bucket_ends = messages.groupBy("topic", offset_bucket).agg(
        F.max("msg_offset").alias("end_offset"),
        F.max("arrived_at").alias("end_arrival"),
    )
    unread_buckets = (
        lookup_join(bucket_ends, resume_offsets, ["topic"])
        .filter(is_unread("end_offset", "end_arrival"))
        .select(*CONSUMER_KEY, "stretch", "resume_after", "joined_at")
    )
    return (
        lookup_join(
            deduplicate_messages(messages).select("*", offset_bucket),
            unread_buckets,
            ["topic", "stretch"],
        )
        .filter(is_unread("msg_offset", "arrived_at"))
        .select("group_name", *messages.columns)
    )
