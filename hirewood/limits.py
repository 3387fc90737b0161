"""Limits on work distribution and streaming state. None of them causes a job to drop rows."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.hirewood.broadcastBytes"
GROUP_ROWS = "spark.hirewood.groupRows"
TRIGGER_BYTES = "spark.hirewood.triggerBytes"
DEDUP_HORIZON = "spark.hirewood.repeatHorizon"

_MEGABYTE = 1024 * 1024


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * _MEGABYTE)))


def group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task handles; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS, "125000"))


def get_max_trigger_bytes(spark: SparkSession) -> int:
    """Return the maximum input size per micro-batch; the rest is deferred to later ones."""
    default_bytes = 256 * _MEGABYTE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(TRIGGER_BYTES, str(default_bytes)))


def get_dedup_horizon(spark: SparkSession) -> str | None:
    """Return how long a stream retains deduplication state after reading a row.

    The value is an interval such as `7 days`, or `None` to retain state indefinitely.
    """
    return spark.conf.get(DEDUP_HORIZON, None)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage, whose cost Spark can't infer from data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
