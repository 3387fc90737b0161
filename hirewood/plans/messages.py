"""Reports over the recorded messages of all topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.operators.messages import (
    MESSAGE_KEY,
    select_invalid_messages,
    decode_payloads,
    decode_valid_messages,
)
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.schemas import CATEGORY_CELLS
from hirewood.sources.sinks import append_if_absent
from hirewood.sources.topics import read_validated_messages
from hirewood.workspace import job_folder, materialize

# 2^15 registers give a standard error of 0.6%.
HLL_LOG_REGISTERS = 15

# A frequent-items sketch with 10,000 counters overcounts by at most 0.022% of the records, so
# fewer than 2,000 values can reach an estimated frequency of 1 in 1,000.
HEAVY_HITTER_DIVISOR = 1_000
HEAVY_HITTER_COUNTERS = 10_000

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 128


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid messages and decode each into an applicant record of 15 string columns."""
    return decode_valid_messages(read_validated_messages(spark, data_dir))


def append_dead_letters(validated: DataFrame, dead_letter_path: str) -> DataFrame:
    """Append invalid messages not already in the dead-letter table and return the table."""
    invalid = select_invalid_messages(validated)
    append_if_absent(invalid, dead_letter_path, MESSAGE_KEY)
    return validated.sparkSession.read.schema(invalid.schema).parquet(dead_letter_path)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages with a reason: `empty`, `not_json`, `not_object` or `unknown_field`."""
    return append_dead_letters(
        read_validated_messages(spark, data_dir), job_folder(spark, "dead-letters")
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each category field, per topic and across all topics.

    Use this to spot a field before it exceeds the forest's bin limit. HLL sketches ignore
    duplicates and can be merged, so the messages themselves are never shuffled.
    """
    valid_messages = read_validated_messages(spark, data_dir).filter(
        F.col("reason").isNull()
    )
    sketches = materialize(
        decode_payloads(valid_messages)
        .groupBy("topic")
        .agg(
            *(
                F.hll_sketch_agg(name, HLL_LOG_REGISTERS).alias(name)
                for name in CATEGORY_CELLS
            )
        )
        .unpivot("topic", list(CATEGORY_CELLS), "field_name", "sketch")
    )
    overall_cardinality = sketches.groupBy("field_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("overall_distinct")
    )
    return sketches.join(F.broadcast(overall_cardinality), "field_name").select(
        "topic",
        "field_name",
        F.hll_sketch_estimate("sketch").alias("topic_distinct"),
        "overall_distinct",
    )


def approx_frequent_tool_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of tool lists with an estimated frequency of at least 1 in 1,000.

    These heavy hitters warrant their own category. A sketch avoids grouping the long tail.
    """
    tools = F.col("haveworkedwith")
    sketch = F.call_function(
        "approx_top_k_accumulate", tools, F.lit(HEAVY_HITTER_COUNTERS)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(HEAVY_HITTER_COUNTERS)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(2 * HEAVY_HITTER_DIVISOR)
    )
    return (
        block_filter_pushdown(
            decode_valid_messages(read_validated_messages(spark, data_dir)),
            "haveworkedwith",
        )
        .filter(tools.isNotNull())
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("records"))
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("frequent"), F.sum("records").alias("total_count"))
        .select(
            F.inline("frequent").alias("haveworkedwith", "approx_count"), "total_count"
        )
        .filter(F.col("approx_count") * HEAVY_HITTER_DIVISOR >= F.col("total_count"))
    )
