"""Deduplicate redelivered rows without shuffling every duplicate of a row to the same task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.limits import get_dedup_horizon


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, treating rows with equal `keys` as duplicates.

    Streaming state retains every key unless `get_dedup_horizon` returns a horizon to bound it.
    """
    if not df.isStreaming:
        return df.dropDuplicates(list(keys))
    # Spark deduplicates map-side in batch queries but not in streaming ones, where a producer
    # stuck in a retry loop would send all of its duplicates to a single task.
    prededuped_df = deduplicate_within_batches(df, keys)
    horizon = get_dedup_horizon(df.sparkSession)
    if horizon is None:
        return prededuped_df.dropDuplicates(list(keys))
    # The watermark uses processing time, so no row is ever dropped as late data.
    timestamped_df = prededuped_df.withColumn("_read_at", F.current_timestamp())
    deduped_df = timestamped_df.withWatermark(
        "_read_at", horizon
    ).dropDuplicatesWithinWatermark(list(keys))
    return deduped_df.drop("_read_at")


def deduplicate_against_seen(
    df: DataFrame, seen_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch DataFrame and drop the keys in `seen_df`, in a single shuffle."""
    seen_keys_df = seen_df.select(*keys, F.lit(True).alias("_seen"))
    first_values = (
        F.first(name).alias(name) for name in df.columns if name not in keys
    )
    grouped = df.unionByName(seen_keys_df, allowMissingColumns=True).groupBy(*keys)
    deduped_df = grouped.agg(F.count("_seen").alias("_seen"), *first_values)
    return deduped_df.filter("_seen = 0").select(*df.columns)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate within each Arrow batch, without a shuffle. Only the keys leave the JVM."""

    @F.arrow_udf("boolean")
    def is_first_occurrence(key: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(key).append_column(
            "_place", [np.arange(len(key))]
        )
        first_indices = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
            [("_place", "min")]
        )
        mask = np.zeros(len(key), bool)
        mask[first_indices["_place_min"].to_numpy()] = True
        return pa.array(mask)

    # The result depends on other rows in the batch, so the optimizer must not move the filter.
    return df.filter(is_first_occurrence.asNondeterministic()(F.struct(*keys)))
