"""Skew-aware joins: broadcast the small side if it fits, otherwise salt the skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hirewood.limits import get_max_broadcast_bytes, group_rows
from hirewood.workspace import materialize

# A key outside the 65,536 most frequent holds under 1/65,536 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 65_536


def fits_broadcast(df: DataFrame) -> bool:
    """Check if `df` fits the broadcast limit, sizing rows as JSON length plus 8 bytes per column."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_max_broadcast_bytes(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    past_rows: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, broadcasting or salting to avoid skew.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Pass `small` if `lookup_df` derives from
    a materialized DataFrame already checked with `fits_broadcast`. A stream cannot be counted, so
    its skewed keys are estimated from `past_rows`.
    """
    if small is None:
        lookup_df = materialize(lookup_df)
        small = fits_broadcast(lookup_df)
    if small:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return _salted_join(df, lookup_df, on, how, df if past_rows is None else past_rows)


def salted_cogroup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup `df` and `lookup_df` by `key` and apply `func` to each group. `df` is read twice.

    Skewed keys are split into salt buckets, and their lookup rows are replicated to each bucket.
    """
    # Treat null as a regular key, since it may well be the most frequent one.
    group_key = F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_group")
    skewed_keys_df = materialize(
        _find_skewed_keys(df, group_key).withColumnRenamed("_salts", "_parts")
    )
    small = fits_broadcast(skewed_keys_df)
    num_salts = F.col("_parts")

    def group_by_salted_key(side_df: DataFrame, salt: Column) -> GroupedData:
        joined_df = lookup_join(
            side_df.select("*", group_key), skewed_keys_df, ["_group"], "left", small
        )
        salted_df = joined_df.select(*side_df.columns, "_group", salt.alias("_part"))
        return salted_df.groupBy("_group", "_part")

    def apply_to_group(group: pa.Table, lookup_group: pa.Table) -> pa.Table:
        return func(group.drop_columns(["_group", "_part"]), lookup_group)

    # Re-alias the lookup columns to avoid self-join ambiguity when `df` derives from `lookup_df`.
    lookup_groups = group_by_salted_key(
        lookup_df.toDF(*lookup_df.columns), _explode_salts(num_salts)
    )
    return (
        group_by_salted_key(df, _row_salt(df, num_salts))
        .cogroup(lookup_groups)
        .applyInArrow(apply_to_group, schema)
    )


def cross_join_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Cross join `df` with `models_df`, for jobs that score every row with every model.

    Models are hashed into as many buckets as there are models, and rows are replicated to each.
    """
    models_df = materialize(models_df)
    num_buckets = max(models_df.count(), 1)
    bucketed_models_df = models_df.withColumn(
        "_slot", _row_salt(models_df, F.lit(num_buckets))
    )
    replicated_df = df.withColumn("_slot", _explode_salts(F.lit(num_buckets)))
    return lookup_join(
        replicated_df, bucketed_models_df, ["_slot"], small=fits_broadcast(models_df)
    ).drop("_slot")


def _row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt below `num_salts` that is stable across task retries, regardless of row order.

    The row hash distributes a partition's rows, and the partition ID distributes duplicate rows.
    """
    raw_salt = F.xxhash64(*df.columns) % num_salts + F.spark_partition_id()
    return F.when(num_salts > 1, F.pmod(raw_salt, num_salts)).otherwise(0).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    """Generate one row for each value that `_row_salt` can return."""
    return F.explode(
        F.sequence(F.lit(0), F.coalesce(num_salts, F.lit(1)).cast("int") - 1)
    )


def _find_skewed_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with their bucket count in `_salts`."""
    num_salts = F.ceil(F.count("*") / group_rows(df.sparkSession))
    return df.groupBy(key).agg(num_salts.alias("_salts")).filter(F.col("_salts") > 1)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    skew_source_df: DataFrame,
) -> DataFrame:
    # Hash the join keys as strings so both sides match even if their integer widths differ.
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in on)).alias("_key")
    ranked_keys_df = _find_skewed_keys(skew_source_df, key_hash).orderBy(
        F.desc("_salts"), "_key"
    )
    skewed_keys_df = materialize(ranked_keys_df.limit(MAX_SALTED_KEYS))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.select("*", key_hash).join(
            F.broadcast(skewed_keys_df), "_key", "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    num_salts = F.col("_salts")
    return (
        add_salt(df, _row_salt(df, num_salts))
        .join(
            add_salt(lookup_df, _explode_salts(num_salts)).hint("merge"),
            [*on, "_salt"],
            how,
        )
        .drop("_salt")
    )
