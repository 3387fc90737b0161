"""Row numbers and running totals over groups of any size.

A window function sends a whole group to one task. Here the rows are range-partitioned by group
and sort order instead, so that a large group spans many partitions ("slices"). Each partition is
processed independently and then offset by the group's totals from preceding partitions. Group
keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirewood.operators.joins import lookup_join
from hirewood.workspace import materialize

Order = Sequence[str | Column]


def sort_into_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort and materialize `df`, adding partition ID `_slice` and per-partition sequence `_place`."""
    # Range bounds come from a sample, so checkpoint the partitions before they are read twice.
    return materialize(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )


def count_slices(partitioned_df: DataFrame) -> int:
    """Return the partition count. Spark coalesces small partitions, so a small input has one."""
    return partitioned_df.rdd.getNumPartitions()


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add `output_col`, a 1-based bigint row number per `keys` group, ordered by `order_by`."""
    sorted_df = sort_into_slices(df, [*keys, *order_by])
    if count_slices(sorted_df) > 1:
        return add_row_numbers_presorted(sorted_df, keys, output_col)
    group_start = F.min("_place").over(Window.partitionBy(*keys)) if keys else 0
    return sorted_df.select(
        *df.columns, (F.col("_place") - group_start + 1).alias(output_col)
    )


def add_row_numbers_presorted(
    sorted_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Like `add_row_numbers`, for rows already sorted by `_slice`, then by a gapless `_place`."""
    preceding_rows = F.coalesce(
        F.sum("_rows").over(_preceding_slices_window(keys)), F.lit(0)
    )
    offsets_df = (
        sorted_df.groupBy("_slice", *keys)
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select("_slice", *keys, (preceding_rows - F.col("_first") + 1).alias("_shift"))
    )
    # Without keys there is one offset per partition, so skip the broadcast size check.
    joined_df = lookup_join(
        sorted_df, offsets_df, ["_slice", *keys], small=None if keys else True
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(output_col)
    return joined_df.select(*sorted_df.drop("_slice", "_place").columns, row_number)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows of each `keys` group, ordered by `order_by`. Meant for small `n`."""
    # Spark applies a row number limit before the shuffle, so a large group shuffles few rows.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals per group. `totals` maps output names to input columns."""
    partitioned_df = materialize(_range_partition(df, [*keys, *order_by]))
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.sum(input_col).over(running_window)
        for name, input_col in totals.items()
    }
    num_partitions = count_slices(partitioned_df)
    result_df = partitioned_df.repartitionById(max(num_partitions, 1), "_slice")
    if num_partitions > 1:
        # Only a partition's first group can start earlier, so each has at most one offset row.
        result_df = result_df.join(
            F.broadcast(_compute_slice_offsets(partitioned_df, keys, totals)),
            ["_slice", *keys],
            "left",
        )
        sums = {
            name: local_sum + F.coalesce(f"_carry.{name}", F.lit(0))
            for name, local_sum in sums.items()
        }
    return result_df.select(
        *df.columns, *(total.alias(name) for name, total in sums.items())
    )


def _compute_slice_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Compute `_carry`, a group's preceding totals, for each partition that continues the group."""
    preceding_window = _preceding_slices_window(keys)
    return (
        partitioned_df.groupBy("_slice", *keys)
        .agg(*(F.sum(input_col).alias(name) for name, input_col in totals.items()))
        .select(
            "_slice",
            *keys,
            F.count("*").over(preceding_window).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ).alias("_carry"),
        )
        .filter(F.col("_earlier") > 0)
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    # This window processes one row per range partition, regardless of the group's size.
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
