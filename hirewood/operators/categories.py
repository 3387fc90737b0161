"""Frequency-ranked category indexes, stored as tables to support any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewood.operators.batch_list import BatchList
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.ordering import add_row_numbers
from hirewood.schemas import CATEGORY_CELLS, CATEGORY_INDEXES
from hirewood.workspace import materialize


def count_categories(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count non-empty categorical values as `value_count` per key, `field_name` and `field_value`."""
    return (
        rows.unpivot(list(keys), list(CATEGORY_CELLS), "field_name", "field_value")
        .filter(F.col("field_value") != "")
        .groupBy(*keys, "field_name", "field_value")
        .agg(F.count("*").alias("value_count"))
    )


def rank_categories(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 0-based `category_index` per key and field, by descending frequency, then by value."""
    ranked = add_row_numbers(
        counts, [*keys, "field_name"], _frequency_order(), "category_index"
    )
    return ranked.withColumn("category_index", F.col("category_index") - 1)


def rank_categories_per_batch(batch_list: BatchList, counts: DataFrame) -> DataFrame:
    """Rank categories per batch in `batch_list`, using a window for batches that fit in a task."""
    regular, oversized = batch_list.split(counts)
    field_window = Window.partitionBy(batch_list.key, "field_name").orderBy(
        *_frequency_order()
    )
    ranked = regular.withColumn("category_index", F.row_number().over(field_window) - 1)
    if oversized is None:
        return ranked
    return ranked.unionByName(rank_categories(oversized, [batch_list.key]))


def collect_category_lists(rows: DataFrame, key: str) -> DataFrame:
    """Collect `known_values` in index order for each key and field.

    Intended for batches that passed the fit check, which limits each list to the forest's bin count.
    """
    entries = F.collect_list(
        F.struct((-F.col("value_count")).alias("rarity"), "field_value")
    )
    return (
        count_categories(rows, [key])
        .groupBy(key, "field_name")
        .agg(F.sort_array(entries)["field_value"].alias("known_values"))
    )


def explode_category_lists(category_lists: DataFrame) -> DataFrame:
    """Explode `collect_category_lists` output into one row per value with its `category_index`."""
    entries = F.posexplode("known_values").alias("category_index", "field_value")
    return category_lists.select("*", entries).drop("known_values")


def apply_indexes(
    rows: DataFrame,
    indexes: DataFrame,
    keys: Sequence[str],
    unlisted: Column | None = None,
) -> DataFrame:
    """Replace the categorical columns with the four `*_index` columns from a lookup table.

    Unseen values get their field's default index from `unlisted`; without a default, the row is
    dropped. `keys` identify the mapping that each lookup row belongs to. Rows without the key
    columns are encoded once for every mapping that contains all four of their values.
    """
    indexes = materialize(
        indexes.select(*keys, "field_name", "field_value", "category_index")
    )
    can_broadcast_all = fits_broadcast(indexes)
    join_type = "inner" if unlisted is None else "left"
    # Join on the tool list first: it is the widest and most selective column.
    for column in reversed(CATEGORY_CELLS):
        lookup = indexes.filter(F.col("field_name") == column).select(
            *keys,
            F.col("field_value").alias(column),
            F.col("category_index").cast("int").alias(f"{column}_index"),
        )
        join_keys = [*(key for key in keys if key in rows.columns), column]
        can_broadcast = can_broadcast_all or fits_broadcast(lookup)
        rows = lookup_join(rows, lookup, join_keys, join_type, can_broadcast).drop(
            column
        )
        if not can_broadcast:
            # A salted join reads its input twice, so materialize to avoid recomputing earlier joins.
            rows = materialize(rows)
    if unlisted is None:
        return rows
    column_pairs = zip(CATEGORY_CELLS, CATEGORY_INDEXES, strict=True)
    filled = rows.withColumns(
        {
            index_col: F.coalesce(index_col, unlisted[column])
            for column, index_col in column_pairs
        }
    )
    return filled.dropna(subset=list(CATEGORY_INDEXES))


def default_index_struct(index: int) -> Column:
    """Build a struct for `apply_indexes` that maps all unseen values to `index`."""
    return F.struct(*(F.lit(index).alias(column) for column in CATEGORY_CELLS))


def index_categories_by_window(rows: DataFrame, key: str) -> DataFrame:
    """Compute the four `*_index` columns per batch and return the prepared rows flagged `kept`.

    Values are ranked over the whole batch before filtering. Each batch must fit in one task.
    Rows already partitioned by `key` need no further shuffle and no join.
    """
    for column, index_col in zip(
        reversed(CATEGORY_CELLS), reversed(CATEGORY_INDEXES), strict=True
    ):
        # Nulls have a count of 0, so they rank last.
        frequency_window = Window.partitionBy(key).orderBy(F.desc("_count"), column)
        rows = (
            rows.withColumn(
                "_count", F.count(column).over(Window.partitionBy(key, column))
            )
            .withColumn(index_col, F.dense_rank().over(frequency_window) - 1)
            .drop("_count", column)
        )
    return rows.filter("kept")


def index_categories_by_join(rows: DataFrame, key: str) -> DataFrame:
    """Like `index_categories_by_window`, but use a distributed lookup table for any batch size."""
    indexes = rank_categories(count_categories(rows, [key]), [key])
    return apply_indexes(rows.filter("kept"), indexes, [key])


def _frequency_order() -> list[Column]:
    return [F.desc("value_count"), F.asc("field_value")]
