"""Exact linking of items within the candidate groups from a similarity search.

Pairs are never materialized as rows. Each task compares a bounded tile of items and returns each
item's link count and one edge of a spanning forest. Exact duplicates collapse into one item with a
count. In a large group, the items within half the distance threshold of a pivot form the core: by
the triangle inequality they all link, so a dense cluster of near-duplicates is counted without
pairwise comparison. The pivot is the cluster's centroid, which members are about half as far from
as from each other.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.limits import get_task_count
from hirewood.llm.arrays import run_bounds, rebatch_by_key
from hirewood.llm.components import connected_components, min_component_ids
from hirewood.llm.frames import materialize, join_aggregates
from hirewood.operators.joins import lookup_join


class Similarity(NamedTuple):
    """A similarity measure and its linking thresholds.

    `scores` returns the pairwise matrix for two arrays of items, which link at or above
    `threshold`. Two items that both reach `core_threshold` with a third are guaranteed to link.
    `centre` returns the centroid of similar items, which Spark stores as `centre_type`.
    """

    scores: Callable[[pa.Array, pa.Array], np.ndarray]
    threshold: float
    core_threshold: float
    centre: Callable[[pa.Array], np.ndarray]
    centre_type: str


def content_digest(value: Column) -> Column:
    """Return a 128-bit hash for detecting exact duplicates."""
    return F.struct(
        F.xxhash64(value).alias("low"), F.xxhash64(F.lit(1), value).alias("high")
    )


def member_key(row_id: Column, *tie_breakers: Column) -> Column:
    """Build the `member` key, which identifies a row and sorts by `row_id`, nulls last."""
    fields = row_id.isNull().alias("unnumbered"), row_id.alias("number"), *tie_breakers
    return F.struct(*fields).alias("member")


def deduplicate_items(df: DataFrame) -> DataFrame:
    """Deduplicate by `digest`, keeping the minimum `member`; add `copies` and a unique random `id`."""
    other_cols = [
        F.first(name).alias(name) for name in df.drop("digest", "member").columns
    ]
    items = df.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("member").alias("member"), *other_cols
    )
    # xxhash64 is collision-free on a single 64-bit integer, so the ids stay unique.
    return materialize(
        items.withColumn("id", F.xxhash64(F.monotonically_increasing_id())), "items"
    )


def link_within_groups(
    members: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Link the items in each group, returning `id`, `root` (a connected item) and `links`.

    `members` has `group`, `id` and `load` (the fraction of a task's block the item takes), and is
    read more than once. `items` has `id`, `copies` and `item`. An item can produce several rows,
    whose `links` sum to the total `copies` of the other items it links with across its groups.
    """
    items = items.select("id", "copies", "item")
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("blocks"), F.min("id")
    )
    large_groups = materialize(
        group_sizes.filter("blocks > 1").toDF("group", "blocks", "least"),
        "large-groups",
    )
    diagonal_flags = F.lit(True).alias("diagonal"), F.lit(False).alias("second")
    single_tile_cols = F.col("group").alias("tile"), *diagonal_flags, "id"
    if large_groups.isEmpty():
        return _compare_tiles(members.select(*single_tile_cols), items, similarity)

    flagged = materialize(
        _flag_core_members(members.join(large_groups, "group"), items, similarity),
        "crowds",
    )
    is_core = F.col("core").cast("int")
    load = F.col("load")
    group_stats = flagged.groupBy("group").agg(
        F.ceil(F.sum(load * is_core)).alias("core_blocks"),
        F.ceil(F.sum(load * (1 - is_core))).alias("rim_blocks"),
        F.sum(F.col("copies") * is_core).alias("core_copies"),
        F.min(F.when(F.col("core"), F.col("id"))).alias("core_root"),
    )
    with_stats = join_aggregates(flagged, group_stats, "group")
    tiles = (
        members.join(large_groups, "group", "left_anti")
        .select(*single_tile_cols)
        .union(_assign_tiles(with_stats))
    )
    core_links = with_stats.filter("core").select(
        "id", "core_root", F.expr("core_copies - copies")
    )
    return _compare_tiles(tiles, items, similarity).union(core_links)


def assign_clusters(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `digest` with its per-row `n_links` and its cluster's minimum member, `leader`."""
    components = connected_components(links).join(items.select("id", "member"), "id")
    components = materialize(components, "classes")
    leaders = components.groupBy("component").agg(F.min("member").alias("leader"))
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    item_leaders = join_aggregates(components, leaders, "component").select(
        "id", "leader"
    )
    linked = item_leaders.join(degrees, "id")
    return items.join(linked, "id", "left").select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("leader", "member").alias("leader"),
    )


def _flag_core_members(
    members: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add `copies` and a `core` flag for items reaching `core_threshold` with the group's pivot."""
    group_items = lookup_join(items, members, ["id"])
    with_pivots = lookup_join(
        group_items.drop("blocks", "least"),
        _select_pivots(group_items, similarity),
        ["group"],
    )

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["group"].to_numpy())
            scores = np.empty(len(order))
            for start, stop in pairwise(run_bounds(batch["group"].to_numpy()[order])):
                indices = order[start:stop]
                pivot = batch["pivot_item"].take(indices[:1])
                scores[indices] = similarity.scores(pivot, batch["item"].take(indices))[
                    0
                ]
            projected = batch.drop_columns(["item", "pivot_item"])
            yield projected.append_column(
                "core", pa.array(scores >= similarity.core_threshold)
            )

    return with_pivots.mapInArrow(
        flag_batches,
        with_pivots.drop("item", "pivot_item").schema.add("core", "boolean"),
    )


def _select_pivots(group_items: DataFrame, similarity: Similarity) -> DataFrame:
    """Select a `pivot_item` per `group`: the centroid of the densest neighbourhood in one block.

    The choice of pivot does not affect the links. A good one only reduces comparisons.
    """

    def select_pivot(block: pa.Table) -> pa.Table:
        items = block["item"].combine_chunks()
        adjacency = similarity.scores(items, items) >= similarity.threshold
        np.fill_diagonal(adjacency, True)
        centroid = similarity.centre(
            items.filter(adjacency[adjacency.sum(axis=1).argmax()])
        )
        return pa.table({"group": block["group"][:1], "pivot_item": [centroid]})

    sample_block = group_items.filter(
        F.pmod("id", "blocks") == F.pmod("least", "blocks")
    )
    by_group = sample_block.select("group", "item").groupBy("group")
    return by_group.applyInArrow(
        select_pivot, f"group long, pivot_item {similarity.centre_type}"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition large groups into blocks and tile all block pairs (self too) except core-core."""
    n_rim = F.col("rim_blocks")
    n_core = F.col("core_blocks")
    block = F.when(F.col("core"), n_rim + F.pmod("id", n_core)).otherwise(
        F.pmod("id", n_rim)
    )
    partners = F.sequence(
        F.lit(0), F.when(F.col("core"), n_rim).otherwise(n_rim + n_core) - 1
    )
    block_pairs = members.filter(n_rim > 0).select(
        "group", "id", block.alias("block"), F.explode(partners).alias("partner")
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    flags = F.expr("block = partner").alias("diagonal"), F.expr(
        "block > partner"
    ).alias("second")
    return block_pairs.select(tile.alias("tile"), *flags, "id")


def _compare_tiles(
    tiles: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            ids, copies, is_second = (
                np.array(batch[name]) for name in ("id", "copies", "second")
            )
            is_diagonal = np.array(batch["diagonal"])
            roots = ids.copy()
            links = np.zeros(len(ids), np.int64)
            for start, stop in pairwise(run_bounds(batch["tile"].to_numpy())):
                if stop - start > 1:
                    tile = slice(start, stop)
                    left, right = _find_linked_pairs(
                        batch["item"][tile],
                        is_diagonal[start],
                        is_second[tile],
                        similarity,
                    )
                    np.add.at(links[tile], left, copies[tile][right])
                    np.add.at(links[tile], right, copies[tile][left])
                    roots[tile] = (
                        min_component_ids(ids[tile], left, right)
                        if len(left)
                        else ids[tile]
                    )
            yield pa.record_batch({"id": ids, "root": roots, "links": links}).filter(
                links > 0
            )

    return (
        tiles.join(items, "id")
        .repartition(get_task_count(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", "second")
        .mapInArrow(compare_batches, "id long, root long, links long")
    )


def _find_linked_pairs(
    items: pa.Array, is_diagonal: bool, is_second: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's unique linked index pairs, across its two blocks or within its only block.

    A block can be empty, so an off-diagonal tile may have only one side and therefore no pairs.
    """
    if is_diagonal:
        left, right = np.nonzero(
            similarity.scores(items, items) >= similarity.threshold
        )
        return left[left < right], right[left < right]
    split = int(is_second.argmax())
    scores = (
        similarity.scores(items[:split], items[split:]) if split else np.zeros((0, 0))
    )
    left, right = np.nonzero(scores >= similarity.threshold)
    return left, split + right
