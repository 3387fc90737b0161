"""Skew handling: operators return correct results, and no task gets all rows of a hot key."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirewood.operators.agreement import count_agreement
from hirewood.operators.batch_list import BatchList
from hirewood.operators.joins import salted_cogroup, lookup_join, cross_join_models
from hirewood.operators.ordering import add_row_numbers, add_running_totals
from hirewood.operators.repeats import deduplicate, deduplicate_within_batches
from hirewood.plans.recovery import recover_lost_buffers
from hirewood.sources.tables import stream_table
from hirewood.sources.topics import FolderTopic
from hirewood.streaming.runner import await_all, start_stream
from tests.helpers import (
    append_rows,
    assert_frames_equal,
    timestamp_at,
    to_sorted_tuples,
    write_tables,
)

HOT_KEY_ROWS = 1200


@pytest.fixture(scope="module")
def rows(cramped):
    rng = random.Random(4)
    keys = ["hot"] * HOT_KEY_ROWS + [f"key {n % 40}" for n in range(400)]
    values = [(key, position, rng.randint(-5, 9)) for position, key in enumerate(keys)]
    rng.shuffle(values)
    return cramped.createDataFrame(
        values, "key string, place bigint, amount bigint"
    ).checkpoint()


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def make_empty_messages(topic, offsets):
    return [(topic, offset, timestamp_at(0), None, "{}") for offset in offsets]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers(rows, keys):
    numbered = add_row_numbers(rows, keys, [F.desc("amount"), "place"], "number")
    window = Window.partitionBy(*keys).orderBy(F.desc("amount"), "place")
    assert_frames_equal(
        numbered, rows.withColumn("number", F.row_number().over(window).cast("bigint"))
    )
    assert get_max_partition_rows(numbered) < HOT_KEY_ROWS / 2


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals(rows, keys):
    totals = add_running_totals(rows, keys, ["place"], {"total": "amount"})
    window = Window.partitionBy(*keys).orderBy("place")
    assert_frames_equal(totals, rows.withColumn("total", F.sum("amount").over(window)))
    assert get_max_partition_rows(totals) < HOT_KEY_ROWS / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_when_too_large_to_broadcast(cramped, rows, how):
    entries = [("hot", 1), ("key 1", 2), ("key 1", 3), ("unused", 4), (None, 5)]
    lookup_df = cramped.createDataFrame(entries, "key string, entry int")
    joined = lookup_join(rows, lookup_df, ["key"], how)
    assert_frames_equal(joined, rows.join(lookup_df, "key", how))
    assert get_max_partition_rows(joined) < HOT_KEY_ROWS / 2


def test_salted_cogroup_replicates_lookup_rows_to_every_salt_bucket(cramped, rows):
    lookup_df = cramped.createDataFrame(
        [("hot", 1), ("hot", 2)], "key string, entry int"
    )

    def count_rows(group, lookup_rows):
        return pa.table({"rows": [group.num_rows], "entries": [lookup_rows.num_rows]})

    group_sizes = to_sorted_tuples(
        salted_cogroup(
            rows, lookup_df, "key", count_rows, "rows bigint, entries bigint"
        )
    )
    hot_key_sizes = [size for size, entry_count in group_sizes if entry_count == 2]
    assert sum(hot_key_sizes) == HOT_KEY_ROWS and max(hot_key_sizes) < 100
    assert sum(size for size, _ in group_sizes) == rows.count()


def test_salted_cogroup_distributes_identical_rows(cramped):
    duplicates = cramped.range(HOT_KEY_ROWS, numPartitions=24).select(
        F.lit("hot").alias("key")
    )

    def count_rows(group, _):
        return pa.table({"rows": [group.num_rows]})

    group_sizes = salted_cogroup(
        duplicates, duplicates.limit(1), "key", count_rows, "rows bigint"
    )
    total, largest = group_sizes.agg(F.sum("rows"), F.max("rows")).first()
    assert total == HOT_KEY_ROWS and largest <= HOT_KEY_ROWS / 4


def test_deduplicate_within_batches_keeps_every_key(spark):
    keys = [("a", 1), ("a", None), (None, 1), (None, None), ("", 1), ("b", 1), ("a", 2)]
    duplicates = spark.createDataFrame(keys * 5, "name string, number int").coalesce(1)
    assert_frames_equal(
        deduplicate_within_batches(duplicates, duplicates.columns),
        duplicates.distinct(),
    )


def test_stream_drops_most_duplicates_before_shuffle(cramped, tmp_path):
    offsets = [
        offset
        for unique_offset in range(1, HOT_KEY_ROWS + 1)
        for offset in (0, unique_offset)
    ]
    append_rows(tmp_path, "topic_messages", make_empty_messages("a", offsets))
    messages = stream_table(cramped, str(tmp_path), "topic_messages")
    deduplicated = deduplicate(messages, ["topic", "msg_offset"]).select("msg_offset")
    collected = []
    query = start_stream(
        deduplicated,
        str(tmp_path / "job"),
        lambda df, _: collected.extend(to_sorted_tuples(df)),
    )
    await_all(query)
    assert sorted(collected) == [(offset,) for offset in range(HOT_KEY_ROWS + 1)]
    state_metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert state_metrics["numDroppedDuplicateRows"] < HOT_KEY_ROWS / 4


def test_streaming_hot_topic_from_latest_offset_avoids_skew(cramped, tmp_path):
    append_rows(
        tmp_path, "topic_messages", make_empty_messages("hot", range(HOT_KEY_ROWS))
    )
    stream = FolderTopic(str(tmp_path)).stream_new(cramped, str(tmp_path / "job"))
    new_messages = make_empty_messages(
        "hot", range(HOT_KEY_ROWS, 2 * HOT_KEY_ROWS)
    ) + make_empty_messages("new", [0])
    append_rows(tmp_path, "topic_messages", new_messages)
    with_partition_id = stream.select("*", F.spark_partition_id())
    collected = []
    await_all(
        start_stream(
            with_partition_id,
            str(tmp_path / "job"),
            lambda df, _: collected.extend(to_sorted_tuples(df)),
        )
    )
    assert [row[:-1] for row in collected] == new_messages
    assert max(Counter(row[-1] for row in collected).values()) < HOT_KEY_ROWS / 2


def test_recovering_many_consumer_groups_in_one_batch_avoids_skew(cramped, tmp_path):
    commits = [(f"group {n}", "a", timestamp_at(0), n) for n in range(50)]
    messages = make_empty_messages("a", range(60))
    folder = write_tables(tmp_path, consumer_commits=commits, topic_messages=messages)
    recovered = recover_lost_buffers(cramped, folder)
    expected = [
        (group, "a", n, 1, "{}")
        for group, _, _, last_offset in commits
        for n in range(last_offset + 1)
    ]
    assert to_sorted_tuples(recovered) == sorted(expected)
    assert get_max_partition_rows(recovered) < len(expected) / 2


def test_only_oversized_batches_stay_distributed(rows):
    counts = rows.groupBy("key").agg(F.count("*").alias("row_count")).checkpoint()
    regular, oversized = BatchList("key", counts.select("key"), counts).split(rows)
    assert to_sorted_tuples(oversized.groupBy("key").count()) == [("hot", HOT_KEY_ROWS)]
    assert_frames_equal(regular.unionByName(oversized), rows)
    assert get_max_partition_rows(oversized) < HOT_KEY_ROWS / 2


def test_split_excludes_unlisted_keys(rows):
    counts = rows.groupBy("key").agg(F.count("*").alias("row_count")).checkpoint()
    is_listed = ~F.col("key").isin("hot", "key 1")
    batch_list = BatchList("key", counts.filter(is_listed).select("key"), counts)
    regular, oversized = batch_list.split(rows)
    assert_frames_equal(regular, rows.filter(is_listed))
    assert oversized.isEmpty()


@pytest.mark.parametrize("count", [0, 5])
def test_cross_join_pairs_each_model_with_each_row_once(cramped, rows, count):
    joined = cross_join_models(rows, cramped.range(count))
    counts_by_model = joined.groupBy("id").agg(F.count("*"), F.count_distinct("place"))
    assert to_sorted_tuples(counts_by_model) == [
        (model, rows.count(), rows.count()) for model in range(count)
    ]


def test_agreement_with_more_models_than_fit_in_one_matrix(spark):
    predictions = spark.range(2500).selectExpr(
        "id % 250 AS request_id",
        "id AS model_id",
        "string(id < 500) AS employment_status",
    )
    pairs = [(a, b) for a in range(2500) for b in range(a + 250, 2500, 250)]
    assert to_sorted_tuples(count_agreement(predictions)) == [
        (a, b, 1, (a < 500) == (b < 500)) for a, b in pairs
    ]
