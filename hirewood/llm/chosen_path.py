"""Near-duplicate detection with the Chosen Path join (Christiani, Pagh and Sivertsen, 2018).

Each shingle set is represented by a MinHash signature. A bucket samples about 1 / threshold
signature positions and, for each, partitions its sets by their value at that position. A similar
pair is therefore expected to collide in one child bucket, and a dissimilar pair in fewer. Small
buckets are searched by brute force. Large ones are split again unless they are dense (mostly
similar sets), in which case splitting would only replicate them. All repetitions run together.

Dense buckets and the pairs that pass the signature filter connect the sets into candidate groups.
Only those documents are shingled again, and each group is linked by exact Jaccard similarity.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.limits import get_task_count
from hirewood.llm import linking
from hirewood.llm.arrays import (
    binary_array,
    byte_values,
    list_bounds,
    mix64,
    concat_ranges,
    row_indices,
    run_bounds,
    rebatch_by_key,
)
from hirewood.llm.components import connected_components, min_component_ids
from hirewood.llm.frames import (
    map_texts,
    row_key,
    materialize,
    unwrap_documents,
    join_row_results,
    join_aggregates,
    wrap_documents,
)
from hirewood.llm.shingles import (
    SIGNATURE_LENGTH,
    consensus,
    jaccard,
    compute_minhash_signatures,
    build_shingle_sets,
    compute_shingles,
)
from hirewood.operators.joins import lookup_join

# Splits applied in each round before counting bucket sizes. Most sets are isolated after round one.
_SPLITS_PER_ROUND = (3, 4, 5)

# Standard deviations by which a pair's signature match rate may fall below the threshold.
_TOKEN_MARGIN = 5
_BLOCK_SHINGLES = 500_000
_EPSILON = 1e-9


class ChosenPath(NamedTuple):
    """Settings for linking texts whose `shingle_words`-grams reach a Jaccard `threshold`.

    `recall` is the minimum probability of finding a pair at the threshold. Buckets of up to
    `bucket_sets` sets are searched by brute force, and each task runs exact comparisons on blocks
    of about `block_sets` sets.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_sets: int = 250
    block_sets: int = 512
    seed: int = 0

    def runs(self) -> int:
        """Return the repetitions needed to reach `recall` at the maximum split depth."""
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(sum(_SPLITS_PER_ROUND)):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        runs = 1
        while 1 - (1 - survival_prob) ** runs < self.recall:
            runs += 1
        return runs

    def least_equal_tokens(self) -> float:
        stddev = math.sqrt(SIGNATURE_LENGTH * self.threshold * (1 - self.threshold))
        return SIGNATURE_LENGTH * self.threshold - _TOKEN_MARGIN * stddev

    def similarity(self) -> linking.Similarity:
        half_distance = (1 + self.threshold) / 2 + _EPSILON
        return linking.Similarity(
            jaccard, self.threshold, half_distance, consensus, "array<long>"
        )


def cluster_near_duplicates(
    docs: DataFrame, config: ChosenPath = ChosenPath()
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns `doc_id`, `class_id`, `n_links` (the number of other directly linked documents) and
    `kept`. A cluster is a connected component of the link graph. Its `class_id` is its minimum
    `doc_id`, null only if all are null, and `kept` flags that document. Ties are broken by a hash
    of the text, and every copy of a duplicate row gets the same flag.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than a
    shingle links only to texts with the same words, so all null and empty texts form one cluster.
    Other columns are ignored.
    """
    rows, clusters = _cluster_documents(docs, config)
    return rows.join(clusters, "digest").select(
        F.col("member.number").alias("doc_id"),
        F.col("leader.number").alias("class_id"),
        "n_links",
        (F.col("member") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return one row per cluster, with all its columns, as chosen by `cluster_near_duplicates`.

    Among rows with the same id and text, the one that sorts first by its other columns is kept.
    A null text becomes an empty string.
    """
    _, clusters = _cluster_documents(docs, config)
    leaders = materialize(clusters.select("leader.row").distinct(), "leaders")
    # Cast to the exact type of the stored key so the aggregation and the join share one shuffle.
    join_key = row_key().cast(leaders.schema["row"].dataType).alias("row")
    deduplicated = (
        wrap_documents(docs, join_key)
        .groupBy("row")
        .agg(
            F.min_by("doc", F.to_json("doc")).alias("doc"),
            F.first("text").alias("text"),
        )
    )
    return unwrap_documents(join_row_results(deduplicated, leaders, "inner"), "text")


def _cluster_documents(
    docs: DataFrame, config: ChosenPath
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `member` and `digest`, and the output of `linking.assign_clusters`."""
    texts = wrap_documents(docs, row_key()).select("row", "text")
    rows = materialize(_compute_signatures(texts, config), "tokens")
    unique_docs = linking.deduplicate_items(rows)

    shingle_load = F.least(F.col("size") / _BLOCK_SHINGLES, F.lit(1))
    load = F.greatest(shingle_load, F.lit(1 / config.block_sets))
    candidates = connected_components(
        _build_candidate_forest(unique_docs, config)
    ).join(unique_docs, "id")
    members = materialize(
        candidates.select(
            F.col("component").alias("group"),
            "id",
            load.alias("load"),
            "copies",
            "member.row",
        ),
        "neighbourhoods",
    )
    shingle_sets = materialize(
        _build_shingle_sets(texts, members, config), "shingle-sets"
    )
    groups = members.select("group", "id", "load")
    links = linking.link_within_groups(groups, shingle_sets, config.similarity())
    return rows, linking.assign_clusters(unique_docs, materialize(links, "links"))


def _compute_signatures(texts: DataFrame, config: ChosenPath) -> DataFrame:
    """Return `member`, `digest`, `tokens` (the signature) and `size` (a set size upper bound)."""

    def minhash_batch(batch: pa.RecordBatch) -> list:
        shingles, bounds = compute_shingles(batch["text"], config.shingle_words)
        signatures = compute_minhash_signatures(shingles, bounds).ravel()
        return [
            binary_array(signatures, SIGNATURE_LENGTH * np.arange(len(bounds))),
            np.diff(bounds),
        ]

    member = linking.member_key(F.col("row.doc_id"), F.col("row"))
    keyed_texts = texts.select(
        member, linking.content_digest(F.col("text")).alias("digest"), "text"
    )
    return map_texts(
        wrap_documents(keyed_texts), minhash_batch, "tokens binary, size long"
    )


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, config: ChosenPath
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [
            build_shingle_sets(*compute_shingles(batch["text"], config.shingle_words))
        ]

    candidates = join_row_results(
        texts, members.select("row", "id", "copies"), "inner"
    ).drop("row")
    return map_texts(
        wrap_documents(candidates.dropDuplicates(["id"])),
        shingle_batch,
        "item array<long>",
    )


def _build_candidate_forest(unique_docs: DataFrame, config: ChosenPath) -> DataFrame:
    """Return edges (`id`, `root`) connecting the near-duplicate candidates found by bucketing."""
    signatures = unique_docs.select("id", "tokens")
    root_paths = F.array(
        *(F.xxhash64(F.lit(config.seed), F.lit(run)) for run in range(config.runs()))
    )
    pending = signatures.withColumn("paths", root_paths)
    small_buckets, dense_buckets = [], []
    for round_num, num_splits in enumerate(_SPLITS_PER_ROUND, 1):
        buckets = _find_collision_buckets(
            materialize(_extend_paths(pending, num_splits, config), "paths")
        )
        small_buckets.append(
            buckets.filter(F.col("sets") <= config.bucket_sets).select("path", "id")
        )
        large_buckets = buckets.filter(F.col("sets") > config.bucket_sets)
        if round_num == len(_SPLITS_PER_ROUND) or large_buckets.isEmpty():
            dense_buckets.append(large_buckets)
            break
        flagged = materialize(
            _flag_dense_buckets(large_buckets, signatures, config), "large-buckets"
        )
        dense_buckets.append(flagged.filter("is_crowd"))
        sparse_buckets = flagged.filter("NOT is_crowd")
        if sparse_buckets.isEmpty():
            break
        pending = signatures.join(
            sparse_buckets.groupBy("id").agg(F.collect_set("path").alias("paths")), "id"
        )
    edges = _compare_within_buckets(
        reduce(DataFrame.union, small_buckets).join(signatures, "id"), config
    )
    return reduce(
        DataFrame.union, (df.select("id", "root") for df in dense_buckets), edges
    )


def _find_collision_buckets(assignments: DataFrame) -> DataFrame:
    """Find buckets with multiple sets, deduplicating buckets that have the same members.

    Returns `path`, `id`, `sets` (the bucket size) and `root` (the bucket's minimum id).
    """
    bucket_stats = assignments.groupBy("path").agg(
        F.count("*").alias("sets"),
        F.min("id").alias("root"),
        F.bit_xor("id").alias("members"),
    )
    by_membership = bucket_stats.filter("sets > 1").groupBy("sets", "root", "members")
    unique_buckets = by_membership.agg(F.min("path").alias("path")).drop("members")
    return materialize(
        assignments.join(unique_buckets.hint("shuffle_hash"), "path"), "buckets"
    )


def _flag_dense_buckets(
    buckets: DataFrame, signatures: DataFrame, config: ChosenPath
) -> DataFrame:
    """Add `is_crowd`: whether most sets in a bucket may be similar to its root, a random member."""

    @F.arrow_udf("int")
    def is_candidate(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = np.count_nonzero(
            _to_signature_matrix(left) == _to_signature_matrix(right), axis=1
        )
        return pa.array(matches >= config.least_equal_tokens()).cast(pa.int32())

    pairs = buckets.groupBy("id", "root").agg(F.collect_list("path").alias("paths"))
    members = lookup_join(signatures, pairs, ["id"])
    roots = members.filter("id = root").select(
        "root", F.col("tokens").alias("root_tokens")
    )
    comparisons = members.join(roots, "root").select(
        "paths", is_candidate("tokens", "root_tokens").alias("alike")
    )
    by_bucket = comparisons.withColumn("path", F.explode("paths")).groupBy("path")
    return join_aggregates(
        buckets, by_bucket.agg((F.avg("alike") > 0.5).alias("is_crowd")), "path"
    )


def _extend_paths(df: DataFrame, num_splits: int, config: ChosenPath) -> DataFrame:
    """Extend each set's `paths` by `num_splits` levels. Each path's hash seeds its own sampling."""
    min_children, extra_child_prob = divmod(1 / config.threshold, 1)

    def split_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = _to_signature_matrix(batch["tokens"])
            row_idx = row_indices(list_bounds(batch["paths"]))
            paths = batch["paths"].flatten().to_numpy().view(np.uint64)
            for _ in range(num_splits):
                counts = int(min_children) + (paths / 2.0**64 < extra_child_prob)
                child_idx = concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
                sample = mix64(np.repeat(paths, counts) + child_idx)
                row_idx = np.repeat(row_idx, counts)
                paths = mix64(sample + signatures[row_idx, sample % SIGNATURE_LENGTH])
            yield pa.record_batch(
                {"path": paths.view(np.int64), "id": batch["id"].take(row_idx)}
            )

    return df.mapInArrow(split_paths, "path long, id long")


def _compare_within_buckets(buckets: DataFrame, config: ChosenPath) -> DataFrame:
    """Compare all pairs of signatures within each small bucket and return a spanning forest."""

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "path"):
            signatures = _to_signature_matrix(batch["tokens"])
            ids = batch["id"].to_numpy()
            bounds = run_bounds(batch["path"].to_numpy())
            ends = np.repeat(bounds[1:], np.diff(bounds))
            rows = np.arange(len(ids))
            src, dst = [], []
            for offset in range(1, np.diff(bounds).max()):
                rows = rows[rows + offset < ends[rows]]
                matches = np.count_nonzero(
                    signatures[rows] == signatures[rows + offset], axis=1
                )
                src.append(rows[matches >= config.least_equal_tokens()])
                dst.append(src[-1] + offset)
            roots = min_component_ids(ids, np.concatenate(src), np.concatenate(dst))
            yield pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)

    by_bucket = buckets.repartition(get_task_count(buckets.sparkSession), "path")
    return by_bucket.sortWithinPartitions("path").mapInArrow(
        compare_signatures, "id long, root long"
    )


def _to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return byte_values(signatures)[0].view(np.uint16).reshape(-1, SIGNATURE_LENGTH)
