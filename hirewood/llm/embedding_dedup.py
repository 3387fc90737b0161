"""Near-duplicate vector detection with p-stable LSH (Datar et al., 2004) and exact cosine checks.

Unit vectors with cosine similarity c are at Euclidean distance sqrt(2 - 2c). Each hash table
projects them onto random Gaussian directions and quantizes the result to a grid, whose cells are
the buckets. Similar vectors collide in at least one table with a known probability.

Only a 32-byte SimHash sketch is shuffled to the buckets, regardless of dimension. It holds the
signs of additional projections, which differ in proportion to the angle (Charikar, 2002). Full
vectors are fetched and compared exactly only if their sketch has a candidate match in a bucket.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.limits import get_task_count
from hirewood.llm import linking
from hirewood.llm.arrays import (
    binary_array,
    byte_values,
    mix64,
    run_bounds,
    rebatch_by_key,
)
from hirewood.llm.components import connected_components, min_component_ids
from hirewood.llm.frames import materialize

# Grid cell width, as a multiple of the maximum distance between linked vectors.
_WIDTH_IN_RADII = 4
_PROJECTIONS_PER_STEP = 1 << 21
_EPSILON = 1e-9

_SKETCH_BITS = 256
# Probability that the sketch filter rejects a pair exactly at the cosine threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6


class HashTables(NamedTuple):
    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def planned(
        cls, vectors: int, min_cosine: float, recall: float, bucket_size: int, seed: int
    ) -> "HashTables":
        """Choose enough projections to limit buckets to about `bucket_size` unrelated vectors, then
        enough tables for a pair at `min_cosine` to collide with probability `recall`.
        """
        radius = math.sqrt(max(2 - 2 * min_cosine, _EPSILON))
        width = _WIDTH_IN_RADII * radius
        p_unrelated = _collision_probability(width / math.sqrt(2))
        projections = max(
            math.ceil(math.log(bucket_size / max(vectors, 1), p_unrelated)), 1
        )
        p_similar = _collision_probability(_WIDTH_IN_RADII) ** projections
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_similar)), projections, width, seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids, with one row per unit vector and one column per table."""
        dimension = unit_vectors.shape[1]
        count = self.tables * self.projections
        rng = np.random.default_rng([self.seed, dimension])
        directions = rng.standard_normal((dimension, count))
        shifts = rng.random(count)
        cells = np.floor(unit_vectors @ directions / self.width + shifts).astype(
            np.int64
        )
        salted = mix64(cells + rng.integers(1 << 62, size=count))
        return (
            salted.reshape(-1, self.tables, self.projections).sum(axis=2).view(np.int64)
        )


def compute_simhash_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return each vector's sketch as a row of 64-bit words, one sign bit per random hyperplane."""
    rng = np.random.default_rng([seed, vectors.shape[1], _SKETCH_BITS])
    normals = rng.standard_normal((vectors.shape[1], _SKETCH_BITS))
    return np.packbits(vectors @ normals > 0, axis=1).view(np.uint64)


def max_hamming_distance(min_cosine: float) -> int:
    """Return the Hamming distance cutoff for sketches, derived from the binomial distribution."""
    p_flip = math.acos(min_cosine) / math.pi
    probabilities = (
        math.comb(_SKETCH_BITS, bits)
        * p_flip**bits
        * (1 - p_flip) ** (_SKETCH_BITS - bits)
        for bits in range(_SKETCH_BITS)
    )
    return sum(
        cdf < 1 - _SKETCH_FALSE_NEGATIVE_RATE for cdf in accumulate(probabilities)
    )


def cosine_similarity(min_cosine: float) -> linking.Similarity:
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _EPSILON
    return linking.Similarity(
        _pairwise_cosine,
        min_cosine,
        half_angle_cosine,
        _mean_direction,
        "array<double>",
    )


def cluster_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows into connected components of near-duplicates.

    Two vectors are linked if their double-precision cosine similarity is at least `min_cosine`. LSH
    finds a pair exactly at the threshold with probability `recall`, minus 1e-6 for the sketch
    filter, and closer pairs with higher probability. All links within the resulting clusters are
    counted. Vectors that are null, empty, zero or contain a null or non-finite value are never
    linked, nor are pairs of vectors with different dimensions.

    Returns, per row, `vec_id`, `n_links` (the number of other directly linked rows), `component_id`
    (the cluster's minimum `vec_id`, null only if all are null) and `kept` (whether the two ids are
    equal). Rows with a null or duplicate id are processed normally, and other columns are ignored.
    """
    vector = F.col("embedding")
    rows = embeddings.select(
        linking.member_key(F.col("vec_id")),
        F.when(_is_finite_nonzero_vector(vector), linking.content_digest(vector)).alias(
            "digest"
        ),
        vector.alias("item"),
    )
    items = linking.deduplicate_items(rows.filter(F.col("digest").isNotNull()))
    tables = HashTables.planned(
        items.count(), min_cosine, recall, block_vectors // 8, seed
    )
    cosine = cosine_similarity(min_cosine)
    load = F.lit(1 / block_vectors).alias("load")

    buckets = materialize(_assign_lsh_buckets(items, tables), "buckets")
    candidates = _build_candidate_groups(buckets, min_cosine, block_vectors).select(
        "*", load
    )
    components = connected_components(
        linking.link_within_groups(candidates, items, cosine)
    )
    # A pair can collide in many tables, so count links in a second pass over the components.
    groups = materialize(
        components.select(F.col("component").alias("group"), "id", load), "groups"
    )
    links = materialize(linking.link_within_groups(groups, items, cosine), "links")

    vec_id = F.col("member.number")
    component_id = F.coalesce("leader", "member")["number"]
    return rows.join(linking.assign_clusters(items, links), "digest", "left").select(
        vec_id.alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def _collision_probability(ratio: float) -> float:
    """Return a pair's collision probability for one projection. `ratio` is width / distance."""
    p_within_width = math.erf(ratio / math.sqrt(2))
    return p_within_width + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio


def _is_finite_nonzero_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so checking the minimum and maximum covers every element.
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def _assign_lsh_buckets(items: DataFrame, tables: HashTables) -> DataFrame:
    chunk_size = max(_PROJECTIONS_PER_STEP // (tables.tables * tables.projections), 1)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["item"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                same_dim_rows = batch.filter(dimensions == dimension)
                for start in range(0, len(same_dim_rows), chunk_size):
                    chunk = same_dim_rows.slice(start, chunk_size)
                    vectors, norms = _to_scaled_matrix(chunk["item"])
                    buckets = tables.buckets(vectors / norms[:, None])
                    sketches = compute_simhash_sketches(vectors, tables.seed)
                    bounds = sketches.shape[1] * np.arange(len(chunk) + 1)
                    sketch_batch = pa.record_batch(
                        {"id": chunk["id"], "sketch": binary_array(sketches, bounds)}
                    )
                    replicated = sketch_batch.take(
                        np.repeat(np.arange(len(chunk)), tables.tables)
                    )
                    yield replicated.append_column("group", pa.array(buckets.ravel()))

    return items.select("id", "item").mapInArrow(
        hash_vectors, "id long, sketch binary, group long"
    )


def _build_candidate_groups(
    buckets: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return (`group`, `id`) rows to compare exactly. Buckets over one block are not filtered."""
    sizes = buckets.groupBy("group").count()
    large_buckets = materialize(
        sizes.filter(F.col("count") > block_vectors).select("group"), "large-buckets"
    )
    filtered = _group_by_sketch(
        buckets.join(large_buckets, "group", "left_anti"),
        max_hamming_distance(min_cosine),
    )
    unfiltered = buckets.join(large_buckets, "group", "left_semi").select("group", "id")
    return materialize(filtered.distinct().union(unfiltered), "candidates")


def _group_by_sketch(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the connected components of similar sketches within each bucket.

    The group id is a hash of the member ids, so a group found in many tables yields identical rows.
    """

    def cluster_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            ids = batch["id"].to_numpy()
            sketches = (
                byte_values(batch["sketch"])[0]
                .view(np.uint64)
                .reshape(len(ids), -1)
                .T.copy()
            )
            roots = np.arange(len(ids))
            for start, stop in pairwise(run_bounds(batch["group"].to_numpy())):
                if stop - start > 1:
                    src, dst = _find_close_sketch_pairs(
                        sketches[:, start:stop], max_distance
                    )
                    if len(src):
                        roots[start:stop] = min_component_ids(
                            roots[start:stop], src, dst
                        )
            group_ids = np.zeros(len(ids), np.uint64)
            np.add.at(group_ids, roots, mix64(ids))
            groups = pa.record_batch(
                {"group": group_ids[roots].view(np.int64), "id": ids}
            )
            yield groups.filter(np.bincount(roots)[roots] > 1)

    by_bucket = buckets.repartition(get_task_count(buckets.sparkSession), "group")
    return by_bucket.sortWithinPartitions("group").mapInArrow(
        cluster_sketches, "group long, id long"
    )


def _find_close_sketch_pairs(
    sketches: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of column indices within Hamming distance `max_distance`."""
    distances = np.zeros((sketches.shape[1], sketches.shape[1]), np.uint16)
    for word in sketches:
        distances += np.bitwise_count(word[:, None] ^ word)
    src, dst = np.divmod(np.flatnonzero(distances <= max_distance), len(distances))
    return src[src < dst], dst[src < dst]


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _mean_direction(vectors: pa.Array) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(vectors)
    return np.mean(matrix / norms[:, None], axis=0)


def _pairwise_cosine(left: pa.Array, right: pa.Array) -> np.ndarray:
    left_matrix, left_norms = _to_scaled_matrix(left)
    right_matrix, right_norms = (
        (left_matrix, left_norms) if right is left else _to_scaled_matrix(right)
    )
    return left_matrix @ right_matrix.T / np.outer(left_norms, right_norms)
