"""Tests for document and vector near-duplicate detection against an all-pairs reference."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirewood.llm import embedding_dedup, queries, queries_sql
from hirewood.llm.chosen_path import (
    ChosenPath,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hirewood.llm.components import connected_components
from hirewood.llm.embedding_dedup import (
    HashTables,
    cosine_similarity,
    max_hamming_distance,
    cluster_near_duplicate_vectors,
    compute_simhash_sketches,
)
from hirewood.llm.linking import link_within_groups
from hirewood.llm.shingles import (
    SIGNATURE_LENGTH,
    compute_minhash_signatures,
    build_shingle_sets,
    compute_shingles,
)
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    run_sql,
    split_words,
    write_documents,
)


def brute_force_clusters(ids, adjacency):
    """Return a Counter of (id, minimum id in its cluster, degree) from an adjacency matrix."""
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    reachable = adjacency
    while np.any(
        (next_reachable := reachable.astype("f4") @ reachable.astype("f4") > 0)
        != reachable
    ):
        reachable = next_reachable
    non_null_members = [
        [ids[i] for i in np.flatnonzero(row) if ids[i] is not None] for row in reachable
    ]
    cluster_ids = [min(members, default=None) for members in non_null_members]
    return Counter(
        zip(ids, cluster_ids, (adjacency.sum(axis=1) - 1).tolist(), strict=True)
    )


def cluster_texts(rows):
    tokenized_texts = [split_words(row[1]) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    adjacency = [
        [9 * len(a & b) >= 4 * (len(a) + len(b)) for a in shingle_sets]
        for b in shingle_sets
    ]
    return brute_force_clusters([row[0] for row in rows], np.array(adjacency))


def mutate_text(text, seed, n_edits):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_document_clusters_match_brute_force(spark, mixed_rows, tmp_path):
    rows = list(mixed_rows)
    for n in range(40):
        words = make_random_text(f"edge {n}", 104).split()
        # The shorter texts contain exactly 80% and 79% of the full text's shingles.
        rows += [(1000 + n, " ".join(words)), (1100 + n, " ".join(words[:84]))]
        rows.append((1200 + n, " ".join(words[21:])))
    chain_words = make_random_text("chain", 400).split()
    rows += [(2000 - n, " ".join(chain_words[8 * n : 8 * n + 104])) for n in range(30)]
    actual = to_sorted_tuples(
        queries.document_duplicates(spark, write_documents(tmp_path, rows))
    )
    assert Counter(row[:3] for row in actual) == cluster_texts(rows)
    assert actual == to_sorted_tuples(
        run_sql(queries_sql.DOCUMENT_CLUSTERS_SQL, tmp_path)
    )
    assert all(
        doc_id == cluster_id for doc_id, cluster_id, _, is_kept in actual if is_kept
    )
    assert {row[1] for row in actual} == {row[1] for row in actual if row[3]}


def test_splits_large_document_cluster_with_exact_link_counts(cramped):
    original = make_random_text("crowd", 250)
    rows = [(n, mutate_text(original, n, 1 + n % 4)) for n in range(150)]
    rows += [(200 + n, original) for n in range(40)] + [
        (300 + n, make_random_text(n, 50)) for n in range(30)
    ]
    join_config = ChosenPath(bucket_sets=10, block_sets=16)
    actual = to_sorted_tuples(
        cluster_near_duplicates(make_documents_df(cramped, rows), join_config)
    )
    assert Counter(row[:3] for row in actual) == cluster_texts(rows)


def test_deduplication_shuffles_documents_once(cramped, tmp_path):
    rows = [
        (2, "a b"),
        (1, "a  b"),
        (1, "a  b"),
        (None, "a b"),
        (None, None),
        (None, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        queries.read_documents(cramped, write_documents(tmp_path, rows))
    )
    # One exchange for the documents and one for the list of documents to keep.
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, ""),
        (1, "a  b"),
    ]


def test_minhash_estimates_jaccard_similarity_for_small_and_large_sets():
    for size in (10, 100, 1000):
        texts = [
            make_random_text(n // 2, 4 + size * (5 - n % 2) // 5) for n in range(200)
        ]
        signatures = compute_minhash_signatures(*compute_shingles(pa.array(texts), 5))
        match_counts = np.sum(signatures[::2] == signatures[1::2], axis=1)
        assert abs(match_counts.mean() / SIGNATURE_LENGTH - 0.8) < 0.015
        assert match_counts.min() >= ChosenPath().least_equal_tokens()


def cluster_vectors(rows):
    def cosine(a, b):
        if (
            not a
            or not b
            or len(a) != len(b)
            or None in a + b
            or not np.isfinite(a + b).all()
        ):
            return 0
        return (
            any(a) and any(b) and math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))
        )

    adjacency = np.array([[cosine(a, b) >= 0.9 for _, a in rows] for _, b in rows])
    return brute_force_clusters([vec_id for vec_id, _ in rows], adjacency)


def make_vector_table(rows):
    ids, vectors = zip(*rows, strict=True) if rows else ((), ())
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))
    return pa.table(columns, ["vec_id", "embedding"])


def make_clustered_vectors(seed, count, noise_std):
    rng = np.random.default_rng(seed)
    return (
        rng.standard_normal(16) + noise_std * rng.standard_normal((count, 16))
    ).tolist()


def test_vector_clusters_match_brute_force(spark, tmp_path):
    vectors = [
        vector for seed in range(60) for vector in make_clustered_vectors(seed, 3, 0.33)
    ]
    vectors += [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(12)]
    vectors += [
        [1, 0, 0, 0],
        [9, 3, 3, 1],
        [18, 6, 6, 2],
        [-9, -3, -3, -1],
        *[vectors[0]] * 3,
    ]
    vectors += [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ] * 2
    rows = [
        *enumerate(vectors),
        (5, vectors[5]),
        (6, [7]),
        (None, vectors[9]),
        (None, [1, 2, 3]),
    ]
    pq.write_table(make_vector_table(rows), tmp_path / "embeddings.parquet")
    actual = to_sorted_tuples(queries.embedding_duplicates(spark, str(tmp_path)))
    assert Counter(
        (vec_id, cluster_id, degree) for vec_id, degree, cluster_id, _ in actual
    ) == cluster_vectors(rows)
    assert actual == to_sorted_tuples(
        run_sql(queries_sql.VECTOR_CLUSTERS_SQL, tmp_path, "embeddings")
    )
    assert all(
        is_kept == (vec_id == cluster_id) for vec_id, _, cluster_id, is_kept in actual
    )


def test_splits_large_vector_cluster_with_exact_link_counts(cramped):
    rows = list(
        enumerate(
            make_clustered_vectors(1, 90, 0.02)
            + make_clustered_vectors(1, 60, 0.35)
            + make_clustered_vectors(2, 40, 0.001)
        )
    )
    embeddings_df = cramped.createDataFrame(make_vector_table(rows)).withColumn(
        "digest", F.lit("extra")
    )
    actual = to_sorted_tuples(
        cluster_near_duplicate_vectors(embeddings_df, block_vectors=24)
    )
    assert Counter(
        (vec_id, cluster_id, degree) for vec_id, degree, cluster_id, _ in actual
    ) == cluster_vectors(rows)


def edited_copies():
    texts = pa.array(
        [mutate_text(make_random_text("absent", 250), n, 2) for n in range(320)]
    )
    return build_shingle_sets(*compute_shingles(texts, 5)), ChosenPath().similarity()


def noisy_copies():
    noise = np.random.default_rng(4).standard_normal((320, 256))
    return pa.array((1 + 0.19 * noise).tolist()), cosine_similarity(0.9)


@pytest.mark.parametrize("crowd", [edited_copies, noisy_copies])
def test_links_near_duplicates_in_linear_time_when_original_is_missing(spark, crowd):
    values, similarity = crowd()
    comparison_count = spark.sparkContext.accumulator(0)

    def score_and_count(left, right):
        comparison_count.add(len(left) * len(right))
        return similarity.scores(left, right)

    items_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(values)), "item": values})
    )
    items_df = items_df.selectExpr("*", "1L AS copies")
    members_df = items_df.selectExpr("7L AS group", "id", "1 / 16 AS load")
    links_df = link_within_groups(
        members_df, items_df, similarity._replace(scores=score_and_count)
    )
    degrees = to_sorted_tuples(links_df.groupBy("id").sum("links"))
    assert degrees == [(n, len(values) - 1) for n in range(len(values))]
    assert comparison_count.value < 4 * len(values)


def test_empty_block_adds_no_links(spark):
    # Each group has two blocks, and all its ids fall into the first or all into the second.
    ids = [0, 2, 4, 1, 3, 5]
    angles = [-0.4, 0, 0.4] * 2
    vectors = [[math.cos(angle), math.sin(angle)] for angle in angles]
    items_df = spark.createDataFrame(
        pa.table({"id": ids, "item": vectors, "copies": [1] * 6})
    )
    members_df = items_df.selectExpr("id % 2 AS group", "id", "0.6D AS load")
    similarity_without_cores = cosine_similarity(0.9)._replace(core_threshold=2)
    links_df = link_within_groups(members_df, items_df, similarity_without_cores)
    assert to_sorted_tuples(links_df.groupBy("id").sum("links")) == list(
        enumerate([1, 1, 2, 2, 1, 1])
    )


def test_empty_embeddings_return_no_rows(spark):
    assert cluster_near_duplicate_vectors(
        spark.createDataFrame(make_vector_table([]))
    ).isEmpty()


def make_threshold_pairs():
    base, orthogonal = np.random.default_rng(3).standard_normal((2, 2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * np.sum(base * orthogonal, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, 0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal


def test_simhash_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    left, right = (
        compute_simhash_sketches(vectors, seed=0) for vectors in make_threshold_pairs()
    )
    assert np.bitwise_count(left ^ right).sum(axis=1).max() <= max_hamming_distance(0.9)
    assert np.bitwise_count(left ^ right[::-1]).sum(
        axis=1
    ).min() > max_hamming_distance(0.9)
    assert (max_hamming_distance(1), max_hamming_distance(-1)) == (0, 256)


def test_lsh_candidates_are_deduplicated_and_exclude_unmatched_vectors(spark):
    vectors = np.random.default_rng(5).standard_normal((300, 256))
    vectors[1] = vectors[0] + 0.1 * vectors[1]
    items_df = spark.createDataFrame(make_vector_table(list(enumerate(vectors)))).toDF(
        "id", "item"
    )
    lsh_tables = HashTables.planned(len(vectors), 0.9, 0.999, 16, seed=0)
    buckets_df = embedding_dedup._assign_lsh_buckets(items_df, lsh_tables)
    candidates_df = embedding_dedup._build_candidate_groups(
        buckets_df, 0.9, block_vectors=1024
    )
    assert lsh_tables.tables > 5 and to_sorted_tuples(candidates_df.select("id")) == [
        (0,),
        (1,),
    ]


def test_planned_lsh_tables_reach_target_recall_at_threshold():
    left, right = make_threshold_pairs()
    for n_vectors in (1000, 10**7):
        lsh_tables = HashTables.planned(n_vectors, 0.9, 0.99, 128, seed=0)
        assert (
            np.any(lsh_tables.buckets(left) == lsh_tables.buckets(right), axis=1).mean()
            > 0.975
        )


def test_long_chain_forms_single_connected_component(spark):
    edges_df = spark.range(100).selectExpr(
        "xxhash64(id + 1) AS root", "xxhash64(id) AS id"
    )
    ids, components = zip(
        *to_sorted_tuples(connected_components(edges_df)), strict=True
    )
    assert (len(ids), set(components)) == (101, {min(ids)})
