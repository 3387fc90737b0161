"""Tests for the FM-index and substring deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hirewood.llm import queries, queries_sql, substrings
from hirewood.llm.arrays import lengths_to_bounds
from hirewood.llm.fm_index import FMIndex, WaveletTree
from hirewood.llm.frames import row_key
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    run_sql,
    split_words,
    write_documents,
)

PASSAGES = st.lists(st.lists(st.integers(0, 3), max_size=25), min_size=1, max_size=8)


def flat(passages):
    return np.fromiter(chain(*passages), np.int32), lengths_to_bounds(
        np.array(list(map(len, passages)))
    )


def brute_force_deduplicate(rows, ngram_size):
    tokenized_texts = [split_words(row[1]) for row in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(chain(*ngrams_per_doc))
    for row, words, ngrams in zip(rows, tokenized_texts, ngrams_per_doc, strict=True):
        repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(ngram_size)
        }
        yield row[0], len(words), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@settings(deadline=None)
@given(indexed=PASSAGES, asked=PASSAGES, occurrences=st.integers(1, 2))
def test_matching_statistics_match_brute_force(indexed, asked, occurrences):
    substring_counts = Counter(
        tuple(passage[start:end])
        for passage in indexed
        for end in range(len(passage) + 1)
        for start in range(end)
    )
    expected = [
        sum(
            substring_counts[tuple(passage[start : end + 1])] >= occurrences
            for end in range(start, len(passage))
        )
        for passage in indexed + asked
        for start in range(len(passage))
    ]
    min_occurrences = np.full(len(indexed + asked), occurrences)
    actual = FMIndex(*flat(indexed)).matching_statistics(
        *flat(indexed + asked), min_occurrences
    )
    assert actual.tolist() == expected


def test_wavelet_tree_ranks_are_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(2)
    words = rng.zipf(1.3, 50_000)
    _, symbols, counts = np.unique(words, return_inverse=True, return_counts=True)
    tree = WaveletTree(symbols)
    entropy = -np.sum(counts * np.log2(counts / len(symbols)))
    assert entropy <= tree.stored_bits() < entropy + 0.2 * len(symbols)

    query_symbols = rng.integers(len(counts), size=500)
    positions = rng.integers(50_001, size=500)
    expected = [
        np.sum(symbols < symbol) + np.sum(symbols[:position] == symbol)
        for symbol, position in zip(query_symbols, positions, strict=True)
    ]
    assert tree.sorted_place(query_symbols, positions).tolist() == expected


def test_deduplicated_text_digests_match_brute_force(spark, mixed_rows, tmp_path):
    rows = list(mixed_rows)
    for length in (34, 35, 36, 90):
        shared_passage = make_random_text(f"shared {length}", length)
        rows += [
            (-length, f"{make_random_text(length, 20)} {shared_passage}"),
            (-length - 1, f"{shared_passage}\tand on"),
        ]
    rows += [(-200 - n, "a " * (34 + n)) for n in range(2)]
    rows += [(-300, "b " * 36), (-301, "c d e " * 13), (-302, "f g h " * 12 + "f")]
    expected = Counter(
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining_words in brute_force_deduplicate(rows, 35)
    )
    digests = to_sorted_tuples(
        queries.without_repeated_passages(spark, write_documents(tmp_path, rows))
    )
    assert Counter(digests) == expected
    assert digests == to_sorted_tuples(
        run_sql(queries_sql.SUBSTRING_DEDUP_SQL, tmp_path)
    )


def test_splitting_skewed_anchors_preserves_results(cramped):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abc", k=400))) for n in range(150)]
    docs = make_documents_df(cramped, rows)
    anchored_df = substrings._extract_anchored_passages(
        docs.select(row_key(), "text"), 11
    )
    skew_flags_df = substrings._filter_repeated_anchors(anchored_df).selectExpr(
        "explode(passages.crowded)"
    )
    assert to_sorted_tuples(skew_flags_df.distinct()) == [(False,), (True,)]
    results = substrings.remove_repeated_passages(docs, 11).orderBy("doc_id").collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in results]
    assert actual == list(brute_force_deduplicate(rows, 11))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_documents_df(
        spark, [(1, " x\n\na b  c y\nz a b c"), (2, "a b c\n"), (3, "a  b\n")]
    )
    results = substrings.remove_repeated_passages(docs, 3).orderBy("doc_id").collect()
    assert [(row.text, row.spans) for row in results] == [
        (" x\n\ny\nz ", [(1, 4), (6, 9)]),
        ("", [(0, 3)]),
        ("a  b\n", []),
    ]
