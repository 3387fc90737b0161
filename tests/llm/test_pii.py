"""Tests for the PII patterns and tagger. All names, addresses, numbers and secrets are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirewood.llm import pii, queries
from hirewood.llm.pii_examples import generate_synthetic_examples
from hirewood.llm.pii_features import Tokens
from hirewood.llm.pii_patterns import sort_spans, find_pattern_spans
from hirewood.llm.skip_chain import Graph, SkipChainCrf
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import make_documents_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- ()é07",
    "x@y.z",
    "1.2.",
    "255.",
    "256",
    "4111111111111111",
    "+1 202",
    "0" * 7,
]


def is_valid(kind, candidate):
    digits = [int(char) for char in candidate if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    validity_by_kind = {
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }
    return validity_by_kind.get(kind, True)


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def lines(mixed_rows):
    return [
        line for _, text, source in mixed_rows if source for line in text.split("\n")
    ]


@pytest.fixture(scope="module")
def tagger(lines):
    return pii.train_tagger(generate_synthetic_examples(lines[::2], 1024))


def extract_mentions(text, tagger):
    (spans,) = pii.tag_texts(pa.array([text]), tagger)
    return [(span.kind, text[span.start : span.end]) for span in spans]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [
        span[:3] for span in sort_spans(find_pattern_spans(text))
    ] == brute_force_spans(text)


def test_scans_very_long_character_runs_without_truncation():
    text = "a" * 300_000 + "@ " + "1" * 300_000 + ".2 " + "0" * 9000 + ".1.2.3"
    assert [(span.kind, span.end) for span in find_pattern_spans(text)] == [
        ("ip", len(text))
    ]


def test_belief_propagation_is_exact_on_trees_and_approximate_with_one_cycle():
    rng = np.random.default_rng(0)
    model = SkipChainCrf(rng.normal(size=(3, 5)), -rng.random((2, 3, 3)))
    for n_chain_edges, tolerance in ((3, 1e-9), (4, 1e-2)):
        chain_edges = np.stack([np.arange(n_chain_edges), np.arange(n_chain_edges) + 1])
        graph = Graph(np.arange(5)[None], chain_edges, np.array([[1], [4]]))
        exact = np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            pairwise_score = (
                model.potentials[0][*labels[chain_edges]].sum()
                + model.potentials[1][*labels[[1, 4]]]
            )
            exact[labels, range(5)] += np.exp(
                model.weights[labels, range(5)].sum() + pairwise_score
            )
        assert np.allclose(
            model.marginals(graph), exact / exact.sum(axis=0), atol=tolerance
        )


def test_tagger_precision_and_recall_on_held_out_examples(lines, tagger):
    texts, true_spans = zip(
        *generate_synthetic_examples(lines[1::2], 400, seed=1), strict=True
    )
    tokens = Tokens(pa.array(texts))
    expected = tokens.labels(true_spans)
    predicted = tokens.labels(pii.tag_texts(pa.array(texts), tagger))
    true_positives = np.sum((expected == predicted) & (expected > 0))
    assert true_positives / np.sum(predicted > 0) > 0.95
    assert true_positives / np.sum(expected > 0) > 0.9


def test_context_cue_propagates_to_distant_mentions(tagger):
    text_without_cue = "à Lisbon. The trip was long and Okafor was tired, so we took Okafor's bag in Lisbon."
    assert extract_mentions(text_without_cue, tagger) == []
    assert extract_mentions(f"Dr. Okafor came {text_without_cue}", tagger) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "Okafor's"),
    ]


def test_pattern_match_propagates_to_similar_tokens(tagger):
    text = "ring +1 (202) 555-0142 now, or later just 555-0142 please, but not 555-0199 today"
    assert extract_mentions(text, tagger) == [
        ("phone", "+1 (202) 555-0142"),
        ("phone", "555-0142"),
    ]


@pytest.mark.parametrize(
    "frame",
    [
        "password={}",
        "PASSWD = '{}'",
        '{{"password": "{}"}}',
        "api_key={};",
        "Bearer {}",
    ],
)
def test_detects_assigned_secret_and_later_occurrences(tagger, frame):
    secret = "9f2c41d7e0ab55c3d1"
    text = f"é we set {frame.format(secret)} last week, and {secret} still works"
    assert extract_mentions(text, tagger) == [("secret", secret)] * 2


@pytest.mark.parametrize(
    "key", ["AKIA" + "Z7" * 8, "AKIA" + "Z" * 16, "ghp_" + "x7" * 18]
)
def test_detects_provider_api_keys_without_context_cue(tagger, key):
    assert extract_mentions(f"we left {key} in the log.", tagger) == [("secret", key)]


@pytest.mark.parametrize(
    "second",
    [
        ("card", "4111111111111111"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "192.0.2.17"),
    ],
)
def test_splits_adjacent_numbers_into_separate_spans(tagger, second):
    phone = "+1 (202) 555-0142"
    assert extract_mentions(f"we have {phone} {second[1]} on file", tagger) == [
        ("phone", phone),
        second,
    ]


@pytest.mark.parametrize(
    "phone",
    [
        *(
            "(202) 555-0142",
            "(202)555-0142",
            "202-555-0142",
            "202.555.0142",
            "202 555 0142",
        ),
        *(
            "1-800-555-0142",
            "030 5550142",
            "020 7946 0958",
            "(020) 7946 0958",
            "0161 496 0142",
        ),
        *("07700 900142", "01 99 00 12 34"),
    ],
)
def test_detects_local_phone_numbers_without_context_cue(tagger, phone):
    for template in ("reach me at {}", "{} is where I am", "Try {}, or write."):
        assert extract_mentions(template.format(phone), tagger) == [("phone", phone)]


def test_ignores_numbers_that_only_resemble_phone_numbers(tagger):
    text = "on 01.02.2024 12:30, part 978-202-555-0142-7 (2019) 123-145 in 01 02 03 04 05 06 07"
    assert extract_mentions(text, tagger) == []


def test_ignores_non_sensitive_assignments_and_numbers(tagger):
    text = "=== size=1024 commit=9f2c41d7e0ab55c3 a secret garden, 2001 2002 2003 2008 2009 AKIA ="
    assert extract_mentions(text, tagger) == []
    assert extract_mentions("password=", tagger) == []


def test_digests_match_brute_force_and_clean_texts_have_no_spans(
    spark, mixed_dir, mixed_rows
):
    expected, clean_doc_ids = Counter(), set()
    for doc_id, text, _ in mixed_rows:
        spans = brute_force_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()] += 1
        clean_doc_ids |= set() if re.search("[0-9@]", text or "") else {doc_id}
    actual = to_sorted_tuples(queries.personal_data(spark, mixed_dir))
    assert Counter(row[:-1] for row in actual) == expected
    assert all(row[-1].count(":") >= 2 * sum(row[1:5]) for row in actual)
    assert not any(row[-1] for row in actual if row[0] in clean_doc_ids)


def test_redaction_covers_overlapping_spans(spark, tagger):
    rows = [
        (1, "é ann@mail.example, +378282246310005; password: hunter2abc9 ok"),
        (2, None),
    ]
    redacted_df = pii.find_personal_data(
        make_documents_df(spark, rows), tagger, redact=True
    )
    assert to_sorted_tuples(redacted_df.select("doc_id", "text")) == [
        (1, "é <EMAIL>, <PHONE>; password: <SECRET> ok"),
        (2, ""),
    ]
