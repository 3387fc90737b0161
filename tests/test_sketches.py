"""Approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from hirewood.plans import features, features_sql, messages, messages_sql
from hirewood.schemas import CATEGORY_CELLS, NUMBER_CELLS
from tests.helpers import timestamp_at, run_sql, to_sorted_tuples, write_tables
from tests.odd_rows import make_payload


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write more distinct tool lists than the sketches can track, some at the frequency threshold."""
    tool_lists = [f"rare {n}" for n in range(38_000)] + [
        f"common {n % 50}" for n in range(2_000)
    ]
    rows = [
        ("a", n, timestamp_at(0), None, make_payload(haveworkedwith=text))
        for n, text in enumerate(tool_lists)
    ]
    return write_tables(tmp_path_factory.mktemp("long-tail"), topic_messages=rows)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir", "long_tail_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    by_topic = defaultdict(set)
    overall = defaultdict(set)
    for record in run_sql(messages_sql.DECODED_MESSAGES, folder).to_pylist():
        for field in CATEGORY_CELLS:
            by_topic[record["topic"], field] |= {record[field]} - {None}
            overall[field] |= {record[field]} - {None}
    estimates = to_sorted_tuples(messages.approx_category_cardinality(spark, folder))
    assert [row[:2] for row in estimates] == sorted(by_topic)
    for topic, field, *counts in estimates:
        for estimate, values in zip(
            counts, (by_topic[topic, field], overall[field]), strict=True
        ):
            assert estimate == pytest.approx(
                len(values), rel=0.05, abs=2 if values else 0
            )


def test_reports_all_frequent_tool_lists_and_no_rare_ones(spark, folder):
    tool_lists = run_sql(messages_sql.DECODED_MESSAGES, folder)[
        "haveworkedwith"
    ].drop_null()
    exact_counts = Counter(tool_lists.to_pylist())
    total = len(tool_lists)
    reported = to_sorted_tuples(messages.approx_frequent_tool_lists(spark, folder))
    assert {row[0] for row in reported} >= {
        text for text in exact_counts if exact_counts[text] * 1000 >= total
    }
    for text, estimate, total_count in reported:
        assert exact_counts[text] >= total / 2000 >= abs(estimate - exact_counts[text])
        assert total_count == total


def test_percentiles_are_within_rank_error_bound(spark, folder):
    rows = run_sql(features_sql.TRAINING_FEATURES, folder)
    values = {name: sorted(rows[name].to_pylist()) for name in NUMBER_CELLS}
    count = rows.num_rows
    reported = to_sorted_tuples(features.approx_feature_quantiles(spark, folder))
    expected_keys = [
        (name, percentile)
        for name in sorted(values)
        for percentile in range(1, 100)
        if count
    ]
    assert [row[:2] for row in reported] == expected_keys
    for name, percentile, value, row_count in reported:
        lower_rank = bisect_left(values[name], value)
        upper_rank = bisect_right(values[name], value)
        assert lower_rank < upper_rank and row_count == count
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1
