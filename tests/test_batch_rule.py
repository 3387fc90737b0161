"""Test the vectorized size-or-age batching rule against a row-by-row reference implementation."""

from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirewood.operators.batch_rule import (
    BatchLimits,
    FeedState,
    apply_transition,
    find_closing_rows,
    concatenate,
    build_transition,
)
from tests import brute_force

batch_limits_strategy = st.builds(
    BatchLimits, st.integers(1, 12), st.sampled_from([0, 1, 5, 10])
)
thorough_settings = settings(max_examples=400, deadline=None, database=None)


@st.composite
def pieces_of_a_feed(draw):
    """Generate randomly sized chunks of arrival times with ties, gaps and out-of-order values."""
    deltas = draw(
        st.lists(st.sampled_from([0, 0, 1, 1, 2, 5, 10, 30, -1, -12]), min_size=1)
    )
    split_points = draw(st.sets(st.integers(1, len(deltas))))
    arrival_times = np.array(list(accumulate(deltas))) * 1_000_000
    return np.split(arrival_times, sorted(split_points - {len(deltas)}))


@thorough_settings
@given(pieces_of_a_feed(), batch_limits_strategy)
def test_chunked_batch_boundaries_match_reference(chunks, limits):
    state, closing_rows = FeedState(chunks[0][0]), []
    for chunk in chunks:
        row_offset = state.rows
        indices, state = find_closing_rows(chunk, state, limits)
        closing_rows += [row_offset + i for i in indices]
    expected = brute_force.cut(np.concatenate(chunks), limits.size, limits.age_micros)
    assert closing_rows == [
        i for i, (_, _, closed_by) in enumerate(expected) if closed_by
    ]
    assert (state.rows, state.batches) == (len(expected), len(closing_rows))


@thorough_settings
@given(
    pieces_of_a_feed(), batch_limits_strategy, st.integers(-40, 40), st.integers(0, 11)
)
def test_combined_transition_matches_row_scan_from_any_state(
    chunks, limits, start_seconds, open_rows
):
    state = FeedState(start_seconds * 1_000_000, 100, 7, open_rows % limits.size)
    transitions = (build_transition(chunk, limits) for chunk in chunks)
    combined = reduce(partial(concatenate, limits=limits), transitions)
    assert len(combined.latest) <= limits.size
    assert (
        apply_transition(state, combined, limits)
        == find_closing_rows(np.concatenate(chunks), state, limits)[1]
    )


@pytest.mark.parametrize(("size", "age_seconds"), [(0, 10), (10, -1)])
def test_rejects_invalid_limits(size, age_seconds):
    with pytest.raises(ValueError):
        BatchLimits(size, age_seconds)
