"""Size- and age-based batch triggers over arrays of arrival times, used by `batching` tasks.

Each row is added to the open batch and then closes it if the batch is full, or if the row's time is
at least the age limit after `clock`, the timestamp of the last row that closed a batch.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hirewood.functions.clock import MICROS_PER_SECOND


@dataclass(frozen=True)
class BatchLimits:
    """A batch closes at `size` rows, or on the first row `age_seconds` after the last close."""

    size: int = 10_000
    age_seconds: float = 10

    def __post_init__(self) -> None:
        if self.size < 1 or self.age_seconds < 0:
            raise ValueError(
                "A batch needs a size of at least 1 and an age of at least 0."
            )

    @property
    def age_micros(self) -> int:
        return round(self.age_seconds * MICROS_PER_SECOND)


class FeedState(NamedTuple):
    """A feed's batching state: last close time, rows read, batches closed and open batch size."""

    clock: int
    rows: int = 0
    batches: int = 0
    open_rows: int = 0


class SegmentTransition(NamedTuple):
    """The state transition for a segment of consecutive rows, valid for any initial feed state.

    The initial state only determines which row closes a batch first, always one of the first
    `size` rows. For each such candidate, `latest` is the running maximum timestamp, and the other
    arrays hold the state at the end of the segment if that row is the first to close a batch.
    """

    rows: int
    latest: np.ndarray
    clock: np.ndarray
    batches: np.ndarray
    open_rows: np.ndarray


def find_closing_rows(
    times: np.ndarray, state: FeedState, limits: BatchLimits
) -> tuple[list[int], FeedState]:
    """Return the indices of the rows that close a batch, and the state after the last row."""
    next_close = _next_closing_indices(times, limits)
    closing_rows = []
    index = _first_closing_index(state, np.maximum.accumulate(times), limits)
    clock = state.clock
    open_rows = state.open_rows + len(times)
    while index < len(times):
        closing_rows.append(index)
        clock = times[index]
        open_rows = len(times) - 1 - index
        index = next_close[index]
    return closing_rows, FeedState(
        clock, state.rows + len(times), state.batches + len(closing_rows), open_rows
    )


def build_transition(times: np.ndarray, limits: BatchLimits) -> SegmentTransition:
    """Build the state transition for a segment of rows with the given arrival times."""
    n_rows = len(times)
    next_close = _next_closing_indices(times, limits)
    n_closed = (next_close < n_rows).astype(np.int64)
    last_close = np.where(next_close < n_rows, next_close, np.arange(n_rows))
    # Pointer jumping: each pass doubles the number of closed batches that one step covers.
    while n_closed[last_close].any():
        n_closed = n_closed + n_closed[last_close]
        last_close = last_close[last_close]
    n_closed = n_closed[: limits.size]
    last_close = last_close[: limits.size]
    running_max = np.maximum.accumulate(times[: limits.size])
    return SegmentTransition(
        n_rows, running_max, times[last_close], 1 + n_closed, n_rows - 1 - last_close
    )


def apply_transition(
    state: FeedState, transition: SegmentTransition, limits: BatchLimits
) -> FeedState:
    """Return the state after the transition. Array-valued states are advanced element-wise."""
    first_close = _first_closing_index(state, transition.latest, limits)
    closes_batch = first_close < transition.rows
    first_close = np.where(closes_batch, first_close, 0)
    return FeedState(
        np.where(closes_batch, transition.clock[first_close], state.clock),
        state.rows + transition.rows,
        state.batches + np.where(closes_batch, transition.batches[first_close], 0),
        np.where(
            closes_batch,
            transition.open_rows[first_close],
            state.open_rows + transition.rows,
        ),
    )


def concatenate(
    head: SegmentTransition, tail: SegmentTransition, limits: BatchLimits
) -> SegmentTransition:
    """Compose two transitions into one that is equivalent to applying `head`, then `tail`."""
    end_states = apply_transition(
        FeedState(head.clock, head.rows, head.batches, head.open_rows), tail, limits
    )
    remaining = limits.size - len(head.latest)
    return SegmentTransition(
        end_states.rows,
        np.append(head.latest, np.maximum(tail.latest[:remaining], head.latest[-1])),
        np.append(end_states.clock, tail.clock[:remaining]),
        np.append(end_states.batches, tail.batches[:remaining]),
        np.append(end_states.open_rows, tail.open_rows[:remaining]),
    )


def _first_closing_index(
    state: FeedState, running_max: np.ndarray, limits: BatchLimits
) -> np.ndarray:
    age_limit_index = running_max.searchsorted(state.clock + limits.age_micros)
    return np.minimum(age_limit_index, limits.size - 1 - state.open_rows)


def _next_closing_indices(times: np.ndarray, limits: BatchLimits) -> np.ndarray:
    """For each row, return the next closing index if that row closes a batch (past the end if none).

    Timestamps may be out of order, so the first later row to reach the age limit is found by binary
    lifting: for decreasing k, skip blocks of 2^k rows whose maximum is before the deadline.
    """
    n_rows = len(times)
    levels = min(limits.size, n_rows).bit_length()
    maxima = [np.concatenate([times, np.full(1 << levels, np.iinfo(np.int64).max)])]
    for level in range(levels - 1):
        maxima.append(np.maximum(maxima[-1][: -(1 << level)], maxima[-1][1 << level :]))
    deadlines = times + limits.age_micros
    next_indices = np.arange(1, n_rows + 1)
    for level in reversed(range(levels)):
        next_indices += (maxima[level][next_indices] < deadlines) * (1 << level)
    return np.minimum(next_indices, np.arange(n_rows) + limits.size)
