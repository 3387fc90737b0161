"""Batch feeds of any length by size or age.

Each batch boundary depends on the previous one, but rows are shuffled once and batched in parallel:

1. Sort the rows into slices, so that a long feed spans many tasks.
2. Summarize each slice's first and last segment (one feed's rows) as a state transition.
3. Apply the transitions in order to compute each slice's entry state.
4. Assign batches independently within each slice.

A task holds one Arrow batch at a time, and a transition's length is bounded by the batch size.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewood.functions.clock import epoch_micros
from hirewood.functions.names import batch_file_name
from hirewood.limits import get_max_broadcast_bytes
from hirewood.operators import batch_rule
from hirewood.operators.batch_rule import BatchLimits, FeedState, SegmentTransition
from hirewood.operators.ordering import Order, count_slices, sort_into_slices
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.workspace import materialize

_SEGMENT_KEYS = ["_feed", "_slice"]
_TRANSITIONS_SCHEMA = (
    "_feed string, _slice bigint, _start bigint, rows bigint, latest array<bigint>, "
    "clock array<bigint>, batches array<bigint>, open_rows array<bigint>"
)
_TRANSITION_BYTES_PER_ROW = 32
_ENTRY_STATES_SCHEMA = "_feed string, _slice bigint, _entry array<bigint>"
_ASSIGNMENT_SCHEMA = (
    "row_no bigint, batch_no bigint, batch_pos bigint, closed_by string"
)


def assign_batches(
    rows: DataFrame,
    feed: str | None,
    order_by: Order,
    limits: BatchLimits,
    start_clock: str = "arrived_at",
) -> DataFrame:
    """Assign rows to batches per `feed`, sorted by `order_by` and timed by `arrived_at`.

    If `feed` is None, all rows form one feed. Adds 1-based `row_no`, `batch_no` and `batch_pos`,
    and `closed_by`: `size` or `age` on the row that closes its batch, otherwise null. The age timer
    starts at the first row's `start_clock`. Rows pass through Arrow, so join wide columns later.
    """
    sliced = sort_into_slices(rows, [feed, *order_by] if feed else order_by)
    return cut_slices(sliced, feed, limits, start_clock)


def cut_slices(
    sliced: DataFrame,
    feed: str | None,
    limits: BatchLimits,
    start_clock: str = "arrived_at",
) -> DataFrame:
    """Like `assign_batches`, but take `sort_into_slices` output, reusable with other limits."""
    timestamped = sliced.select(
        "*",
        (F.col(feed) if feed else F.lit("")).alias("_feed"),
        epoch_micros(F.col("arrived_at")).alias("_time"),
        epoch_micros(F.col(start_clock)).alias("_start"),
    )
    num_slices, entries = count_slices(sliced), None
    if num_slices > 1:
        times = timestamped.select(*_SEGMENT_KEYS, "_start", "_time")
        transitions = times.mapInArrow(
            partial(_summarize_boundary_feeds, limits=limits), _TRANSITIONS_SCHEMA
        )
        entries = _compute_entry_states(transitions, num_slices, limits)
    input_schema = sliced.drop("_slice", "_place").schema
    with_state = _with_entry_state(timestamped, entries).select(
        *input_schema.names, "_feed", "_time", "_entry"
    )
    return with_state.mapInArrow(
        partial(_assign_slice_batches, columns=input_schema.names, limits=limits),
        f"{input_schema.toDDL()}, {_ASSIGNMENT_SCHEMA}",
    )


def assign_batches_by_boundaries(
    rows: DataFrame, boundaries: DataFrame, feed: str, order_by: Sequence[str]
) -> DataFrame:
    """Add `batch_no` and `batch_pos` to wide rows using precomputed batch boundaries.

    `boundaries` is broadcast and holds each `batch_no` with the `feed` and `order_by` values of its
    last row. Rows after their feed's last boundary are dropped. Only the keys leave the JVM, and
    rows are not shuffled unless `batch_pos` is read, which moves each batch into one task.
    """
    keys = [feed, *order_by]
    sort_keys = [(key, "ascending") for key in keys]
    boundary_table = (
        boundaries.select(*keys, "batch_no")
        .toArrow()
        .sort_by(sort_keys, null_placement="at_start")
    )
    broadcast_boundaries = rows.sparkSession.sparkContext.broadcast(
        boundary_table.combine_chunks()
    )

    @F.arrow_udf("int")
    def lookup_batch_no(key: pa.Array) -> pa.Array:
        return _lookup_batch_numbers(
            pa.Table.from_struct_array(key), broadcast_boundaries.value
        )

    assigned = block_filter_pushdown(
        rows.withColumn("batch_no", lookup_batch_no(F.struct(*keys))), "batch_no"
    )
    position = F.row_number().over(
        Window.partitionBy("batch_no", feed).orderBy(*order_by)
    )
    return assigned.where("batch_no IS NOT NULL").withColumn(
        "batch_pos", position.cast("bigint")
    )


def summarize_batches(
    assigned: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per batch with `row_count`, `extra_aggs` and `closed_by` (`end` if open)."""
    return assigned.groupBy(*keys, F.col("batch_no").cast("int").alias("batch_no")).agg(
        F.count("*").alias("row_count"),
        *extra_aggs,
        F.when(F.bool_or(F.col("closed_by") == "size"), "size")
        .when(F.bool_or(F.col("closed_by") == "age"), "age")
        .otherwise("end")
        .alias("closed_by"),
    )


def offset_range() -> list[Column]:
    """Return the aggregate expressions for `first_offset` and `last_offset`."""
    return [
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]


def with_file_positions(assigned: DataFrame) -> DataFrame:
    """Add each batched row's output `file_name` and `line_no`, accounting for the header line."""
    return assigned.withColumns(
        {
            "file_name": batch_file_name(F.col("batch_no")),
            "line_no": F.col("batch_pos") + 1,
        }
    )


def _lookup_batch_numbers(keys: pa.Table, boundaries: pa.Table) -> pa.Array:
    """Binary search the sorted `boundaries` for each row's `batch_no`.

    A row matches the first boundary of its feed at or after it, or gets null if there is none.
    """
    if not boundaries.num_rows:
        return pa.nulls(keys.num_rows, pa.int32())
    positions = np.zeros(keys.num_rows, np.int64)
    last_index = boundaries.num_rows - 1
    for bit in reversed(range(boundaries.num_rows.bit_length())):
        candidates = boundaries.take(np.minimum(positions + (1 << bit) - 1, last_index))
        positions += _precedes(candidates, keys, keys.column_names) * (1 << bit)
    matched = boundaries.take(np.minimum(positions, last_index))
    is_unmatched = (positions > last_index) | _precedes(
        keys, matched, keys.column_names[:1]
    )
    return pa.array(matched["batch_no"].to_numpy(), pa.int32(), mask=is_unmatched)


def _precedes(left: pa.Table, right: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of rows where `left` sorts before `right` in Spark's nulls-first order."""

    def less_than(lhs: pa.ChunkedArray, rhs: pa.ChunkedArray) -> pa.ChunkedArray:
        return pc.coalesce(pc.less(lhs, rhs), rhs.is_valid())

    *leading_columns, last_column = columns
    is_before = less_than(left[last_column], right[last_column])
    for name in reversed(leading_columns):
        lhs, rhs = left[name], right[name]
        is_before = pc.or_(
            less_than(lhs, rhs), pc.and_not(is_before, less_than(rhs, lhs))
        )
    return is_before.to_numpy()


def _compute_entry_states(
    transitions: DataFrame, num_slices: int, limits: BatchLimits
) -> DataFrame:
    """Compute segment entry states, using tree aggregation if transitions don't fit in one task."""
    transition_bytes = _TRANSITION_BYTES_PER_ROW * limits.size
    fan_in = max(
        2, get_max_broadcast_bytes(transitions.sparkSession) // transition_bytes
    )
    children = transitions.withColumns(
        {"_child": F.col("_slice"), "_slice": F.floor(F.col("_slice") / fan_in)}
    )
    entries = None
    if num_slices > fan_in:
        children = materialize(children)
        parents = children.groupBy(*_SEGMENT_KEYS).applyInPandas(
            lambda group: _merge_child_segments(group, limits), _TRANSITIONS_SCHEMA
        )
        entries = _compute_entry_states(parents, math.ceil(num_slices / fan_in), limits)
    grouped = _with_entry_state(children, entries).groupBy(*_SEGMENT_KEYS)
    return grouped.applyInPandas(
        lambda group: _compute_child_entry_states(group, limits), _ENTRY_STATES_SCHEMA
    )


def _with_entry_state(df: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Add `_entry`, an array of `FeedState` fields. A new feed has only its start time."""
    entry_state = F.array("_start")
    if entries is not None:
        # Safe to broadcast: at most two states per slice, regardless of its row and feed counts.
        df = df.join(F.broadcast(entries), _SEGMENT_KEYS, "left")
        entry_state = F.coalesce("_entry", entry_state)
    return df.withColumn("_entry", entry_state)


def _iter_feeds(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """For each feed in a slice, yield its first row and an iterator over all its rows in chunks."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["_feed"]).run_ends.to_pylist()]
        )
    )
    for _, feed_chunks in groupby(chunks, key=lambda chunk: chunk["_feed"][0].as_py()):
        first_chunk = next(feed_chunks)
        yield first_chunk[:1].to_pylist()[0], chain([first_chunk], feed_chunks)


def _summarize_boundary_feeds(
    batches: Iterable[pa.RecordBatch], limits: BatchLimits
) -> Iterator[pa.RecordBatch]:
    """Yield transitions for a slice's first and last feed, the only ones that can span slices."""
    boundary_segments = []
    for first_row, chunks in _iter_feeds(batches):
        transitions = (
            batch_rule.build_transition(chunk["_time"].to_numpy(), limits)
            for chunk in chunks
        )
        boundary_segments = [
            *boundary_segments[:1],
            _build_segment_row(first_row, transitions, limits),
        ]
    if boundary_segments:
        yield pa.RecordBatch.from_pylist(boundary_segments)


def _merge_child_segments(children: pd.DataFrame, limits: BatchLimits) -> pd.DataFrame:
    children = children.sort_values("_child")
    return pd.DataFrame(
        [_build_segment_row(children.iloc[0], _iter_segments(children), limits)]
    )


def _compute_child_entry_states(
    children: pd.DataFrame, limits: BatchLimits
) -> pd.DataFrame:
    children = children.sort_values("_child")
    state, entries = FeedState(*children["_entry"].iloc[0]), []
    for transition in _iter_segments(children):
        entries.append([int(value) for value in state])
        state = batch_rule.apply_transition(state, transition, limits)
    return children[["_feed"]].assign(_slice=children["_child"], _entry=entries)


def _iter_segments(children: pd.DataFrame) -> Iterator[SegmentTransition]:
    return map(
        SegmentTransition._make,
        children[list(SegmentTransition._fields)].itertuples(index=False),
    )


def _build_segment_row(
    first_row: Mapping, transitions: Iterable[SegmentTransition], limits: BatchLimits
) -> dict:
    combined = reduce(partial(batch_rule.concatenate, limits=limits), transitions)
    return {
        name: first_row[name] for name in (*_SEGMENT_KEYS, "_start")
    } | combined._asdict()


def _assign_slice_batches(
    batches: Iterable[pa.RecordBatch], columns: list[str], limits: BatchLimits
) -> Iterator[pa.RecordBatch]:
    for first_row, chunks in _iter_feeds(batches):
        state = FeedState(*first_row["_entry"])
        for chunk in chunks:
            closing_rows, next_state = batch_rule.find_closing_rows(
                chunk["_time"].to_numpy(), state, limits
            )
            row_indexes = np.arange(chunk.num_rows)
            boundaries = np.array([-1 - state.open_rows, *closing_rows, chunk.num_rows])
            local_batch_no = boundaries.searchsorted(row_indexes)
            batch_pos = row_indexes - boundaries[local_batch_no - 1]
            is_full = pa.array(
                batch_pos == limits.size, mask=row_indexes != boundaries[local_batch_no]
            )
            yield (
                chunk.select(columns)
                .append_column("row_no", pa.array(state.rows + row_indexes + 1))
                .append_column("batch_no", pa.array(state.batches + local_batch_no))
                .append_column("batch_pos", pa.array(batch_pos))
                .append_column("closed_by", pc.if_else(is_full, "size", "age"))
            )
            state = next_state
