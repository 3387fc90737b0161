"""Count shared requests and agreements for each model pair without a self-join."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUTPUT_COLUMNS = ["model_a", "model_b", "shared_requests", "agreed_requests"]
_PATTERNS_PER_PRODUCT = 256
_MODELS_PER_PRODUCT = 1024


def count_agreement(predictions: DataFrame) -> DataFrame:
    """Count the requests each model pair shares, and how many of them the pair agrees on.

    `predictions` has one `employment_status` per `request_id` and `model_id`. Requests with the
    same prediction pattern are aggregated first. Each task then multiplies its pattern-by-model
    indicator matrix with its transpose, so a long model list adds arithmetic instead of
    exploding into one row per model pair per request.
    """
    pattern = F.sort_array(F.collect_list(F.struct("model_id", "employment_status")))
    pattern_counts = (
        predictions.groupBy("request_id")
        .agg(pattern.alias("answers"))
        .filter(F.size("answers") > 1)
        .groupBy("answers")
        .count()
    )
    return (
        pattern_counts.mapInArrow(
            _iter_pair_counts, ", ".join(f"{name} bigint" for name in _OUTPUT_COLUMNS)
        )
        .groupBy("model_a", "model_b")
        .agg(*(F.sum(name).alias(name) for name in _OUTPUT_COLUMNS[2:]))
    )


def _iter_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PATTERNS_PER_PRODUCT):
            yield from _count_pairs_blockwise(batch.slice(start, _PATTERNS_PER_PRODUCT))


def _count_pairs_blockwise(patterns: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the counts for one pair of model blocks at a time to keep matrix sizes bounded."""
    weights = patterns["count"].to_numpy()
    pattern_idx = np.arange(len(weights)).repeat(
        pc.list_value_length(patterns["answers"]).to_numpy()
    )
    model_ids, statuses = pc.list_flatten(patterns["answers"]).flatten()
    models, model_idx = np.unique(model_ids.to_numpy(), return_inverse=True)
    status_idx = statuses.dictionary_encode().indices.to_numpy()

    def build_indicators(start: int) -> np.ndarray:
        width = min(_MODELS_PER_PRODUCT, len(models) - start)
        in_block = (model_idx >= start) & (model_idx < start + width)
        indicators = np.zeros((status_idx.max() + 1, len(weights), width))
        indicators[
            status_idx[in_block], pattern_idx[in_block], model_idx[in_block] - start
        ] = 1
        return indicators

    block_starts = range(0, len(models), _MODELS_PER_PRODUCT)
    for start_a, start_b in combinations_with_replacement(block_starts, 2):
        left, right = build_indicators(start_a), build_indicators(start_b)
        shared = (left.sum(axis=0).T * weights) @ right.sum(axis=0)
        agreed = sum(
            (lhs.T * weights) @ rhs for lhs, rhs in zip(left, right, strict=True)
        )
        a, b = np.nonzero(np.triu(shared, start_a - start_b + 1))
        counts = (shared[a, b].astype(np.int64), agreed[a, b].astype(np.int64))
        yield pa.record_batch(
            [models[start_a + a], models[start_b + b], *counts], names=_OUTPUT_COLUMNS
        )
