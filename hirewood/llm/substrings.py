"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so the data is
sharded by content. A window's anchor (its minimizer) is the minimum hash of its word n-grams, so
identical windows have the same anchor. Documents are split into passages whose windows share an
anchor. Each passage goes to its anchor's shard, the only one that can hold duplicates of its windows.

1. Count the anchors. A passage with a unique anchor has no match, so its text is not shuffled.
2. Index each shard's distinct passages and query the index with them. Matching statistics of at
   least one window give the repeated intervals. Hashes only route; words are compared exactly.
3. Join the intervals back to every occurrence of their passage and remove them from the documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirewood.limits import get_task_count
from hirewood.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    iter_chunks,
    interval_mask,
    list_array,
    list_bounds,
    mix64,
    concat_ranges,
    row_indices,
    row_sums,
    rebatch_by_key,
)
from hirewood.llm.fm_index import FMIndex
from hirewood.llm.frames import (
    map_texts,
    row_key,
    materialize,
    join_row_results,
    join_aggregates,
    wrap_documents,
)
from hirewood.llm.words import Words, hash_ngrams, ngram_starts, split_words

_PASSAGES_PER_BATCH = 2048
_RESULTS_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document or in duplicate rows. Words
    are split on ASCII whitespace and compared without normalization, and repeats are detected on
    the original input. Whitespace after a removed word is removed too. Null text becomes empty.

    Adds `n_words`, `n_removed` and `spans`, the removed word intervals (end exclusive). Returns one
    row per input row. Other columns are preserved unless an output column has the same name.
    """
    keyed_docs = wrap_documents(docs, row_key())
    texts = keyed_docs.select("row", "text")
    anchored = materialize(_extract_anchored_passages(texts, window), "anchors")
    passages = materialize(
        _attach_passage_text(texts, _filter_repeated_anchors(anchored), window),
        "passages",
    )
    matches = materialize(_find_maximal_repeats(passages, window), "matches")
    start = F.col("start") + F.col("offset")
    interval = F.struct(start.alias("start"), (start + F.col("length")).alias("end"))
    repeats = (
        passages.join(matches, ["shard_key", "passage_id"])
        .groupBy("row")
        .agg(F.collect_set(interval).alias("repeats"))
    )
    return map_texts(
        join_row_results(keyed_docs, repeats), _remove_repeated_spans, _RESULTS_SCHEMA
    )


def _extract_anchored_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return `row`, `start`, `windows`, `anchor` and `variant` (a 6-bit content hash) per passage."""
    ngram_size = window // 3 + 1
    ngrams_per_window = window - ngram_size + 1

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
            starts, bounds = ngram_starts(words.bounds, window)
            anchors = _rolling_min(ngram_hashes, ngrams_per_window)[starts]
            # A passage also ends when its anchor leaves the window, even if an equal hash remains.
            # This puts identical windows of a periodic text in different passages.
            is_boundary = np.ones(len(starts) + 1, bool)
            is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
                ngram_hashes[starts] == anchors
            )[:-1]
            is_boundary[bounds] = True
            passage_bounds = np.flatnonzero(is_boundary)
            first_words = starts[passage_bounds[:-1]]
            window_counts = np.diff(passage_bounds)
            doc_indices = np.searchsorted(bounds, passage_bounds[:-1], "right") - 1
            prefix_sums = np.cumulative_sum(ngram_hashes, include_initial=True)
            hashes = mix64(
                prefix_sums[first_words + window_counts + ngrams_per_window - 1]
                - prefix_sums[first_words]
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(doc_indices),
                    "start": (first_words - words.bounds[doc_indices]).astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "anchor": anchors[passage_bounds[:-1]].view(np.int64),
                    "variant": (hashes % 64).astype(np.int32),
                }
            )

    schema = _schema_with_row_key(
        texts, "start int, windows int, anchor long, variant int"
    )
    return texts.mapInArrow(split_passages, schema)


def _rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _filter_repeated_anchors(anchored: DataFrame) -> DataFrame:
    """Collect, for each `row`, the `passages` whose anchor occurs more than once.

    An anchor is flagged as a hot key (`crowded`) once its passages cover all 64 variants, which
    takes about 300 distinct passages. Boilerplate surrounded by varying text produces such anchors,
    and they would skew the shards.
    """
    is_hot_key = (F.bit_or(F.expr("shiftleft(1L, variant)")) == -1).alias("crowded")
    repeated_anchors = (
        anchored.groupBy("anchor")
        .agg(F.count("*").alias("uses"), is_hot_key)
        .filter("uses > 1")
    )
    passages = F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias(
        "passages"
    )
    return (
        join_aggregates(anchored, repeated_anchors, "anchor")
        .groupBy("row")
        .agg(passages)
    )


def _attach_passage_text(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return `row`, `start`, `passage`, `passage_id` and `shard_key` for each candidate passage.

    Passages with a hot anchor are split into single windows, each sharded by a hash of its text.
    """

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, flat_passages = (
                split_words(chunk["text"]),
                chunk["passages"].flatten(),
            )
            starts, window_counts, anchors, is_hot_key = (
                np.array(field) for field in flat_passages.flatten()
            )
            num_splits = np.where(is_hot_key, window_counts, 1)
            starts = concat_ranges(starts, num_splits)
            passage_indices = np.repeat(np.arange(len(num_splits)), num_splits)
            doc_indices = row_indices(list_bounds(chunk["passages"]))
            for offset in range(0, len(starts), _PASSAGES_PER_BATCH):
                batch_slice = slice(offset, offset + _PASSAGES_PER_BATCH)
                batch_starts = starts[batch_slice]
                batch_indices = passage_indices[batch_slice]
                lengths = (
                    window + window_counts[batch_indices] - num_splits[batch_indices]
                )
                word_indices = concat_ranges(
                    words.bounds[doc_indices[batch_indices]] + batch_starts, lengths
                )
                yield pa.record_batch(
                    {
                        "row": chunk["row"].take(doc_indices[batch_indices]),
                        "start": batch_starts,
                        "anchor": pa.array(
                            anchors[batch_indices], mask=is_hot_key[batch_indices]
                        ),
                        "passage": words.joined(
                            word_indices, lengths_to_bounds(lengths)
                        ),
                    }
                )

    schema = _schema_with_row_key(texts, "start long, anchor long, passage string")
    passages = join_row_results(texts, candidates, "inner").mapInArrow(
        extract_text, schema
    )
    return passages.select(
        *("row", "start", "passage"),
        F.xxhash64("passage").alias("passage_id"),
        F.coalesce("anchor", F.xxhash64(F.lit("shard"), "passage")).alias("shard_key"),
    )


def _find_maximal_repeats(passages: DataFrame, window: int) -> DataFrame:
    """Return `shard_key`, `passage_id`, `offset` and `length` for each maximal repeated interval."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "shard_key"):
            words = pc.split_pattern(shard["passage"], " ")
            symbols = words.flatten().dictionary_encode().indices.to_numpy()
            bounds = list_bounds(words)
            # Every passage matches itself. The self-match only counts if the passage has duplicates.
            min_occurrences = np.where(shard["count"].to_numpy() > 1, 1, 2)
            lengths = FMIndex(symbols, bounds).matching_statistics(
                symbols, bounds, min_occurrences
            )
            starts = np.flatnonzero(
                (lengths >= window) & (np.diff(lengths, prepend=0) >= 0)
            )
            passage_indices = np.searchsorted(bounds, starts, "right") - 1
            matches = shard.select(["shard_key", "passage_id"]).take(passage_indices)
            matches = matches.append_column(
                "offset", pa.array(starts - bounds[passage_indices])
            )
            yield matches.append_column("length", pa.array(lengths[starts]))

    return (
        passages.groupBy("shard_key", "passage_id", "passage")
        .count()
        .repartition(get_task_count(passages.sparkSession), "shard_key")
        .sortWithinPartitions("shard_key")
        .mapInArrow(
            search_shards, "shard_key long, passage_id long, offset long, length long"
        )
    )


def _remove_repeated_spans(chunk: pa.RecordBatch) -> list:
    words = split_words(chunk["text"])
    doc_offsets = words.bounds[row_indices(list_bounds(chunk["repeats"]))]
    starts, ends = (
        doc_offsets + np.array(field) for field in chunk["repeats"].flatten().flatten()
    )
    is_removed = interval_mask(starts, ends, len(words.starts))

    is_boundary = np.diff(is_removed, prepend=False, append=False)
    is_boundary[words.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_removed)
    ends = np.flatnonzero(is_boundary[1:] & is_removed) + 1
    span_bounds = np.searchsorted(starts, words.bounds)
    doc_offsets = words.bounds[row_indices(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return [
        _remove_word_intervals(words, starts, ends, span_bounds),
        np.diff(words.bounds),
        row_sums(ends - starts, span_bounds),
        list_array(spans, span_bounds),
    ]


def _remove_word_intervals(
    words: Words, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return the texts with the given word intervals and their trailing whitespace removed."""
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_lengths = (
        np.minimum(next_word_starts, words.byte_bounds[row_indices(bounds) + 1])
        - byte_starts
    )
    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    return binary_array(
        remaining_bytes, words.byte_bounds - lengths_to_bounds(byte_lengths)[bounds]
    ).view(pa.string())


def _schema_with_row_key(texts: DataFrame, columns: str) -> StructType:
    return StructType([texts.schema["row"], *StructType.fromDDL(columns)])
