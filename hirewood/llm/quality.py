"""Quality filtering: remove per-host boilerplate lines and flag documents with too little content.

Menus, footers and cookie notices recur across a host's documents. Each line is normalised, hashed
and counted by the number of distinct texts on its host that contain it. Only hashes are shuffled,
keyed by line, so a host that dominates the corpus does not cause partition skew.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.limits import get_max_broadcast_bytes
from hirewood.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    byte_values,
    iter_chunks,
    interval_mask,
    list_array,
    mix64,
    row_indices,
    row_sums,
)
from hirewood.llm.frames import (
    map_texts,
    row_key,
    materialize,
    join_row_results,
    wrap_documents,
)
from hirewood.llm.words import (
    Words,
    hash_slices,
    hash_ngrams,
    ngram_starts,
    hash_sequences,
    split_words,
)

_SYMBOLS = b"#*$%&|<>"
# ASCII digits and punctuation are ignored when comparing lines.
_IGNORED_BYTES = bytes(code for code in range(0x21, 0x7F) if not chr(code).isalpha())
_REPEAT_WINDOW = 3

_RESULTS_SCHEMA = (
    "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_lines_removed long, n_words_removed long, base_failed boolean, "
    "kept boolean"
)


class QualityThresholds(NamedTuple):
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than `line_texts` distinct texts of a host, regardless
    of host size. If `line_share` is set, it must also occur in more than that fraction of them.

    A document fails the base rules if it has fewer than `min_words` words or more than
    `repeat_percent` of them are in repeated trigrams. It is also rejected if more than
    `removed_percent` of its words are removed.
    """

    line_texts: int = 4
    line_share: float | None = None
    removed_percent: int = 50
    min_words: int = 50
    repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each document's quality and remove its host's frequent lines from `text`.

    Line comparison ignores case, digits, ASCII punctuation and whitespace; lines that normalise to
    empty are always kept. Exact duplicate texts count once, so duplicates alone never trigger
    removal. Null hosts form one group. A null or empty text has no words and fails the base rules.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`, computed on the
    original text, then `n_lines_removed`, `n_words_removed`, `base_failed` and `kept`. Returns one
    row per input row. Other columns pass through unless a result column has the same name.
    """
    keyed_df = wrap_documents(docs, F.xxhash64(host_column).alias("host"), row_key())
    keyed_df, get_frequent_keys = _broadcast_or_join_keys(
        keyed_df, materialize(_find_frequent_lines(keyed_df, limits), "frequent-lines")
    )

    def evaluate_chunk(chunk: pa.RecordBatch) -> list:
        words = split_words(chunk["text"])
        lines = _split_lines(words)
        drop_mask = _isin_sorted(_hash_lines(chunk)[0], get_frequent_keys(chunk))
        n_words = np.diff(words.bounds)
        n_repeat_words = _count_repeated_words(words)
        n_removed = row_sums(np.diff(lines.word_bounds) * drop_mask, lines.bounds)
        is_repetitive = 100 * n_repeat_words > limits.repeat_percent * n_words
        base_failed = (n_words < limits.min_words) | is_repetitive
        exceeds_removal_limit = 100 * n_removed > limits.removed_percent * n_words
        return [
            _remove_lines(chunk["text"], drop_mask, lines.bounds),
            *(
                n_words,
                _count_word_chars(words),
                _count_symbols(words),
                _count_duplicate_lines(words, lines),
            ),
            *(n_repeat_words, row_sums(drop_mask, lines.bounds), n_removed),
            *(base_failed, ~base_failed & ~exceeds_removal_limit),
        ]

    return map_texts(keyed_df, evaluate_chunk, _RESULTS_SCHEMA)


class _Lines(NamedTuple):
    """Line offsets. Line i spans bytes `starts[i]:ends[i]`; `bounds` delimits each text's lines."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    word_bounds: np.ndarray


def _find_frequent_lines(df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the `key` of each line that exceeds the frequency thresholds within its host."""
    text_count = F.count_distinct("row.content").alias("texts")
    counts_df = _explode_line_keys(df).groupBy("host", "key").agg(text_count)
    counts_df = counts_df.filter(F.col("texts") > limits.line_texts)
    if limits.line_share is None:
        return counts_df.filter("key != 0").select("key")
    counts_df = materialize(counts_df, "line-counts")
    hosts_df = counts_df.filter("key = 0").select(
        "host", F.col("texts").alias("host_texts")
    )
    lines_df = counts_df.filter("key != 0").join(hosts_df, "host")
    return lines_df.filter(
        F.col("texts") > limits.line_share * F.col("host_texts")
    ).select("key")


def _explode_line_keys(df: DataFrame) -> DataFrame:
    """Emit (`row`, `host`, `key`) per line, plus sentinel key 0 per document for host totals."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            keys, bounds = _hash_lines(chunk)
            doc_indices = row_indices(bounds + np.arange(len(bounds)))
            lines = chunk.select(["row", "host"]).take(doc_indices)
            yield lines.append_column("key", pa.array(np.insert(keys, bounds[1:], 0)))

    schema = df.select("row", "host").schema.add("key", "long")
    return df.select("row", "host", "text").mapInArrow(hash_lines, schema)


def _broadcast_or_join_keys(
    df: DataFrame, frequent_df: DataFrame
) -> tuple[DataFrame, Callable[[pa.RecordBatch], np.ndarray]]:
    """Broadcast the frequent line keys if they fit the size limit, otherwise join them to `df`.

    Returns the DataFrame and a function that looks up the sorted frequent keys for a chunk.
    """
    spark = df.sparkSession
    if 8 * frequent_df.count() <= get_max_broadcast_bytes(spark):
        keys = spark.sparkContext.broadcast(
            np.sort(frequent_df.toArrow()["key"].to_numpy())
        )
        return df.drop("row"), lambda chunk: keys.value
    matched_df = _explode_line_keys(df).join(frequent_df, "key", "left_semi")
    joined_df = join_row_results(
        df, matched_df.groupBy("row").agg(F.collect_set("key").alias("keys"))
    )
    return joined_df, lambda chunk: np.sort(chunk["keys"].flatten().to_numpy())


def _split_lines(words: Words) -> _Lines:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.byte_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, words.byte_bounds[1:]]))
    bounds = np.searchsorted(newlines, words.byte_bounds) + np.arange(len(words.bounds))
    return _Lines(
        starts, ends, bounds, np.searchsorted(words.starts, np.append(starts, ends[-1]))
    )


def _hash_lines(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each normalised line and its host (0 if empty), and the per-text bounds."""
    data, byte_bounds = byte_values(pc.utf8_lower(chunk["text"]))
    normalised = data.tobytes().translate(
        bytes.maketrans(_IGNORED_BYTES, b" " * len(_IGNORED_BYTES))
    )
    words = split_words(binary_array(np.frombuffer(normalised, np.uint8), byte_bounds))
    lines = _split_lines(words)
    hashes = hash_sequences(words.hashes(), lines.word_bounds)
    hosts = chunk["host"].to_numpy().view(np.uint64)[row_indices(lines.bounds)]
    return np.where(hashes == 0, 0, mix64(hashes + hosts).view(np.int64)), lines.bounds


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, keys, "right") > np.searchsorted(
        sorted_keys, keys
    )


def _remove_lines(
    texts: pa.Array, drop_mask: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    retained_lines = (
        pc.split_pattern(texts, "\n").flatten().filter(~drop_mask).cast(pa.string())
    )
    return pc.binary_join(
        list_array(retained_lines, lengths_to_bounds(row_sums(~drop_mask, bounds))),
        "\n",
    )


def _count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))


def _count_word_chars(words: Words) -> np.ndarray:
    continuation_bytes = _count_bytes(words, words.data & 0xC0 == 0x80)
    return row_sums(words.ends - words.starts, words.bounds) - continuation_bytes


def _count_symbols(words: Words) -> np.ndarray:
    return _count_bytes(
        words, np.logical_or.reduce([words.data == byte for byte in _SYMBOLS])
    )


def _count_duplicate_lines(words: Words, lines: _Lines) -> np.ndarray:
    nonblank = np.flatnonzero(np.diff(lines.word_bounds))
    doc_indices = row_indices(lines.bounds)[nonblank]
    keys = hash_slices(
        words.data, lines.starts[nonblank], lines.ends[nonblank]
    ) + mix64(doc_indices)
    duplicates = np.delete(doc_indices, np.unique(keys, return_index=True)[1])
    return np.bincount(duplicates, minlength=len(lines.bounds) - 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, bounds = ngram_starts(words.bounds, _REPEAT_WINDOW)
    keys = hash_ngrams(words.hashes(), _REPEAT_WINDOW)[starts] + row_indices(
        bounds
    ).view(np.uint64)
    order = np.argsort(keys)
    equal_to_next = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = starts[order[np.concatenate([equal_to_next, equal_to_next + 1])]]
    return row_sums(
        interval_mask(repeated, repeated + _REPEAT_WINDOW, len(words.starts)),
        words.bounds,
    )
