"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan is built from the histogram of piece lengths alone (Krell et al., "Efficient sequence
packing without cross-contamination", 2021), so its size depends on the sequence length and not on
the corpus. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewood.llm import tokenizing
from hirewood.llm.arrays import binary_array, iter_chunks, concat_ranges
from hirewood.llm.frames import materialize, text_or_empty
from hirewood.operators.joins import lookup_join

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, nth long"
)
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, copies long, first_sequence long, "
    "first_offset long, sequence_tokens long"
)


class Pattern(NamedTuple):
    """A layout shared by `sequences` packs of `tokens` ids each, as `runs` of (length, copies)."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, copies: int, sequences: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + copies
        return Pattern(self.tokens + length * copies, tuple(runs.items()), sequences)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a slot in a sequence.

    `end_id` is appended to each document, so a null or empty text is one token long. Documents are
    split only at multiples of `sequence_length`. Every row is packed regardless of its `doc_id`;
    pieces of equal length are placed in input order, and other columns are ignored.

    Returns per piece `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `ids` (little-endian uint32), `sequence_id` (zero-based), `offset` and `sequence_tokens`.
    """
    spark = docs.sparkSession
    pieces = materialize(_cut(docs, tokenizer_path, sequence_length, end_id), "pieces")
    counts = materialize(pieces.groupBy("part", "length").count(), "piece-counts")
    histogram = dict(counts.groupBy("length").sum("count").collect())
    slots = spark.createDataFrame(
        list(_iter_slots(plan_packs(histogram, sequence_length))), _SLOTS_SCHEMA
    )

    # Each window has one row per input partition, no matter how many pieces have that length.
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    offsets = counts.select(
        "part", "length", (running_count - F.col("count")).alias("earlier")
    )
    with_offsets = lookup_join(pieces, offsets, ["part", "length"])
    return (
        with_offsets.withColumn("rank", F.col("earlier") + F.col("nth"))
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            *("doc_id", "start", "length", "doc_tokens", "ids"),
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % copies * length").alias(
                "offset"
            ),
            "sequence_tokens",
        )
    )


def plan_packs(histogram: Mapping[int, int], sequence_length: int) -> list[Pattern]:
    """Assign pieces in descending length order to the shortest packs that still have room.

    Each length splits one pattern or creates at most two, so there are at most twice as many
    patterns as lengths.
    """
    patterns: list[Pattern] = []
    empty = Pattern(0, (), 0)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= sequence_length:
            shortest = heapq.heappop(patterns)
            filled = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, filled))
            if filled < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - filled)
                )
            remaining -= filled
        per_pack = sequence_length // length
        if remaining >= per_pack:
            heapq.heappush(
                patterns, empty.extended(length, per_pack, remaining // per_pack)
            )
        if remaining % per_pack:
            heapq.heappush(patterns, empty.extended(length, remaining % per_pack, 1))
    return sorted(patterns, reverse=True)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into `sequence_id`, `n_tokens` and `ids`, padded with `pad_id`.

    A sequence whose length is a power of two is not padded.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    n_tokens = F.sum("length")
    pad_count = (_padded_length(n_tokens, sequence_length) - n_tokens).cast("int")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_count))
    ids = F.aggregate(ordered_ids, F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), F.concat(ids, padding).alias("ids")
    )


def _padded_length(n_tokens: Column, sequence_length: int) -> Column:
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)


def _cut(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize and split documents; `nth` indexes pieces per length and input partition `part`."""
    get_tokenizer = tokenizing.distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(sequence_length + 1, np.int64)
        for chunk in iter_chunks(batches, tokenizing.CHUNK_BYTES):
            ids, bounds = get_tokenizer().encode(chunk["text"], end_id)
            token_counts = np.diff(bounds)
            piece_counts = -(-token_counts // sequence_length)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            start = sequence_length * concat_ranges(
                np.zeros_like(token_counts), piece_counts
            )
            length = np.minimum(token_counts[doc_idx] - start, sequence_length)
            chunk_counts = np.bincount(length, minlength=len(running_counts))
            nth = np.empty_like(length)
            nth[np.argsort(length, kind="stable")] = concat_ranges(
                running_counts, chunk_counts
            )
            running_counts += chunk_counts
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": binary_array(
                        ids, np.append(bounds[doc_idx] + start, len(ids))
                    ),
                    "nth": nth,
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(split_documents, _PIECES_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per run of each pattern, with the rank range of the pieces that fill it."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], copies, sequence_id, offset, pattern.tokens
            offset += length * copies
        sequence_id += pattern.sequences
