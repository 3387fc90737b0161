"""BPE encoding and decoding. Encoding uses a compiled lexicon of the corpus's frequent words.

Spark counts words across the corpus. The most frequent are compiled, with their token ids, into a
minimal transducer that every worker memory-maps. Other words fall back to exact BPE merging, so
the lexicon size affects only performance, never the token ids.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.llm.arrays import (
    byte_values,
    iter_chunks,
    list_array,
    list_bounds,
    take_rows,
)
from hirewood.llm.bpe_model import BpeMerger, WordSplitter, build_id_to_token
from hirewood.llm.frames import map_texts, materialize, text_or_empty, wrap_documents
from hirewood.llm.tokenizing import CHUNK_BYTES, split_into_pieces
from hirewood.llm.transducer import Transducer
from hirewood.sources.folders import qualify_path, write_bytes
from hirewood.workspace import job_folder

# Together with the word count limit, this caps the size of the lexicon.
_LEXICON_WORD_BYTES = 48
_MAX_LEXICON_CANDIDATES = 4_000_000

_MAX_BUFFERED_COUNTS = 500_000


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_lexicon_words: int = 65_536,
    decode: bool = False,
) -> DataFrame:
    """Replace `text` with `ids`, matching `Tokenizer.encode(text, add_special_tokens=False)`.

    Null or empty text produces no ids. Each input row yields one output row, and other columns
    pass through unless an output column has the same name. `decode` adds a `decoded` column,
    equivalent to `decode_ids` but without a second round trip to the Python worker.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    splitter = WordSplitter(definition)
    merger = BpeMerger(definition)
    lexicon = _compile_lexicon(count_words(docs, splitter), merger, max_lexicon_words)
    lexicon_file = _distribute_lexicon(docs.sparkSession, lexicon)
    id_to_token = build_id_to_token(definition) if decode else None

    def encode_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        mapped_lexicon = Transducer.map_file(SparkFiles.get(lexicon_file))
        ids = encode_texts(chunk["text"], splitter, mapped_lexicon, merger)
        return [ids, _decode(ids, id_to_token)] if decode else [ids]

    output_schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(wrap_documents(docs), encode_chunk, output_schema, CHUNK_BYTES)


def decode_ids(ids: Column, tokenizer_path: str) -> Column:
    """Decode ids like `Tokenizer.decode(ids, skip_special_tokens=False)`; null for a null array."""
    id_to_token = build_id_to_token(_read_tokenizer_definition(tokenizer_path))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), _decode(id_lists, id_to_token), None)

    return decode(ids)


def count_words(docs: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Return each `word` in the corpus with its `count`, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            pieces, _ = split_into_pieces(chunk["text"], splitter.added_tokens)
            words, bounds = splitter.split(pieces.dictionary)
            weights = np.repeat(np.bincount(pieces.indices.to_numpy()), np.diff(bounds))
            counts = np.bincount(words.indices.to_numpy(), weights).astype(np.int64)
            buffered_counts.append(
                pa.table({"word": words.dictionary, "count": counts})
            )
            if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield from _merge_counts(buffered_counts)

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def encode_texts(
    texts: pa.Array, splitter: WordSplitter, lexicon: Transducer, merger: BpeMerger
) -> pa.ListArray:
    """Encode texts, resolving each distinct word once by lexicon lookup or else BPE merging."""
    pieces, text_bounds = split_into_pieces(texts, splitter.added_tokens)
    words, piece_bounds = splitter.split(pieces.dictionary)
    hit_indices, hit_ids, hit_bounds = lexicon.look_up(*byte_values(words.dictionary))
    miss_indices = np.delete(np.arange(len(words.dictionary)), hit_indices)
    merged_ids, merged_bounds = merger.encode(words.dictionary.take(miss_indices))

    ids = np.concatenate([hit_ids, merged_ids]).astype(np.int32)
    bounds = np.concatenate([hit_bounds, hit_bounds[-1] + merged_bounds[1:]])
    word_to_row = np.argsort(np.concatenate([hit_indices, miss_indices]), kind="stable")
    ids, bounds = take_rows(ids, bounds, word_to_row[words.indices.to_numpy()])
    ids, bounds = take_rows(ids, bounds[piece_bounds], pieces.indices.to_numpy())
    return list_array(ids, bounds[text_bounds])


def _read_tokenizer_definition(tokenizer_path: str) -> dict:
    definition = json.loads(Path(tokenizer_path).read_text("utf-8"))
    if definition["decoder"] is not None:
        raise ValueError("Expected a tokenizer that decodes by joining its tokens.")
    return definition


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_word = pa.concat_tables(counts).group_by("word", use_threads=False)
    return (
        by_word.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


def _compile_lexicon(
    counts: DataFrame, merger: BpeMerger, max_words: int
) -> Transducer:
    short_words = materialize(
        counts.filter(F.octet_length("word") <= _LEXICON_WORD_BYTES), "word-counts"
    )
    (total_count,) = short_words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()
    # A single task merges each partition's top words, so require a minimum frequency to cap them.
    candidates = short_words.filter(
        F.col("count") >= total_count / _MAX_LEXICON_CANDIDATES
    )
    top_words = candidates.orderBy(F.desc("count"), "word").limit(max_words)
    words = top_words.toArrow()["word"].combine_chunks()
    ids = list_array(*merger.encode(words)).to_pylist()
    return Transducer.compile(
        dict(zip(words.cast(pa.binary()).to_pylist(), ids, strict=True))
    )


def _distribute_lexicon(spark: SparkSession, lexicon: Transducer) -> str:
    """Write the lexicon to shared storage so that current and future executors can fetch it."""
    path = f"{job_folder(spark, 'lexicon')}.fst"
    write_bytes(spark, path, lexicon.to_bytes())
    spark.sparkContext.addFile(qualify_path(spark, path))
    return path.rpartition("/")[2]


def _decode(ids: pa.ListArray, id_to_token: pa.Array) -> pa.Array:
    return pc.binary_join(
        list_array(id_to_token.take(ids.flatten()), list_bounds(ids)), " "
    )
