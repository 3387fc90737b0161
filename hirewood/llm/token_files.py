"""Token files for training: one concatenated id array, with Elias-Fano document boundaries.

A folder contains the files and `manifest`, a Parquet table that lists them in order. Only listed
files belong to the corpus. Every task attempt writes to unique file names, so a failed or retried
task can leave an orphaned file but cannot corrupt an existing one.

File layout (little-endian): the header, the token ids (16 or 32 bits each), the n + 1 boundaries,
and the sorted non-null `doc_id`s. The last two are Elias-Fano encoded.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.limits import get_task_count
from hirewood.llm import tokenizing
from hirewood.llm.arrays import binary_array, lengths_to_bounds, iter_chunks, run_bounds
from hirewood.llm.elias_fano import EliasFano
from hirewood.llm.frames import materialize, text_or_empty
from hirewood.operators.ordering import add_running_totals
from hirewood.sources.folders import exists, qualify_path

# Magic bytes, bytes per id, number of ids, and size in bytes of the encoded boundaries.
_HEADER_FORMAT = "<8sQQQ"
_MAGIC = b"HWTOKEN1"
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, first_token long"
_TOKENS_PER_BATCH = 1 << 20


class TokenFile(NamedTuple):
    """Random access to the documents of one file, without decoding its boundaries."""

    ids: np.ndarray
    boundaries: EliasFano
    doc_ids: EliasFano

    @classmethod
    def open(cls, uri: str) -> "TokenFile":
        """Memory-map a local file, or read a remote file into memory."""
        file_system, path = _resolve_filesystem(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            content = memoryview(source.read_buffer())
        magic, id_bytes, n_tokens, boundary_bytes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token file.")
        index = content[struct.calcsize(_HEADER_FORMAT) + id_bytes * n_tokens :]
        return cls(
            np.frombuffer(
                content, f"<u{id_bytes}", n_tokens, struct.calcsize(_HEADER_FORMAT)
            ),
            EliasFano.from_buffer(index),
            EliasFano.from_buffer(index[boundary_bytes:]),
        )

    def save(self, uri: str) -> None:
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        boundaries = self.boundaries.to_bytes()
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.ids.itemsize, len(self.ids), len(boundaries)
        )
        with file_system.open_output_stream(path) as sink:
            for section in (header, self.ids, boundaries, self.doc_ids.to_bytes()):
                sink.write(section)

    def document(self, index: int) -> np.ndarray:
        start, end = self.boundaries.select(index, index + 2)
        return self.ids[start:end]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize all documents and write their ids to a new `folder`, in ascending `doc_id` order.

    Each document ends with `end_id`; a null or empty text produces only that token. Null `doc_id`s
    sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Other
    columns are ignored. A file is closed once it has at least `file_tokens` ids; no document spans
    two files. Returns the manifest: `file`, `n_docs`, `n_tokens` and `first_token`.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    folder_uri = qualify_path(spark, folder)
    get_tokenizer = tokenizing.distribute_tokenizer(spark, tokenizer_path)
    id_dtype = (
        "<u2"
        if max(tokenizing.max_token_id(tokenizer_path), end_id) < 1 << 16
        else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches, min(tokenizing.CHUNK_BYTES, file_tokens)):
            ids, bounds = get_tokenizer().encode(chunk["text"], end_id)
            doc_ids = np.array(chunk["doc_id"].drop_null())
            buffer.append((ids.astype(id_dtype), np.diff(bounds), doc_ids))
            if sum(len(part[0]) for part in buffer) >= file_tokens:
                yield _write_file(folder_uri, buffer)
                buffer = []
        if buffer:
            yield _write_file(folder_uri, buffer)

    # The input partition id breaks ties, so a large group of duplicate rows can span partitions.
    sort_cols = ["doc_id", "content", "origin"]
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(),
        F.xxhash64(text_or_empty()).alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_texts = texts.repartitionByRange(
        get_task_count(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    written = sorted_texts.mapInArrow(
        write_partition, "file string, n_docs long, n_tokens long"
    )
    files = materialize(
        written.withColumn("place", F.monotonically_increasing_id()), "token-files"
    )
    totals = add_running_totals(files, [], ["place"], {"end_token": "n_tokens"})
    first_token = (F.col("end_token") - F.col("n_tokens")).alias("first_token")
    totals.select("file", "n_docs", "n_tokens", first_token).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start` (token offset), `n_tokens` and `ids` (32-bit, binary) per document."""
    folder_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                file = TokenFile.open(f"{folder_uri}/{entry['file']}")
                yield from _read_document_batches(file, entry["first_token"])

    files = read_manifest(spark, folder).repartition(get_task_count(spark))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_file(folder: str, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    ids, lengths, doc_ids = (
        np.concatenate(column) for column in zip(*parts, strict=True)
    )
    name = f"{uuid.uuid4().hex}.tokens"
    boundaries = EliasFano.encode(lengths_to_bounds(lengths))
    TokenFile(ids, boundaries, EliasFano.encode(doc_ids)).save(f"{folder}/{name}")
    return pa.record_batch(
        {"file": [name], "n_docs": [len(lengths)], "n_tokens": [len(ids)]}
    )


def _read_document_batches(
    file: TokenFile, first_token: int
) -> Iterator[pa.RecordBatch]:
    bounds = file.boundaries.select(0, file.boundaries.count)
    non_null_ids = pa.array(file.doc_ids.select(0, file.doc_ids.count))
    doc_ids = pa.concat_arrays(
        [pa.nulls(len(bounds) - 1 - len(non_null_ids), pa.int64()), non_null_ids]
    )
    for start, stop in pairwise(run_bounds(bounds[:-1] // _TOKENS_PER_BATCH)):
        offsets = bounds[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(
                    file.ids[offsets[0] : offsets[-1]].astype("<u4"),
                    offsets - offsets[0],
                ),
            }
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path.

    Hadoop leaves local paths unescaped and uses the `s3a` scheme for S3.
    """
    return fs.FileSystem.from_uri(
        uri.removeprefix("file:").replace("s3a://", "s3://", 1)
    )
