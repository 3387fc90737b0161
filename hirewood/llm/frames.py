"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirewood.llm.arrays import CHUNK_BYTES, iter_chunks
from hirewood.workspace import job_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def columns_by_name(df: DataFrame) -> dict[str, Column]:
    """Map each column name to its Column, escaping names that contain dots or backticks."""
    return {name: F.col("`" + name.replace("`", "``") + "`") for name in df.columns}


def wrap_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select a non-null `text` and nest other columns in a `doc` struct to avoid name clashes."""
    other_cols = [
        column for name, column in columns_by_name(docs).items() if name != "text"
    ]
    return docs.select(F.struct(*other_cols).alias("doc"), text_or_empty(), *extra_cols)


def unwrap_documents(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `doc` struct and append `result_cols`, which replace fields of the same name."""
    doc_cols = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("doc")[name].alias(name) for name in doc_cols), *result_cols
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build the `row` join key. Documents share a key if both their id and their text are equal."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("content")).alias("row")


def join_row_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Hash join documents to narrow results (at most one per `row`) to avoid sorting the texts."""
    return docs.join(results.hint("shuffle_hash"), "row", how)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    result_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run `func` on chunks of `wrap_documents` output; it returns one array per result column."""
    fields = StructType.fromDDL(result_schema)
    names = ["doc", *fields.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch([chunk["doc"], *func(chunk)], names)

    mapped = df.mapInArrow(map_batches, StructType([df.schema["doc"], *fields]))
    return unwrap_documents(mapped, *fields.names)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is told to delete them immediately.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(df.schema).parquet(folder)


def join_aggregates(df: DataFrame, aggregates: DataFrame, *keys: str) -> DataFrame:
    """Join `df` to its own aggregates on `keys`, which may be skewed.

    Spark splits skewed join partitions only if it shuffles both sides for the join. It would reuse
    the aggregate's existing partitioning, so the aggregate is materialized first.
    """
    return df.join(materialize(aggregates, "totals").hint("shuffle_hash"), list(keys))
