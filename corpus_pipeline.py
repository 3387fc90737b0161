"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Boilerplate is removed before near-duplicate
detection, so that a shared footer causes neither false positives nor false negatives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.llm.chosen_path import drop_near_duplicates
from hirewood.llm.frames import columns_by_name, materialize
from hirewood.llm.line_templates import drop_template_lines
from hirewood.llm.packing import pack_documents
from hirewood.llm.pii import find_personal_data
from hirewood.llm.quality import apply_quality_rules
from hirewood.llm.queries import BYTE_TOKENIZER, read_documents, resolve_tokenizer_path
from hirewood.sources.tables import repartition_small_scan


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each host's frequent lines and drop short, repetitive or heavily stripped documents.

    Documents with null or empty text are also dropped.
    """
    return _restore_documents(
        apply_quality_rules(_wrap_original_rows(docs, "source")).filter("kept")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus. Keeps all rows; null becomes empty."""
    return _restore_documents(drop_template_lines(_wrap_original_rows(docs)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest `doc_id`, from each group of exact or near duplicates."""
    return _restore_documents(drop_near_duplicates(_wrap_original_rows(docs)))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>`. Keeps all rows."""
    return _restore_documents(
        find_personal_data(_wrap_original_rows(docs), redact=True)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their segments, with token ids, into sequences of 1,024."""
    segments = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), sequence_length=1024, end_id=0
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = repartition_small_scan(read_documents(spark, sf_dir))
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _wrap_original_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and nest the row in `original` so outputs can't overwrite it."""
    columns = columns_by_name(docs) | {"text": F.lit("").alias("text")}
    return docs.select(
        "doc_id", "text", *extra_columns, F.struct(*columns.values()).alias("original")
    )


def _restore_documents(results: DataFrame) -> DataFrame:
    """Return the original rows with updated `text` and `n_chars`."""
    row = F.col("original").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    return results.select(row.alias("original")).select("original.*")
