"""Queries that run each corpus operator on its table in `data_dir` with production settings.

Where an operator returns texts or ids, its query returns their digests, which are enough to
compare two runs. Tokenizer files are read from the directory set in TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.llm.bpe import encode_documents
from hirewood.llm.chosen_path import cluster_near_duplicates
from hirewood.llm.embedding_dedup import cluster_near_duplicate_vectors
from hirewood.llm.licenses import scan_licenses
from hirewood.llm.line_templates import drop_template_lines
from hirewood.llm.packing import pack_documents
from hirewood.llm.pii import find_personal_data
from hirewood.llm.pii_patterns import PATTERN_KINDS
from hirewood.llm.quality import apply_quality_rules
from hirewood.llm.substrings import remove_repeated_passages
from hirewood.llm.token_files import read_token_files, write_token_files
from hirewood.sources.tables import repartition_small_scan, table_path
from hirewood.workspace import job_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return cluster_near_duplicate_vectors(embeddings, min_cosine=0.9)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 5-gram Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(
        repartition_small_scan(read_documents(spark, data_dir))
    )


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_template_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return word counts and a digest of each remaining text."""
    docs = repartition_small_scan(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs, window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern span counts and digest, and all spans as kind:start:end."""
    docs = repartition_small_scan(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(docs).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match, its Dice coefficient and all declared licences."""
    scanned_df = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    license_names = F.array_join("licenses.license", ",").alias("licenses")
    return scanned_df.select("doc_id", "license", "dice", license_names)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document quality metrics and pass/fail flags after per-source boilerplate removal."""
    docs = repartition_small_scan(
        read_documents(spark, data_dir).select("doc_id", "text", "source")
    )
    return apply_quality_rules(docs, host_column="source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_lines_removed", "n_words_removed"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed 1,024-token training sequences."""
    docs = repartition_small_scan(read_documents(spark, data_dir))
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), sequence_length=1024, end_id=0
    )
    return packed_df.select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    docs = repartition_small_scan(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return a summary per document."""
    output_dir = job_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
