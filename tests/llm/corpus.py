"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi ne su ta ri vo é ße an ul or en ib".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    " lead and trail ",
    "It's   ÉCOLE İstanbul ΟΔΟΣ é 12345 they'LL ''s\n\n\nend  　x  y",
    "汉字没有空格 😀😀 \x00 \x1c\x1f \u0085 a  b",
    "x\n\n<|endoftext|> y  <|startoftext|>z<|ENDOFTEXT|>",
    "ab" * 3000,
]


def make_random_text(seed, num_words):
    """Generate `num_words` random words whose n-grams are unlikely to recur with another seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=4)) for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return (doc_id, text) edge cases: unusual/long texts, null/duplicate IDs, duplicate rows."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_random_text("long", 30_000)], start=9000)
    )
    duplicate_row = (9100, make_random_text("twice", 70))
    duplicate_id_rows = [
        (9101, make_random_text("a", 60)),
        (9101, make_random_text("b", 60)),
    ]
    null_id_rows = [(None, make_random_text("no id", 60)), (None, None)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *null_id_rows,
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def make_documents_table(rows):
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(make_documents_table(rows)).repartition(num_partitions)


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' internal or output columns."""
    column_names = "doc row id ids line key content start length count kept spans n_words group a.b"
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in column_names.split())
    )


def write_documents(folder, rows):
    pq.write_table(make_documents_table(rows), Path(folder) / "documents.parquet")
    return str(folder)


def read_recorded_rows(data_dir):
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return [(row["doc_id"], row["text"], row["source"]) for row in table.to_pylist()]


def run_sql(sql, folder, table="documents"):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
