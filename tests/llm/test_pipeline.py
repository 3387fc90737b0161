"""End-to-end pipeline tests, plus operator tests for empty input and conflicting column names."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hirewood.llm import queries
from hirewood.llm.bpe import encode_documents
from hirewood.llm.frames import materialize
from hirewood.llm.licenses import scan_licenses
from hirewood.llm.line_templates import drop_template_lines
from hirewood.llm.pii import find_personal_data
from hirewood.llm.quality import apply_quality_rules
from hirewood.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from hirewood.llm.substrings import remove_repeated_passages
from hirewood.llm.token_files import write_token_files
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
    write_documents,
)


def make_pipeline_rows():
    rows = [
        (n, f"{make_random_text(n, 80)}\nShare this page with {n} friends", str(n))
        for n in range(10)
    ]
    rows += [
        (
            20 + n,
            f"{make_random_text('menu', 70)}\n{make_random_text(20 + n, 5)}",
            "shop",
        )
        for n in range(5)
    ]
    rows += [
        (31, make_random_text("copy", 90)),
        (30, make_random_text("copy", 91)),
        (32, make_random_text("copy", 90)),
    ]
    # The email address is synthetic.
    return [*rows, (40, f"{make_random_text(40, 60)} ann@mail.example")]


def test_each_stage_processes_previous_stage_output(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_pipeline_rows() + make_edge_case_rows())
    )
    input_columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        rows = docs.collect()
        assert docs.columns == input_columns
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"extra"} for row in rows
        )
        stage_outputs.append(sorted((row.doc_id or 0, row.text) for row in rows))
    filtered, trimmed, deduplicated, redacted = stage_outputs

    edge_case_ids = [9009, 9100, 9100, 9101, 9101]
    assert [doc_id for doc_id, _ in filtered] == [
        0,
        *range(10),
        30,
        31,
        32,
        40,
        *edge_case_ids,
    ]
    assert len(trimmed) == len(filtered) and dict(trimmed)[3] == make_random_text(3, 80)
    assert [doc_id for doc_id, _ in deduplicated] == [
        0,
        *range(10),
        30,
        40,
        9009,
        9100,
        9101,
        9101,
    ]
    assert set(redacted) - set(deduplicated) == {
        (40, f"{make_random_text(40, 60)} <EMAIL>")
    }
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, "")
    assert pieces_df.filter("start = 0").count() == len(redacted)


def test_packed_token_ids_decode_to_cleaned_texts(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, write_documents(tmp_path, make_pipeline_rows())
    ).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1])
        for row in pieces
    }
    cleaned_texts = {
        30: make_random_text("copy", 91),
        40: f"{make_random_text(40, 60)} <EMAIL>",
    }
    assert (
        decoded_texts == {n: make_random_text(n, 80) for n in range(10)} | cleaned_texts
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_duplicates,
        queries.packed_pieces,
        queries.bpe_round_trip,
        queries.without_template_lines,
        queries.without_repeated_passages,
        queries.personal_data,
        queries.declared_licenses,
        queries.token_file_round_trip,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, query, tmp_path):
    assert query(spark, write_documents(tmp_path, [])).collect() == []


def encode_words(docs):
    return encode_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize(
    "operator",
    [
        apply_quality_rules,
        drop_template_lines,
        encode_words,
        find_personal_data,
        remove_repeated_passages,
        scan_licenses,
    ],
)
def test_preserves_extra_columns(spark, operator):
    result_df = operator(
        with_conflicting_columns(
            make_documents_df(spark, [(1, make_random_text(1, 60))], 1)
        )
    )
    (row,) = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert (row.doc_id, row.doc, row.row, row["a.b"]) == (1, "extra", "extra", "extra")


def test_token_files_ignore_extra_columns(spark, tmp_path):
    docs = with_conflicting_columns(make_documents_df(spark, [(1, "a b")], 1))
    manifest_df = write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    assert manifest_df.select("n_docs", "n_tokens").collect() == [(1, 3)]
