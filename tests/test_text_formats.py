"""Test that JSON, CSV and number parsing is as strict as Python's own parsers.

Inputs are synthetic: valid strings fuzzed with a few random character mutations.
"""

import csv
import io
import random
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from hirewood.functions.cells import parse_number
from hirewood.functions.csv_text import join_record, split_record
from hirewood.operators.messages import validate_messages, decode_payloads
from hirewood.operators.requests import parse_bodies
from hirewood.schemas import FIELDS
from tests import brute_force, odd_rows
from tests.helpers import to_sorted_tuples

JSON_FRAGMENTS = [*'{}[]",:\\ \t\n-+.e01', "null", "true", '"age"', "\\u0041", "é", ""]


def mutate_texts(texts, count):
    rng, results = random.Random(5), set(texts)
    while len(results) < count:
        text = rng.choice(texts)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(JSON_FRAGMENTS)
                + text[position + rng.randint(0, 2) :]
            )
        results.add(text)
    return sorted(results)


def make_string_df(spark, column_name, texts):
    return spark.createDataFrame(pa.table({column_name: pa.array(texts, pa.string())}))


def test_message_validation_and_decoding_match_python(spark):
    seeds = (
        [odd_rows.make_payload()] * 12
        + odd_rows.EDGE_CASE_OBJECTS
        + odd_rows.NON_OBJECT_JSON
    )
    validated_df = validate_messages(
        make_string_df(
            spark, "payload", mutate_texts(seeds + odd_rows.MALFORMED_JSON, 6000)
        )
    )
    for text, reason in to_sorted_tuples(validated_df):
        assert reason == brute_force.get_rejection_reason(text), text

    valid_df = validated_df.filter(F.col("reason").isNull()).select(
        F.col("payload").alias("text"), "payload"
    )
    for text, *decoded in to_sorted_tuples(decode_payloads(valid_df)):
        record = brute_force.parse_json(text)
        for field, cell in zip(FIELDS, decoded, strict=True):
            if isinstance(value := record.get(field), str):
                assert cell == (value.encode(errors="replace").decode() or None), text
            elif value is None:
                assert cell is None, text


def test_request_feature_encoding_matches_python(spark):
    keys = ("age", "edlevel", "employment", "gender", "yearscode", "haveworkedwith")
    seeds = [
        f'{{"{key}": {value}}}'
        for key in keys
        for value in odd_rows.EDGE_CASE_JSON_VALUES
    ]
    bodies_df = make_string_df(
        spark, "body", mutate_texts(seeds + odd_rows.MALFORMED_JSON, 8000)
    )
    for text, features in to_sorted_tuples(
        parse_bodies(bodies_df, "body").select("body", "features")
    ):
        assert features == brute_force.extract_request_features(text), text


def test_parse_number_matches_python(spark):
    texts_df = make_string_df(
        spark,
        "text",
        mutate_texts([text for text in odd_rows.EDGE_CASE_NUMBERS if text], 2000),
    )
    for text, value in to_sorted_tuples(
        texts_df.select("text", parse_number(F.col("text")))
    ):
        assert value == brute_force.to_finite_float(text), text


def test_split_record_matches_python_and_rejects_malformed_csv(spark):
    texts = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a,"\n', repeat=length)
    ]
    records_df = make_string_df(spark, "text", texts)
    for text, cells in to_sorted_tuples(
        records_df.select("text", split_record(F.col("text")))
    ):
        lenient_cells = next(csv.reader(io.StringIO(text, newline="")))
        quoting_variants = [
            ['"' + cell.replace('"', '""') + '"']
            + ([] if set(cell) & set(',"\n') else [cell])
            for cell in lenient_cells
        ]
        is_well_formed = text in map(",".join, product(*quoting_variants))
        assert cells == (lenient_cells if is_well_formed else None), text


def test_join_and_split_record_round_trip(spark):
    text_col = F.col("text")
    cells_df = make_string_df(spark, "text", mutate_texts(["", "a", "a\r\nb"], 500))
    for cell, parsed_cells in to_sorted_tuples(
        cells_df.select(text_col, split_record(join_record([text_col, text_col])))
    ):
        assert parsed_cells == [cell, cell]
