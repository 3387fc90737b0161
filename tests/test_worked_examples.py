"""Test reports on small synthetic datasets against hand-calculated results."""

import json

from hirewood.plans import batch_files, batching, history, models, producer, serving
from hirewood.schemas import FIELDS
from tests.helpers import (
    timestamp_at,
    make_applicant_cells,
    to_sorted_tuples,
    write_tables,
)
from tests.odd_rows import metadata, make_payload, make_stump

SINGLE_BATCH_FILE = [(1, "a.csv", timestamp_at(0))]


def saves(*model_specs):
    """Build single-tree model tables from (features, classes, nodes), with model_id == save_id."""
    numbered_specs = list(enumerate(model_specs, 1))
    return {
        "saved_models": [
            (
                save_id,
                f"rf_employment_model_{save_id}",
                timestamp_at(0),
                metadata(num_features, 1, num_classes),
            )
            for save_id, (num_features, num_classes, _) in numbered_specs
        ],
        "model_nodes": [
            (save_id, *node[1:])
            for save_id, (*_, nodes) in numbered_specs
            for node in nodes
        ],
    }


def make_constant_model(*class_stats, features=12):
    return (
        features,
        len(class_stats),
        [(None, 0, 0, list(class_stats), -1, -1, -1, [], -1)],
    )


def make_batch_rows(*records):
    return [(1, line_no, *record) for line_no, record in enumerate(records, 2)]


def make_messages(*bursts):
    """Build messages for one topic from (count, arrival second) pairs, at offsets 0, 2, 4, ..."""
    arrival_seconds = [second for count, second in bursts for _ in range(count)]
    return [
        ("a", 2 * n, timestamp_at(second), None, make_payload())
        for n, second in enumerate(arrival_seconds)
    ]


def test_file_audit(spark, tmp_path):
    lines = ["id,Hobby,Age", "1,x,<35", '2,"y,z",>35', "3,x", "4,x,<35,", "", '5,"x']
    rows = [("a.csv", line_no, text) for line_no, text in enumerate(lines, 1)]
    rows += [("b.csv", 1, "id,id"), ("b.csv", 2, "1,2")]
    folder = write_tables(tmp_path, survey_lines=rows)
    assert to_sorted_tuples(producer.survey_file_audit(spark, folder)) == [
        ("a.csv", True, list(FIELDS[2:]), ["Hobby"], 1, 1, 1, 2, 1),
        ("b.csv", False, None, None, 0, 0, None, None, None),
    ]


def test_schema_inference(spark, tmp_path):
    mixed_type_record = make_applicant_cells(
        applicant_id="2147483648", yearscode=" 5", yearscodepro="NaN", employed="yes"
    )
    rows = make_batch_rows(make_applicant_cells(computerskills=""), mixed_type_record)
    folder = write_tables(tmp_path, batch_files=SINGLE_BATCH_FILE, batch_rows=rows)
    inferred = {
        row[1]: row[2:]
        for row in to_sorted_tuples(batch_files.infer_batch_schemas(spark, folder))
    }
    assert inferred["applicant_id"] == (2, 0, "bigint")
    assert inferred["yearscode"] == inferred["yearscodepro"] == (2, 0, "double")
    assert inferred["computerskills"] == (1, 0, "int")
    assert inferred["employed"] == (2, 1, "string")


def test_batch_limits(spark, tmp_path):
    folder = write_tables(tmp_path, topic_messages=make_messages((130, 0), (2, 20)))
    assert to_sorted_tuples(batching.compare_batch_limits(spark, folder)) == [
        (100, 10, 1, 1, 1, 1, 100, 132),
        (100, 60, 1, 0, 1, 0, 100, 132),
        (1000, 10, 0, 1, 1, 1, 131, 132),
        (1000, 60, 0, 0, 1, 0, 132, 132),
        (10000, 10, 0, 1, 1, 1, 131, 132),
        (10000, 60, 0, 0, 1, 0, 132, 132),
    ]


def test_ingest_progress(spark, tmp_path):
    folder = write_tables(
        tmp_path, topic_messages=make_messages((150, 0), (149, 10), (20, 20))
    )
    assert to_sorted_tuples(batching.ingest_progress(spark, folder)) == [
        ("a", 100, 198, timestamp_at(0), 1, 0),
        ("a", 200, 398, timestamp_at(10), 2, 151),
        ("a", 300, 598, timestamp_at(20), 2, 300),
    ]


def test_leaderboard(spark, tmp_path):
    experience_model = 12, 2, make_stump(None, 0, 7, [5.0], [1.0, 0.0], [0.0, 1.0])
    model_tables = saves(
        make_constant_model(1.0, 0.0),
        experience_model,
        make_constant_model(0.0, 1.0),
        make_constant_model(1.0, 0.0, features=9),
    )
    cases = [("1", "0"), ("5", "0"), ("2", "1"), ("9", "1")]
    rows = make_batch_rows(
        *(
            make_applicant_cells(yearscode=years, employed=label)
            for years, label in cases
        )
    )
    folder = write_tables(
        tmp_path, batch_files=SINGLE_BATCH_FILE, batch_rows=rows, **model_tables
    )
    assert to_sorted_tuples(models.model_leaderboard(spark, folder)) == [
        (1, 4, 2, 0.5, 0.0, 1.0, 2),
        (2, 4, 3, 0.75, 0.5, 1.0, 1),
        (3, 4, 2, 0.5, 1.0, 0.0, 2),
    ]


def test_multi_model_vote(spark, tmp_path):
    model_tables = saves(
        make_constant_model(0.0, 1.0),
        make_constant_model(1.0, 0.0),
        make_constant_model(0.0, 1.0),
        make_constant_model(0.0, 0.0, 1.0),
    )
    model_id_lists = [[1, 2, 3], [1, 1, 2], [4, 9], [9]]
    path = "/predict-multi-models"
    requests = [
        (n, timestamp_at(n), path, json.dumps({"model_ids": ids}))
        for n, ids in enumerate(model_id_lists)
    ]
    folder = write_tables(tmp_path, api_requests=requests, **model_tables)
    assert to_sorted_tuples(serving.multi_model_vote(spark, folder)) == [
        (0, 2, 1, 0, "Employed", False),
        (1, 1, 1, 0, "Tie", False),
        (2, 0, 0, 1, "Other", True),
    ]


def test_unseen_categories(spark, tmp_path):
    category_rows = [
        (1, "gender", ["Man"]),
        (1, "country", ["Norland"]),
        (1, "haveworkedwith", ["Ada"]),
    ]
    rows = make_batch_rows(
        *(
            make_applicant_cells(country=name)
            for name in ("Norland", "norland", "Isle", "Isle", "")
        )
    )
    model_tables = saves(make_constant_model(1.0, 0.0, features=9)) | {
        "model_categories": category_rows
    }
    folder = write_tables(
        tmp_path, batch_files=SINGLE_BATCH_FILE, batch_rows=rows, **model_tables
    )
    assert to_sorted_tuples(models.unseen_category_report(spark, folder)) == [
        (1, "a.csv", "country", 4, 3, 2),
        (1, "a.csv", "gender", 5, 0, 0),
        (1, "a.csv", "haveworkedwith", 5, 5, 1),
        (1, "a.csv", "mainbranch", 5, 5, 1),
    ]


def test_outcomes_by_group(spark, tmp_path):
    entries = [
        ("3", '{"gender": "Woman"}', "Employed"),
        ("03", '{"gender": null, "yearscode": "many"}', "Unemployed"),
        ("3", "{}", "Employed"),
        ("3", "[]", "Employed"),
        ("best", "{}", "Other"),
    ]
    history_rows = [(n, timestamp_at(n), *entry) for n, entry in enumerate(entries)]
    folder = write_tables(tmp_path, prediction_history=history_rows)
    report_df = history.history_outcomes_by_group(spark, folder)
    assert to_sorted_tuples(report_df.filter("flag_name = 'gender'")) == [
        (-1, "gender", 1, 1, 0, 0, None),
        (3, "gender", 0, 2, 1, 1, 0.5),
        (3, "gender", 1, 1, 1, 0, 1.0),
    ]


def test_serve_trainer_models(spark, tmp_path):
    country_model = (
        9,
        2,
        make_stump(None, 0, 7, [0.0], [1.0, 3.0], [1.0, 0.0], categories=2),
    )
    known_categories = {
        "gender": ["Man"],
        "mainbranch": ["Dev"],
        "country": ["N", 'a "b":null'],
    }
    category_rows = [
        (1, field, values)
        for field, values in (known_categories | {"haveworkedwith": [""]}).items()
    ]
    bodies = [{}, {"country": 'a "b":null'}, {"country": None, "gender": "man"}]
    requests = [
        (n, timestamp_at(n), "/predict-employed/1", json.dumps(body))
        for n, body in enumerate(bodies)
    ]
    model_tables = saves(country_model) | {"model_categories": category_rows}
    folder = write_tables(tmp_path, api_requests=requests, **model_tables)
    assert to_sorted_tuples(serving.serve_trainer_models(spark, folder)) == [
        (0, 1, 1, [], 0.75, "Employed"),
        (1, 1, 1, [], 0.0, "Unemployed"),
        (2, 1, 1, ["gender", "country"], None, None),
    ]
