"""Tests for the scoring service's responses and exactly-once prediction logging."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest

from hirewood.operators.batch_rule import BatchLimits
from hirewood.plans import (
    chain,
    history,
    history_sql,
    producer_sql,
    requests_sql,
    serving,
    serving_sql,
)
from hirewood.plans.requests import quarantine_requests
from hirewood.sources import history_table
from hirewood.sources.mllib_models import write_model_directories
from hirewood.sources.model_folder import load_models
from hirewood.sources.request_log import read_requests, stream_requests
from hirewood.sources.survey_files import read_survey_lines
from hirewood.sources.tables import read_table, stream_table
from hirewood.streaming import service, service_sql
from hirewood.streaming.runner import await_all
from tests import brute_force
from tests.helpers import (
    append_rows,
    read_applicant_ids,
    assert_frames_equal,
    timestamp_at,
    delete_last_commit,
    read_rows,
    run_sql,
    create_isolated_session,
    to_sorted_tuples,
    write_tables,
)
from tests.odd_rows import metadata, make_payload, make_stump

FIRST_MODEL_REQUEST = ("/predict-employed/1", "{}")


def save_constant_model(folder, save_id, model_id, class_stats, features=12):
    append_rows(
        folder, "model_nodes", [(save_id, 0, 0, class_stats, -1, -1, -1, [], -1)]
    )
    name = f"rf_employment_model_{model_id}"
    append_rows(
        folder,
        "saved_models",
        [(save_id, name, timestamp_at(save_id), metadata(features, 1))],
    )


def test_responses(spark, tmp_path):
    employed = {"model_id": 1, "employment_status": "Employed"}
    unemployed = {"model_id": 2, "employment_status": "Unemployed"}
    missing = {"model_id": 9, "error": "Model not found"}
    unknown_ids = ["best", "03", "9", 1.5, None, [1]]
    not_found = [missing | {"model_id": model_id} for model_id in unknown_ids]
    summary = {"model_ids": [1, 2], "employed_count": 2, "unemployed_count": 1}
    cases = [
        (*FIRST_MODEL_REQUEST, 200, employed),
        ("/predict-employed/9", "{}", 404, {"error": "Model 9 not found"}),
        (
            "/predict-employed/3",
            "{}",
            409,
            {"error": "Model 3 was fitted on other features"},
        ),
        ("/predict-employed/1", "{", 400, {"error": "not_json"}),
        (
            "/predict-multi-models",
            '{"model_ids": [2, 9, 1]}',
            200,
            [unemployed, missing, employed],
        ),
        ("/predict-multi-models", "{}", 200, []),
        (
            "/predict-multi-models",
            json.dumps({"model_ids": unknown_ids}),
            200,
            not_found,
        ),
        ("/aggregate-predict", '{"model_ids": [1, 2]}', 200, summary),
        ("/history", None, 200, {"first_pos": 1, "last_pos": 3}),
        ("/", None, 404, {"error": "unknown_route"}),
    ]
    requests = [(n, timestamp_at(n), *case[:2]) for n, case in enumerate(cases)]
    folder = write_tables(tmp_path, api_requests=requests)
    save_constant_model(folder, 1, 1, [0.0, 1.0])
    save_constant_model(folder, 2, 2, [1.0, 0.0])
    save_constant_model(folder, 3, 3, [1.0, 0.0], features=9)
    responses = to_sorted_tuples(serving.service_responses(spark, folder))
    assert [(code, json.loads(body)) for *_, code, body in responses] == [
        case[2:] for case in cases
    ]


def test_every_edge_case_request_gets_json_response(spark, odd_dir):
    call_counts = Counter(
        call[0]
        for call in to_sorted_tuples(run_sql(serving_sql.MULTI_MODEL_ANSWERS, odd_dir))
    )
    for request_id, route, code, body in to_sorted_tuples(
        serving.service_responses(spark, odd_dir)
    ):
        response = json.loads(body)
        assert ("error" in response) == (code != 200)
        assert (route, code) != ("multi", 200) or len(response) == call_counts[
            request_id
        ]


def test_rerun_logs_only_missing_predictions(spark, odd_dir, tmp_path):
    requests = read_requests(spark, odd_dir)
    models = load_models(spark, odd_dir)
    for routes in (["multi"], [], []):
        serving.serve(requests, models, str(tmp_path / "history"), *routes)
    logged = service.read_prediction_history(spark, str(tmp_path))
    assert_frames_equal(logged, run_sql(service_sql.LOGGED_ANSWERS, odd_dir))


def test_history_export_preserves_log_order(cramped, odd_dir, tmp_path):
    table_path = str(tmp_path / "history")
    folder = tmp_path / "export"
    for _ in range(2):
        history_table.import_entries(
            read_table(cramped, odd_dir, "prediction_history"), table_path
        )
    history.export_entries(history_table.read_history(cramped, table_path), str(folder))
    lines = b"".join(map(Path.read_bytes, sorted(folder.glob("part-*")))).splitlines()
    columns = ["history_pos", "entry_id", "input_data"]
    expected = run_sql(history_sql.ORDERED_HISTORY, odd_dir).select(columns)
    assert [
        tuple(map(json.loads(line).get, columns)) for line in lines
    ] == to_sorted_tuples(expected)


def test_stream_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path):
    source = str(tmp_path / "source")
    folder = str(tmp_path / "service")
    requests = read_rows(odd_dir, "api_requests")
    for batch in (requests[::2], requests[1::2]):
        append_rows(source, "api_requests", batch)
        await_all(
            service.start_service(stream_requests(spark, source), odd_dir, folder)
        )
        delete_last_commit(folder)
    assert_frames_equal(
        service.read_prediction_history(spark, folder),
        run_sql(service_sql.LOGGED_ANSWERS, odd_dir),
    )

    failed_ids = [
        (call["request_id"],)
        for sql in (serving_sql.SINGLE_MODEL_ANSWERS, serving_sql.MULTI_MODEL_ANSWERS)
        for call in run_sql(sql, odd_dir).to_pylist()
        if call["outcome"] != "ok"
    ]
    errors = spark.read.parquet(f"{folder}/errors").filter("reason != 'unknown_route'")
    assert to_sorted_tuples(errors.select("request_id")) == sorted(failed_ids)


def test_running_service_reloads_replaced_model(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    folder = str(tmp_path / "service")
    query = service.start_service(stream_requests(spark, source), source, folder, 0.1)
    try:
        for step, class_stats in enumerate(([0.0, 1.0], [1.0, 0.0])):
            save_constant_model(source, step, 1, class_stats)
            append_rows(
                source, "api_requests", [(step, timestamp_at(0), *FIRST_MODEL_REQUEST)]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    predictions = service.read_prediction_history(spark, folder).select(
        "request_id", "employment_status"
    )
    assert to_sorted_tuples(predictions) == [(0, "Employed"), (1, "Unemployed")]


def test_service_uses_latest_models_while_retraining(spark, tmp_path):
    source = str(tmp_path / "source")
    folder = str(tmp_path / "live")

    def publish_messages(offsets, label):
        rows = [
            ("a", n, timestamp_at(n), None, make_payload(employed=label))
            for n in offsets
        ]
        append_rows(source, "topic_messages", rows)

    def send_request(request_id, model_ids):
        body = json.dumps({"model_ids": model_ids})
        append_rows(
            source,
            "api_requests",
            [(request_id, timestamp_at(0), "/predict-multi-models", body)],
        )

    publish_messages([2, 3, 4, 5], "1")
    streams = stream_table(spark, source, "topic_messages"), stream_requests(
        spark, source
    )
    training_query, serving_query = service.start_retraining_service(
        *streams, folder, BatchLimits(2), 0.1
    )
    try:
        training_query.processAllAvailable()
        send_request(0, [1, 2, 1])
        send_request(1, [])
        serving_query.processAllAvailable()
        assert (
            training_query.isActive
            and service.read_prediction_history(spark, f"{folder}/service").count() == 3
        )
        publish_messages([0, 1], "0")
        training_query.processAllAvailable()
        send_request(2, [1, 3])
        serving_query.processAllAvailable()
    finally:
        training_query.stop()
        serving_query.stop()
    predictions = service.read_prediction_history(spark, f"{folder}/service")
    assert to_sorted_tuples(
        predictions.select("request_id", "list_pos", "model_id", "employment_status")
    ) == [
        (0, 1, 1, "Employed"),
        (0, 2, 2, "Employed"),
        (0, 3, 1, "Employed"),
        (2, 1, 1, "Unemployed"),
        (2, 2, 3, "Employed"),
    ]


def test_history_request_returns_previously_logged_entries(cramped, tmp_path):
    multi_request = "/predict-multi-models", '{"model_ids": [2, 9, 1, 2]}'
    calls = [
        ("/history", None),
        FIRST_MODEL_REQUEST,
        multi_request,
        ("/history", None),
        FIRST_MODEL_REQUEST,
    ]
    source = write_tables(
        tmp_path,
        api_requests=[(9 - n, timestamp_at(n), *c) for n, c in enumerate(calls)],
    )
    save_constant_model(source, 1, 1, [0.0, 1.0])
    save_constant_model(source, 2, 2, [1.0, 0.0])
    folder = str(tmp_path / "service")
    serving.replay_service(
        read_requests(cramped, source), load_models(cramped, source), folder
    )

    def get_history_response(request_id):
        history.write_history_response(
            cramped, folder, request_id, str(tmp_path / str(request_id))
        )
        part_files = sorted((tmp_path / str(request_id)).glob("part-*"))
        lines = b"".join(map(Path.read_bytes, part_files)).splitlines()
        return [tuple(json.loads(line).values()) for line in lines]

    assert get_history_response(9) == []
    assert get_history_response(6) == [
        (1, "{}", "Employed"),
        (2, multi_request[1], "Unemployed"),
        (1, multi_request[1], "Employed"),
        (2, multi_request[1], "Unemployed"),
    ]
    with pytest.raises(LookupError):
        get_history_response(8)


def test_replay_joins_request_bodies_to_predictions_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    source = write_tables(
        tmp_path,
        api_requests=[(n, timestamp_at(n), *FIRST_MODEL_REQUEST) for n in range(3)],
    )
    save_constant_model(source, 1, 1, [0.0, 1.0])
    monkeypatch.setattr(
        serving, "log_answers", lambda predictions, _: predictions.explain()
    )
    serving.serve_all_routes(session, source)
    plan = capsys.readouterr().out
    assert "Join" in plan and "Exchange" not in plan
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"


def test_replay_orders_duplicate_and_incomplete_requests(spark, tmp_path):
    multi_request = "/predict-multi-models", '{"model_ids": [1, 9, 1]}'
    calls = [
        (5, None, *FIRST_MODEL_REQUEST),
        (None, timestamp_at(0), *FIRST_MODEL_REQUEST),
        (1, timestamp_at(1), *multi_request),
        (2, timestamp_at(1), "/predict-employed/1", None),
        (3, timestamp_at(1), None, "{}"),
        (4, timestamp_at(1), "/aggregate-predict", '{"model_ids": [1]}'),
    ]
    source = write_tables(tmp_path, api_requests=calls * 2)
    folder = str(tmp_path / "service")
    save_constant_model(source, 1, 1, [0.0, 1.0])
    requests = read_requests(spark, source)
    models = load_models(spark, source)
    responses = serving.replay_service(requests, models, folder)
    assert to_sorted_tuples(
        responses.select("request_id", "outcome", "history_size", "employed_count")
    ) == [
        (1, "ok", 4, None),
        (2, "invalid_request", 4, None),
        (3, "unknown_route", 4, None),
        (4, "ok", 4, 4),
        (5, "ok", 1, None),
    ]
    logged = history_table.read_history(spark, f"{folder}/history")
    positions = logged.select("history_pos", "request_id", "list_pos")
    assert to_sorted_tuples(positions) == [(1, 5, 1), (3, 1, 1), (4, 1, 3)]


def test_corrupt_model_does_not_affect_other_models(spark, tmp_path):
    body = '{"model_ids": [1, 2, 3, 4]}'
    source = write_tables(
        tmp_path, api_requests=[(0, timestamp_at(0), "/predict-multi-models", body)]
    )
    for model_id in (1, 2, 3):
        save_constant_model(source, model_id, model_id, [0.0, 1.0])
    append_rows(
        source,
        "saved_models",
        [(4, "rf_employment_model_4", timestamp_at(0), metadata(12, 1))],
    )
    append_rows(
        source, "model_nodes", make_stump(4, 0, 0, [0.5], [1.0, 0.0], [0.0, 1.0])[1:]
    )
    folder = tmp_path / "models"
    error_report_dir = str(tmp_path / "broken")
    write_model_directories(load_models(spark, source), str(folder))
    # Deliberately truncate these files to simulate corruption.
    for file in [
        *folder.glob("*_2/*=data/part-*"),
        *folder.glob("*_3/*=metadata/part-*"),
    ]:
        file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    requests = read_requests(spark, source)
    predictions = serving.serve_from_folder(
        requests, str(folder), str(tmp_path / "history"), error_report_dir
    )
    assert [row[3] for row in to_sorted_tuples(predictions)] == [
        "ok",
        *["model_not_found"] * 3,
    ]
    statuses = [
        status for _, status in to_sorted_tuples(spark.read.parquet(error_report_dir))
    ]
    assert statuses == ["missing_trees", "bad_metadata", "missing_trees"]


def test_malformed_request_lines_are_quarantined_in_batch_and_stream(spark, tmp_path):
    request_fields = {
        "received_at": "2025-03-09T02:00:00",
        "url_path": "/predict-employed/1",
        "body": {},
    }
    valid = json.dumps({"request_id": 1, **request_fields})
    # Deliberately malformed lines.
    malformed = [
        valid[:30],
        valid + " trailing",
        json.dumps(request_fields),
        "[]",
        valid.replace("2025-03", "March"),
    ]
    (tmp_path / "calls.jsonl").write_text("\n".join([*malformed, "", valid]))
    log_path = str(tmp_path / "calls.jsonl")
    model_folder = write_tables(tmp_path / "models")
    save_constant_model(model_folder, 1, 1, [0.0, 1.0])
    expected = sorted(("unreadable_line", line) for line in malformed)

    rejected = quarantine_requests(
        read_requests(spark, log_path), str(tmp_path / "quarantine")
    )
    assert to_sorted_tuples(rejected.select("reason", "body")) == expected
    folder = str(tmp_path / "service")
    await_all(
        service.start_service(stream_requests(spark, log_path), model_folder, folder)
    )
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{folder}/errors").select("reason", "body")
        )
        == expected
    )
    assert to_sorted_tuples(
        service.read_prediction_history(spark, folder).select("request_id")
    ) == [(1,)]


@pytest.mark.parametrize(
    ("tables", "size"), [("data_dir", 1000), ("odd_dir", 3), ("empty_dir", 3)]
)
def test_pipeline_accounts_for_every_record_and_request(
    request, spark, tmp_path, tables, size
):
    source = request.getfixturevalue(tables)
    lines = read_survey_lines(spark, source)
    requests = read_requests(spark, source)
    report = sorted(chain.run_pipeline(lines, requests, str(tmp_path), size).collect())

    payloads = [
        row[-1]
        for row in to_sorted_tuples(run_sql(producer_sql.PUBLISHED_MESSAGES, source))
    ]
    valid_records = [
        json.loads(text)
        for text in payloads
        if not brute_force.get_rejection_reason(text)
    ]
    ids = [record.get("id") or "" for record in valid_records]
    batches = {n + 1: ids[n * size :][:size] for n in range(math.ceil(len(ids) / size))}
    expected_files = {(f"output{n}.csv",): batch for n, batch in batches.items()}
    assert read_applicant_ids(tmp_path / "batches") == expected_files
    assert [row[:2] for row in report] == [
        (n, len(batch)) for n, batch in batches.items()
    ]

    demand = run_sql(requests_sql.MODEL_DEMAND, source).to_pylist()
    call_counts = {
        row["model_id"]: row["single_calls"] + row["multi_calls"] for row in demand
    }
    for row in report:
        assert row.answers == (
            call_counts.get(row.batch_no, 0) if row.training_rows else 0
        )
        assert row.answers == row.employed_count + row.unemployed_count
        assert row.training_rows < 500 or row.accuracy >= 0.7
    with pytest.raises(FileExistsError):
        chain.run_pipeline(lines, requests, str(tmp_path), size)
