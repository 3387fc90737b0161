"""Tests for readers, writers and the shared workspace. All records, valid or not, are synthetic."""

import csv
import json
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hirewood import workspace
from hirewood.plans import batch_files, features, training
from hirewood.plans.producer import validate_records, encode_records, publish
from hirewood.schemas import FIELDS
from hirewood.sources.batch_folder import BatchFolder
from hirewood.sources.request_log import read_requests
from hirewood.sources.sinks import KeyedTable, append_if_absent
from hirewood.sources.survey_files import read_survey_lines
from hirewood.sources.tables import read_table
from hirewood.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.helpers import (
    assert_frames_equal,
    timestamp_at,
    make_applicant_cells,
    create_isolated_session,
    to_sorted_tuples,
    write_tables,
)

KEY_AMOUNT_SCHEMA = "key string, amount int"


def write_csv(path, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows(rows)


def test_publish_preserves_order_across_input_splits(spark, tmp_path):
    countries = ["Norland", "two\nlines", 'a "b"\r\n\r\nc, d', "\n", "é"]
    records = [
        make_applicant_cells(applicant_id=str(n), country=countries[n % 5])
        for n in range(200)
    ]
    write_csv(tmp_path / "in/b.csv", [FIELDS, *records[120:]])
    write_csv(tmp_path / "in/a +%.csv", [FIELDS, *records[:120]])
    write_csv(tmp_path / "in/notes.txt", [["not"], ["a source"]])
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1500"}
    )
    lines = read_survey_lines(session, str(tmp_path / "in"))
    publish(lines, FolderTopic(str(tmp_path / "topic")), str(tmp_path / "quarantine"))
    published = read_table(spark, str(tmp_path / "topic"), "topic_messages")
    payloads = [
        json.loads(payload)
        for _, payload in to_sorted_tuples(published.select("msg_offset", "payload"))
    ]
    assert payloads == [dict(zip(FIELDS, record, strict=True)) for record in records]


def test_publish_quarantines_only_lines_with_unbalanced_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"cut off\n2,3\n4,"x\ny"\n5,6" disk\n7,8\n')
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "quarantine")
    lines = read_survey_lines(spark, str(tmp_path / "a.csv"))
    published = publish(lines, topic, quarantine_path).select("line_no", "field_values")
    assert to_sorted_tuples(published) == [
        (3, ["2", "3"]),
        (4, ["4", "x\ny"]),
        (7, ["7", "8"]),
    ]
    quarantined = spark.read.parquet(quarantine_path).select("line_no", "reason")
    assert to_sorted_tuples(quarantined) == [
        (2, "malformed_record"),
        (6, "malformed_record"),
    ]


def test_records_between_unbalanced_quotes_are_valid(spark, tmp_path):
    lines = [
        "a,b",
        '1,"cut off',
        *(f'{n},"A, B"' for n in range(1000)),
        '5,disk of 6"',
        "7,8",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    records = validate_records(read_survey_lines(spark, str(tmp_path)))
    assert to_sorted_tuples(records.groupBy("reason").count()) == [
        (None, 1001),
        ("malformed_record", 2),
    ]


def test_multiline_records_have_no_line_limit(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"' + "x\n" * 1_000_001 + '"\n2,3\n')
    records = read_survey_lines(spark, str(tmp_path)).select(
        "line_no", F.length("line_text")
    )
    assert to_sorted_tuples(records) == [(1, 3), (2, 2_000_006), (1_000_004, 3)]


def test_same_named_files_in_different_folders_use_their_own_headers(spark, tmp_path):
    write_csv(tmp_path / "a/x.csv", [("id", "Age"), ("1", "<35")])
    write_csv(tmp_path / "b/x.csv", [("Age", "id"), (">35", "2")])
    encoded = encode_records(
        validate_records(read_survey_lines(spark, f"{tmp_path}/*/x.csv"))
    )
    assert to_sorted_tuples(encoded.select("file_name", "line_no", "payload")) == [
        ("a/x.csv", 2, '{"id":"1","Age":"<35"}'),
        ("b/x.csv", 2, '{"Age":">35","id":"2"}'),
    ]


def test_offsets_increase_across_publish_calls(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for payloads in ("ab", "cd"):
        topic.publish(
            spark.createDataFrame(enumerate(payloads, 1), ["sequence_no", "payload"])
        )
    published = read_table(spark, str(tmp_path), "topic_messages").select(
        "msg_offset", "payload"
    )
    assert to_sorted_tuples(published) == list(enumerate("abcd"))


@pytest.mark.parametrize(
    "job",
    [
        batch_files.number_batch_files,
        batch_files.preview_batches,
        features.training_features,
    ],
)
def test_csv_and_table_inputs_produce_same_results(spark, tmp_path, job):
    rows_by_file = {
        "output10.csv": [
            make_applicant_cells(country='a,\n"b"'),
            make_applicant_cells(gender=None),
            make_applicant_cells(employed="0"),
        ],
        "output2 (a+b).csv": [make_applicant_cells(applicant_id="#1", age=" padded ")],
        "output3.csv": [],
        "output1.csv.bak": [make_applicant_cells()],
    }
    for name, rows in rows_by_file.items():
        write_csv(tmp_path / "csv" / name, [FIELDS, *rows])
    tables_path = write_tables(
        tmp_path / "tables",
        batch_files=[
            (file_id, name, timestamp_at(0))
            for file_id, name in enumerate(rows_by_file)
        ],
        batch_rows=[
            (file_id, line_no, *row)
            for file_id, rows in enumerate(rows_by_file.values())
            for line_no, row in enumerate(rows, 2)
        ],
    )
    assert_frames_equal(job(spark, str(tmp_path / "csv")), job(spark, tables_path))


def test_resolves_batch_columns_by_name_and_reports_missing_fields(spark, tmp_path):
    rows = [
        FIELDS,
        make_applicant_cells(),
        make_applicant_cells(yearscode="7", employed="0"),
    ]
    folder = str(tmp_path / "in")
    write_csv(tmp_path / "in/a.csv", rows)
    write_csv(tmp_path / "in/b.csv", [("Hobby", *row[:0:-1]) for row in rows])
    write_csv(tmp_path / "in/c.csv", [row[:-1] for row in rows])
    encoded = to_sorted_tuples(features.training_features(spark, folder))
    assert len(encoded) == 4 and encoded[2:] == [
        ("b.csv", *row[1:]) for row in encoded[:2]
    ]
    report = training.train_folder(spark, folder, str(tmp_path / "models"))
    assert [row[3] for row in to_sorted_tuples(report)] == [
        "ready",
        "ready",
        "missing_fields",
    ]


def test_import_batches_preserves_original_file_names(spark, tmp_path):
    header = ",".join(FIELDS)
    record = ",".join(make_applicant_cells())
    long_name = "z" * 196 + ".csv"
    files = {long_name: [header, record], "a\tb.csv": [header], "m.csv": ["id", "1"]}
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    source = read_survey_lines(spark, write_tables(tmp_path, survey_lines=lines))
    folder = str(tmp_path / "batches")
    skipped_path = str(tmp_path / "skipped")
    batch_files.import_batches(source, folder, skipped_path)
    numbered = batch_files.number_batch_files(spark, folder).drop("batch_no")
    assert to_sorted_tuples(numbered) == [("a\tb.csv", 1, 0), (long_name, 2, 1)]
    (report,) = spark.read.parquet(skipped_path).collect()
    assert (report.file_name, len(report.missing_fields)) == ("m.csv", 10)


def test_overwriting_typed_batch_preserves_other_batches(spark, tmp_path):
    def load(folder_name, **files):
        for file_name, years in files.items():
            write_csv(
                tmp_path / folder_name / f"{file_name}.csv",
                [FIELDS, make_applicant_cells(yearscode=years)],
            )
        records = BatchFolder(spark, str(tmp_path / folder_name)).numbered_records()
        typed_records = batch_files.store_typed_batches(
            records, str(tmp_path / "typed")
        )
        return to_sorted_tuples(typed_records.select("file_name", "yearscode"))

    assert load("first", a="1", b="2") == [("a.csv", 1.0), ("b.csv", 2.0)]
    assert load("second", b="3") == [("a.csv", 1.0), ("b.csv", 3.0)]


def test_read_requests_parses_json_lines(spark, tmp_path):
    base_request = {"received_at": "2025-03-09T02:00:00", "url_path": "/history"}
    bodies = [{"age": "<35"}, "{cut off", None]
    lines = [
        json.dumps({"request_id": n, **base_request, "body": body})
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "calls.jsonl").write_text("\n".join(lines))
    first, second, third = to_sorted_tuples(
        read_requests(spark, str(tmp_path / "*.jsonl"))
    )
    assert first[:3] == (0, timestamp_at(30), "/history")
    assert [json.loads(first[3]), second[3], third[3]] == bodies


def test_append_if_absent_skips_existing_keys(spark, tmp_path):
    table_path = str(tmp_path / "table")
    for rows in ([("a", 1), (None, 2)], [("a", 3), (None, 4), ("b", 5)]):
        append_if_absent(
            spark.createDataFrame(rows, KEY_AMOUNT_SCHEMA), table_path, ["key"]
        )
    assert to_sorted_tuples(spark.read.parquet(table_path)) == [
        (None, 2),
        ("a", 1),
        ("b", 5),
    ]


def test_keyed_table_upsert_keeps_latest_row_and_ignores_failed_writes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "t"), KEY_AMOUNT_SCHEMA, ["key"], snapshot_every=3
    )
    expected = {}
    assert table.is_new() and to_sorted_tuples(table.read()) == []
    for amount, key in enumerate("abacb"):
        updates = spark.createDataFrame([(key, amount)], KEY_AMOUNT_SCHEMA)
        table.upsert(updates)
        expected[key] = amount
        assert dict(to_sorted_tuples(table.read())) == expected

    with pytest.raises((Py4JError, PySparkException)):
        table.upsert(updates.withColumn("amount", F.raise_error("lost").cast("int")))
    assert dict(to_sorted_tuples(table.read())) == expected
    table.upsert(updates.withColumn("amount", F.lit(9)))
    assert dict(to_sorted_tuples(table.read())) == expected | {"b": 9}


def test_open_topic_parses_folder_paths_and_kafka_urls():
    assert open_topic("data/topic") == FolderTopic("data/topic")
    topic = open_topic("kafka://one:9092,two:9092/applicants")
    assert topic == KafkaTopic("one:9092,two:9092", "applicants")
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "applicants",
        "startingOffsets": "latest",
    }
    assert topic.write_options()["topic"] == "applicants"
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_kafka_partitions_map_to_separate_feeds(spark):
    timestamp = datetime(2025, 3, 9, 2, tzinfo=UTC)
    records = spark.createDataFrame(
        [
            ("é".encode(), "applicants", 2, 7, timestamp, 0),
            (None, "applicants", 0, 7, timestamp, 1),
        ],
        "value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int",
    )
    assert to_sorted_tuples(from_kafka_records(records)) == [
        ("applicants-0", 7, timestamp_at(30), None, None),
        ("applicants-2", 7, timestamp_at(30), timestamp_at(30), "é"),
    ]


def test_job_folder_uses_configured_checkpoint_dir(spark):
    assert workspace.job_folder(spark, "job").startswith(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
