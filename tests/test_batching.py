"""Tests for batching recorded messages and writing the batches to CSV files."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest

from hirewood.operators.batch_rule import BatchLimits
from hirewood.operators.batching import assign_batches
from hirewood.plans import batching, recovery
from hirewood.plans.messages import append_dead_letters
from hirewood.schemas import FIELDS
from hirewood.sources import batch_folder
from hirewood.sources.batch_folder import BatchFolder
from hirewood.sources.tables import read_table
from hirewood.sources.topics import read_validated_messages, read_messages
from tests import brute_force
from tests.helpers import (
    append_rows,
    read_applicant_ids,
    timestamp_at,
    make_applicant_cells,
    track_rows_read,
    read_csv_batches,
    to_sorted_tuples,
    write_tables,
)
from tests.odd_rows import make_payload

ARRIVALS_SCHEMA = "topic string, msg_offset bigint, arrived_at timestamp_ntz"


def make_messages(topic, count):
    return [
        (topic, n, timestamp_at(0), None, make_payload(applicant_id=str(n)))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "limits", [BatchLimits(7, 10), BatchLimits(500, 400), BatchLimits(1, 0)]
)
def test_batch_assignment_across_slices_matches_sequential_reference(cramped, limits):
    rng, rows, expected = random.Random(3), [], []
    for topic, count in {
        "busy": 1500,
        "calm": 300,
        **{f"tiny {n}": n for n in range(20)},
    }.items():
        deltas = rng.choices([0, 0, 0, 0.5, 1, 3, 12, -6], k=count)
        arrival_times = [timestamp_at(seconds) for seconds in accumulate(deltas)]
        assignments = brute_force.cut(
            arrival_times, limits.size, timedelta(seconds=limits.age_seconds)
        )
        for i, arrived_at in enumerate(arrival_times):
            rows.append((topic, 3 * i, arrived_at))
            expected.append((*rows[-1], i + 1, *assignments[i]))
    rng.shuffle(rows)
    arrivals_df = cramped.createDataFrame(rows, ARRIVALS_SCHEMA)
    assert to_sorted_tuples(
        assign_batches(arrivals_df, "topic", ["msg_offset"], limits)
    ) == sorted(expected)


def test_fixed_windows_are_split_by_batch_size(spark, tmp_path):
    next_window_message = ("a", 9, timestamp_at(10), None, make_payload())
    input_dir = write_tables(
        tmp_path, topic_messages=[*make_messages("a", 5), next_window_message]
    )
    assert to_sorted_tuples(
        batching.fixed_window_batches(spark, input_dir, size=3)
    ) == [
        ("a", timestamp_at(0), 1, 1, 3, 0, 2),
        ("a", timestamp_at(0), 2, 2, 2, 3, 4),
        ("a", timestamp_at(10), 1, 3, 1, 9, 9),
    ]


def test_strict_ingest_writes_only_batches_closed_before_invalid_message(
    spark, tmp_path
):
    failing_messages = make_messages("stopped", 6)
    failing_messages[3] = ("stopped", 3, timestamp_at(0), None, "no JSON")
    input_dir = write_tables(
        tmp_path / "in", topic_messages=failing_messages + make_messages("whole", 3)
    )
    messages_df = read_messages(spark, input_dir)
    report_df = batching.ingest_strictly(
        messages_df, str(tmp_path / "out"), BatchLimits(size=2)
    )
    assert to_sorted_tuples(report_df) == [
        ("stopped", 3, 1, 2, 1, 2),
        ("whole", None, 2, 3, 0, 0),
    ]
    assert read_applicant_ids(tmp_path / "out") == {
        ("stopped", "output1.csv"): ["0", "1"],
        ("whole", "output1.csv"): ["0", "1"],
        ("whole", "output2.csv"): ["2"],
    }
    output_folder = BatchFolder(spark, str(tmp_path / "out"))
    assert to_sorted_tuples(
        output_folder.with_row_counts(output_folder.names()).drop("file_id")
    ) == [
        ("topic=stopped/output1.csv", 2),
        ("topic=whole/output1.csv", 2),
        ("topic=whole/output2.csv", 1),
    ]


def test_rerun_overwrites_only_files_with_matching_batch_numbers(spark, tmp_path):
    def run_consumer(run_name, message_count, batch_size):
        input_dir = write_tables(
            tmp_path / run_name, topic_messages=make_messages("a", message_count)
        )
        messages_df = read_messages(spark, input_dir)
        batching.rerun_consumer(
            messages_df, str(tmp_path / "out"), BatchLimits(batch_size)
        )
        return read_applicant_ids(tmp_path / "out")

    run_consumer("older", 3, 1)
    expected = {
        ("output1.csv",): ["0", "1"],
        ("output2.csv",): ["2", "3"],
        ("output3.csv",): ["2"],
    }
    assert run_consumer("newer", 4, 2) == expected
    assert run_consumer("again", 4, 2) == expected


def test_rerun_rejects_output_dir_with_unpartitioned_files(spark, odd_dir, tmp_path):
    (tmp_path / "output1.csv").write_text(",".join(FIELDS))
    with pytest.raises(FileExistsError):
        batching.rerun_consumer(read_messages(spark, odd_dir), str(tmp_path))


def test_rerun_writes_rows_in_single_pass(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path,
        batch_files=[(1, "older.csv", timestamp_at(0))],
        batch_rows=[(1, n + 2, *make_applicant_cells()) for n in range(5)],
        topic_messages=make_messages("a", 3),
    )
    existing_rows_read = track_rows_read(
        spark, monkeypatch, BatchFolder, "numbered_rows"
    )
    new_rows_read = track_rows_read(spark, monkeypatch, batching, "with_payloads")
    raw_lines_read = track_rows_read(spark, monkeypatch, batch_folder, "placed_lines")
    assert to_sorted_tuples(batching.rerun_into_batch_folder(spark, input_dir)) == [
        ("older.csv", "kept", 5, 5, 1),
        ("output1.csv", "added", None, 3, 2),
    ]
    assert (existing_rows_read.value, new_rows_read.value, raw_lines_read.value) == (
        5,
        3,
        0,
    )


def test_rerun_report_matches_folder_contents_for_edge_cases(spark, tmp_path):
    long_name = "long " * 40 + ".csv"
    null_cells = [None] * len(FIELDS)
    file_names = ["output1.csv", long_name, "empty.csv", "twice.txt", "twice.txt", None]
    rows = [
        (file_id, 2, *make_applicant_cells()) for file_id in (0, 3, 4, 4, 5, 99, None)
    ]
    rows += [
        (1, None, *null_cells),
        (1, 3, *make_applicant_cells(country="two\nlines")),
    ]
    input_dir = write_tables(
        tmp_path,
        batch_files=[
            (file_id, name, timestamp_at(0)) for file_id, name in enumerate(file_names)
        ],
        batch_rows=rows,
        topic_messages=[
            *make_messages("a", 2) * 2,
            ("a", 2, timestamp_at(0), None, None),
        ],
    )
    assert to_sorted_tuples(batching.rerun_into_batch_folder(spark, input_dir)) == [
        (None, "kept", 1, 0, None),
        ("empty.csv", "kept", 0, 0, 1),
        (long_name, "kept", 2, 2, 2),
        ("output1.csv", "replaced", 1, 2, 3),
        ("twice.txt", "kept", 1, 3, None),
        ("twice.txt", "kept", 2, 3, None),
    ]


def test_rerun_splits_oversized_files_across_tasks_preserving_order(
    cramped, tmp_path, monkeypatch
):
    ids = [str(n) for n in range(200)]
    output_dir = tmp_path / "out"
    input_dir = write_tables(
        tmp_path / "in",
        batch_files=[(1, "older.csv", timestamp_at(0))],
        batch_rows=[
            (1, n + 2, *make_applicant_cells(applicant_id=id_))
            for n, id_ in enumerate(ids)
        ],
        topic_messages=make_messages("a", len(ids)),
    )
    monkeypatch.setattr(batching, "job_folder", lambda *_: str(output_dir))
    batching.rerun_into_batch_folder(cramped, input_dir)
    for name in ("older.csv", "output1.csv"):
        assert len(list(output_dir.glob(f"file_name={name}/part-*"))) > 1
        assert [
            cell for cell in read_applicant_ids(output_dir)[name,] if cell != FIELDS[0]
        ] == ids


def test_written_files_match_batch_csv_lines(spark, tmp_path):
    edge_case_values = [
        "#1",
        " padded ",
        'a "b"',
        "a,b",
        "a\rb",
        "a\r\nb",
        "a\\",
        "",
        "é🧰",
        '"',
    ]
    rows = [
        (
            "a",
            n,
            timestamp_at(0),
            None,
            make_payload(applicant_id=value, employed=value),
        )
        for n, value in enumerate(edge_case_values)
    ]
    input_dir = write_tables(tmp_path / "in", topic_messages=rows)
    output_dir = tmp_path / "out"
    batching.rerun_consumer(read_messages(spark, input_dir), str(output_dir))
    lines = [
        line
        for *_, line in to_sorted_tuples(batching.batch_csv_lines(spark, input_dir))
    ]
    (part_file,) = output_dir.rglob("part-*.csv")
    assert part_file.read_bytes().decode() == "".join(f"{line}\n" for line in lines)
    records = [
        list(make_applicant_cells(applicant_id=value, employed=value))
        for value in edge_case_values
    ]
    assert read_csv_batches(output_dir) == {("output1.csv",): [list(FIELDS), *records]}


def test_append_dead_letters_is_idempotent(spark, odd_dir, tmp_path):
    validated_df = read_validated_messages(spark, odd_dir)
    table_path = str(tmp_path / "dead")
    first_result = to_sorted_tuples(append_dead_letters(validated_df, table_path))
    assert (
        first_result
        and to_sorted_tuples(append_dead_letters(validated_df, table_path))
        == first_result
    )


def test_resumed_groups_read_each_message_once(spark, tmp_path):
    commits = [("old", "a", timestamp_at(0), 1), ("new", "a", timestamp_at(5), None)]
    rows_by_table = {
        "consumer_commits": commits,
        "topic_messages": make_messages("a", 4),
    }
    input_dir = write_tables(tmp_path / "in", **rows_by_table)

    def resume_and_count():
        input_dfs = [read_table(spark, input_dir, name) for name in rows_by_table]
        report_df = recovery.resume_groups(*input_dfs, str(tmp_path / "out"))
        return dict(to_sorted_tuples(report_df.select("group_name", "messages_read")))

    assert resume_and_count() == {"new": 0, "old": 2}
    assert resume_and_count() == {"new": 0, "old": 0}
    append_rows(
        input_dir, "topic_messages", [("a", 4, timestamp_at(9), None, make_payload())]
    )
    assert resume_and_count() == {"new": 1, "old": 1}
    delivered_df = spark.read.parquet(str(tmp_path / "out/delivered"))
    expected = [("new", 4), ("old", 2), ("old", 3), ("old", 4)]
    assert to_sorted_tuples(delivered_df.select("group_name", "msg_offset")) == expected
