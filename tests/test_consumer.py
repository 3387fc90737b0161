"""Test that the streaming consumer writes the same batches despite restarts, crashes and late data."""

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hirewood import limits
from hirewood.operators import batching
from hirewood.operators.batch_rule import BatchLimits
from hirewood.plans import batching_sql, messages_sql
from hirewood.sources.batch_folder import BatchFolder
from hirewood.sources.sinks import KeyedTable
from hirewood.sources.topics import FolderTopic, read_messages
from hirewood.streaming import inbox, ingest, ingest_sql
from hirewood.streaming.consumer import Consumer, CsvSink
from hirewood.streaming.inbox import Inbox
from hirewood.streaming.runner import await_all
from tests.helpers import (
    append_rows,
    read_applicant_ids,
    assert_frames_equal,
    timestamp_at,
    track_rows_read,
    delete_last_commit,
    read_csv_batches,
    read_rows,
    run_sql,
    create_isolated_session,
    to_sorted_tuples,
    wait_until,
)
from tests.odd_rows import make_payload

TWO_ROW_LIMITS = BatchLimits(size=2)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "consumer")


def publish_messages(topic, offsets, seconds=0, name="a"):
    rows = [
        (name, n, timestamp_at(seconds), None, make_payload(applicant_id=str(n)))
        for n in offsets
    ]
    append_rows(topic.folder, "topic_messages", rows)


def read_written_batches(folder):
    return list(read_applicant_ids(f"{folder}/batches").values())


def test_output_is_independent_of_micro_batch_boundaries(spark, odd_dir, topic, folder):
    messages = read_rows(odd_dir, "topic_messages")
    late_rows = messages[::7]
    on_time_rows = [row for n, row in enumerate(messages) if n % 7]
    for chunk in (on_time_rows[:150], on_time_rows[100:], late_rows):
        append_rows(topic.folder, "topic_messages", chunk)
        consumer = Consumer(spark, folder)
        await_all(consumer.start(topic.stream(spark)))
        delete_last_commit(folder)

    assert_frames_equal(consumer.batches(), run_sql(ingest_sql.TOPIC_BATCHES, odd_dir))
    dead_letters_df = spark.read.parquet(f"{folder}/dead_letters").drop("epoch")
    assert_frames_equal(dead_letters_df, run_sql(messages_sql.DEAD_LETTERS, odd_dir))
    expected = defaultdict(list)
    for topic_name, batch_no, _, _, line in to_sorted_tuples(
        run_sql(batching_sql.BATCH_CSV_LINES, odd_dir)
    ):
        expected[topic_name, batch_no] += csv.reader([line])
    non_empty_files = [
        rows for rows in read_csv_batches(f"{folder}/batches").values() if rows[1:]
    ]
    assert sorted(non_empty_files) == sorted(expected.values())


def test_limited_runs_resume_from_previous_offset(spark, topic, folder):
    def run_consumer():
        consumer = Consumer(spark, folder, TWO_ROW_LIMITS, max_batches=2)
        consumer.catch_up(topic.stream(spark))
        return to_sorted_tuples(consumer.progress())

    publish_messages(topic, range(5))
    assert run_consumer() == [("a", 2, 4, 3, 1)]
    assert read_written_batches(folder) == [["0", "1"], ["2", "3"]]
    assert run_consumer() == [("a", 1, 1, 4, 0)]
    publish_messages(topic, range(5, 10))
    assert run_consumer() == [("a", 2, 4, 7, 2)]
    assert read_written_batches(folder) == [
        ["0", "1"],
        ["2", "3"],
        ["4", "5"],
        ["6", "7"],
    ]


def test_limited_runs_batch_backlog_only_once(spark, topic, monkeypatch):
    for offset in range(9):
        publish_messages(topic, [offset], seconds=10 * offset)
    rows_read = track_rows_read(spark, monkeypatch, Inbox, "read")
    runs_df = ingest.ingest_limited_runs(spark, topic.folder)
    assert to_sorted_tuples(runs_df) == [("a", 1, 3, 4, 3, 5), ("a", 2, 3, 3, 6, 2)]
    # One scan for dead letters, two for batch assignment, and one per run for payloads.
    assert rows_read.value <= 5 * 9


def test_limited_runs_report_topics_with_null_name_or_no_valid_messages(spark, topic):
    rows = [
        (name, n, timestamp_at(10 * n), None, make_payload())
        for name in ("a", None)
        for n in range(6)
    ]
    rows += [
        ("a", None, timestamp_at(0), None, make_payload()),
        ("bad", 0, timestamp_at(0), None, None),
    ]
    append_rows(topic.folder, "topic_messages", rows * 2)
    assert to_sorted_tuples(ingest.ingest_limited_runs(spark, topic.folder)) == [
        (None, 1, 0, 0, None, 0),
        (None, 2, 0, 0, None, 0),
        ("a", 1, 3, 5, 3, 2),
        ("a", 2, 2, 2, 5, 0),
        ("bad", 1, 0, 0, None, 0),
        ("bad", 2, 0, 0, None, 0),
    ]


def test_pending_batches_are_recomputed_when_limits_change(spark, topic, folder):
    publish_messages(topic, range(7))
    ingest.ingest_backlog(spark, topic, folder, TWO_ROW_LIMITS, max_batches=1)
    ingest.ingest_backlog(spark, topic, folder, BatchLimits(size=3), max_batches=1)
    # The third batch is still pending, and the fourth is now obsolete.
    assert read_written_batches(folder) == [["0", "1"], ["2", "3", "4"], []]


def test_pending_batches_are_recomputed_when_replay_adds_messages(spark, topic, folder):
    for offsets in ([0, 1, 2, 4], [3]):
        publish_messages(topic, offsets)
        Inbox(spark, folder).add(inbox.incoming(read_messages(spark, topic.folder)), 0)
        consumer = Consumer(spark, folder, TWO_ROW_LIMITS, max_batches=1)
        assert to_sorted_tuples(consumer.progress().select("topic")) == [("a",)]
        consumer.finish()
    assert read_written_batches(folder) == [["0", "1"], ["2", "3"]]


def test_recovers_from_sink_failure_without_data_loss_or_duplicates(
    spark, topic, folder
):
    class FailingSink(CsvSink):
        def write(self, messages, batches):
            super().write(messages.filter("batch_pos = 1"), batches)
            raise OSError("disk full")

    publish_messages(topic, range(3))
    failing_consumer = Consumer(
        spark, folder, TWO_ROW_LIMITS, sink=FailingSink(f"{folder}/batches")
    )
    with pytest.raises(OSError):
        failing_consumer.catch_up(topic.stream(spark))
    assert to_sorted_tuples(
        ingest.ingest_backlog(spark, topic, folder, TWO_ROW_LIMITS)
    ) == [
        ("a", 1, "output1.csv", 2, 0, 1, "size"),
        ("a", 2, "output2.csv", 1, 2, 2, "end"),
    ]
    assert read_written_batches(folder) == [["0", "1"], ["2"]]


def test_recovers_from_incomplete_inbox_write_without_data_loss(spark, topic, folder):
    Path(folder, "inbox/epoch=0/_temporary").mkdir(parents=True)
    publish_messages(topic, range(3))
    await_all(Consumer(spark, folder, TWO_ROW_LIMITS).start(topic.stream(spark)))
    assert read_written_batches(folder) == [["0", "1"], ["2"]]


def test_batch_made_obsolete_by_late_message_is_truncated(spark, topic, folder):
    publish_messages(topic, [1])
    publish_messages(topic, [2, 3], seconds=10)
    ingest.ingest_backlog(spark, topic, folder)
    assert read_written_batches(folder) == [["1", "2"], ["3"]]
    publish_messages(topic, [0], seconds=5)
    batches_df = ingest.ingest_backlog(spark, topic, folder)
    assert to_sorted_tuples(batches_df) == [("a", 1, "output1.csv", 4, 0, 3, "end")]
    assert read_written_batches(folder) == [["0", "1", "2", "3"], []]


def test_duplicates_beyond_dedup_horizon_are_batched_once(spark, topic, folder):
    session = create_isolated_session(spark, {limits.DEDUP_HORIZON: "0 seconds"})
    for offsets in (range(3), range(5)):
        publish_messages(topic, offsets)
        await_all(
            Consumer(session, folder, TWO_ROW_LIMITS).start(topic.stream(session))
        )
    assert spark.read.parquet(f"{folder}/inbox").count() == 8
    assert read_written_batches(folder) == [["0", "1"], ["2", "3"], ["4"]]


def test_deduplicates_without_stateful_operators(spark, topic, folder, monkeypatch):
    monkeypatch.setattr(inbox, "_RECENT_EPOCHS", 1, raising=False)
    for micro_batches in ([[0, 1, 1, 3], [4], [5, 6], [0, 2, 7]], [[3, 7, 8, 8]]):
        consumer = Consumer(spark, folder)
        query = consumer.start(topic.stream(spark), 0.1)
        try:
            for offsets in micro_batches:
                publish_messages(topic, offsets)
                query.processAllAvailable()
            assert not query.lastProgress.stateOperators
        finally:
            query.stop()
        consumer.finish()
    assert spark.read.parquet(f"{folder}/inbox").count() == 9
    assert read_written_batches(folder) == [[str(n) for n in range(9)]]


def test_live_consumer_skips_backlog_and_uses_processing_time(spark, topic, folder):
    publish_messages(topic, range(3))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest.ingest_live, spark, topic, folder, BatchLimits(3, 0.5), 2
        )
        try:
            wait_until(lambda: spark.streams.active or future.done())
            publish_messages(topic, range(3, 7))
            spark.streams.active[0].processAllAvailable()
            publish_messages(topic, [7])
            batches_df = future.result(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_tuples(batches_df.select("batch_no", "closed_by")) == [
        (1, "size"),
        (2, "age"),
    ]
    assert read_written_batches(folder) == [["3", "4", "5"], ["6", "7"]]


def test_idle_topic_does_not_block_limited_run_completion(spark, topic, folder):
    publish_messages(topic, [0], name="idle")
    consumer = Consumer(spark, folder, TWO_ROW_LIMITS, max_batches=1)
    query = consumer.start(topic.stream(spark), 0.1)
    try:
        query.processAllAvailable()
        assert not consumer.has_finished
        publish_messages(topic, range(1, 4))
        query.processAllAvailable()
        assert consumer.has_finished
    finally:
        query.stop()
    consumer.finish()
    assert read_written_batches(folder) == [["1", "2"], ["0"]]


def test_micro_batch_reads_only_current_epoch_and_affected_batches(
    spark, topic, folder, monkeypatch
):
    epochs_read, ledger_reads = set(), []
    read_inbox = Inbox.read
    read_ledger = KeyedTable.read
    monkeypatch.setattr(
        Inbox,
        "read",
        lambda *args: epochs_read.update(args[1] or []) or read_inbox(*args),
    )
    monkeypatch.setattr(
        KeyedTable, "read", lambda self: ledger_reads.append(1) or read_ledger(self)
    )

    def publish_and_track_reads(offsets, topic_name):
        epochs_read.clear()
        ledger_reads.clear()
        publish_messages(topic, offsets, name=topic_name)
        query.processAllAvailable()
        return sorted(epochs_read), len(ledger_reads)

    consumer = Consumer(spark, folder, TWO_ROW_LIMITS)
    query = consumer.start(topic.stream(spark), 0.1)
    try:
        publish_and_track_reads([0], "idle")
        assert read_written_batches(folder) == []
        assert publish_and_track_reads([2, 3], "a") == ([1], 0)
        assert publish_and_track_reads([4, 6, 7], "a") == ([2], 0)
        assert publish_and_track_reads([1], "idle") == ([0, 3], 0)
        assert publish_and_track_reads([5], "a") == ([2, 4], 1)
    finally:
        query.stop()
    consumer.finish()
    assert read_written_batches(folder) == [
        ["2", "3"],
        ["4", "5"],
        ["6", "7"],
        ["0", "1"],
    ]


def test_payloads_are_excluded_from_batch_assignment_but_written_to_output(
    spark, topic, folder, monkeypatch
):
    columns, original_fn = set(), batching.cut_slices
    monkeypatch.setattr(
        batching,
        "cut_slices",
        lambda *args: columns.update(args[0].columns) or original_fn(*args),
    )
    publish_messages(topic, [4, 0, 9, 2, 1])
    publish_messages(topic, [3, None, 2], name="b")
    ingest.ingest_backlog(spark, topic, folder, TWO_ROW_LIMITS)
    assert "msg_offset" in columns and "payload" not in columns
    assert read_written_batches(folder) == [
        ["0", "1"],
        ["2", "4"],
        ["9"],
        ["None", "2"],
        ["3"],
    ]


def test_multi_task_batches_with_long_topic_name_round_trip(cramped, topic, folder):
    topic_name = "long " * 40
    publish_messages(topic, range(90), name=topic_name)
    ingest.ingest_backlog(cramped, topic, folder, BatchLimits(size=50))
    records_df = BatchFolder(cramped, f"{folder}/batches").numbered_records()
    assert to_sorted_tuples(
        records_df.select("file_name", "line_no", "applicant_id")
    ) == [
        (f"topic={topic_name}/output{n // 50 + 1}.csv", n % 50 + 2, str(n))
        for n in range(90)
    ]
