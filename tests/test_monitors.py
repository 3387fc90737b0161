"""A monitor restarted after a crash produces the same table as an uninterrupted run."""

import pytest

from hirewood import limits
from hirewood.sources.model_folder import load_models
from hirewood.sources.tables import stream_table
from hirewood.streaming import monitors, monitors_sql
from tests.helpers import (
    append_rows,
    assert_frames_equal,
    timestamp_at,
    delete_last_commit,
    read_rows,
    run_sql,
    create_isolated_session,
    to_sorted_tuples,
)

MONITORS = {
    monitors.WindowMetrics: ("topic_messages", monitors_sql.WINDOW_METRICS),
    monitors.ClassWeights: ("topic_messages", monitors_sql.TOPIC_CLASS_WEIGHTS),
    monitors.CategoryFrequencies: (
        "topic_messages",
        monitors_sql.MESSAGE_CATEGORY_INDEXES,
    ),
    monitors.LiveAccuracy: ("topic_messages", monitors_sql.ACCURACY_BY_MINUTE),
    monitors.RunningRecap: ("prediction_history", monitors_sql.RUNNING_RECAP),
}


@pytest.mark.parametrize("kind", MONITORS)
def test_restart_does_not_double_count(spark, odd_dir, tmp_path, kind):
    table, sql = MONITORS[kind]
    source = str(tmp_path / "source")
    folder = str(tmp_path / "monitor")
    models = [load_models(spark, odd_dir)] if kind is monitors.LiveAccuracy else []
    # The rows are sorted, so this splits duplicates across runs and makes half the rows late.
    rows = read_rows(odd_dir, table)
    for batch in (rows[::2], rows[1::2]):
        append_rows(source, table, batch)
        result = kind(spark, folder, *models).catch_up(
            stream_table(spark, source, table)
        )
        delete_last_commit(folder)
    assert_frames_equal(result, run_sql(sql, odd_dir))


@pytest.mark.parametrize(("horizon", "counted"), [("1 day", 1), ("0 seconds", 2)])
def test_dedup_horizon_evicts_old_keys_but_keeps_late_rows(
    spark, tmp_path, horizon, counted
):
    session = create_isolated_session(spark, {limits.DEDUP_HORIZON: horizon})
    source = str(tmp_path / "source")
    folder = str(tmp_path / "monitor")
    late, first, second = (
        ("a", n, timestamp_at(n * 10**6), None, "{}") for n in (-9, 0, 9)
    )
    for batch in ([first, first], [second], [first, late]):
        append_rows(source, "topic_messages", batch)
        messages = stream_table(session, source, "topic_messages")
        result = monitors.WindowMetrics(session, folder).catch_up(messages)
    counts = to_sorted_tuples(result.select("window_start", "message_count"))
    assert counts == [(late[2], 1), (first[2], counted), (second[2], 1)]
