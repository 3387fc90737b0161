"""Test that streaming training keeps exactly one current model per trainable batch."""

import pytest

from hirewood.operators.batch_rule import BatchLimits
from hirewood.plans import batching, batching_sql, training
from hirewood.sources.model_folder import load_models
from hirewood.sources.tables import stream_table
from hirewood.sources.topics import read_messages
from hirewood.streaming.trainer import StreamTrainer, stream_train_models
from tests.helpers import (
    append_rows,
    timestamp_at,
    delete_last_commit,
    run_sql,
    to_sorted_tuples,
)
from tests.odd_rows import make_payload


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_streaming_training_matches_batch_pipeline(request, spark, tmp_path, tables):
    source_dir = request.getfixturevalue(tables)
    batch_dir = str(tmp_path / "batches")
    report_df = stream_train_models(spark, source_dir)
    expected_sizes = run_sql(batching_sql.SINGLE_CONSUMER_BATCHES, source_dir).select(
        ["batch_no", "row_count"]
    )
    assert to_sorted_tuples(
        report_df.select("batch_no", "row_count")
    ) == to_sorted_tuples(expected_sizes)

    batching.rerun_consumer(read_messages(spark, source_dir), batch_dir)
    result_columns = ["training_rows", "status", "accuracy"]
    expected_df = training.train_batch_models(spark, batch_dir).select(
        "file_name", *result_columns
    )
    assert to_sorted_tuples(
        report_df.selectExpr("'output' || batch_no || '.csv'", *result_columns)
    ) == to_sorted_tuples(expected_df)


def test_empty_stream_produces_no_models(spark, empty_dir):
    assert stream_train_models(spark, empty_dir).isEmpty()


def test_restart_retrains_only_batch_with_new_rows(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    trainer_dir = str(tmp_path / "trainer")

    def append_and_train(first_offset, *payloads):
        rows = [
            ("a", offset, timestamp_at(0), None, payload)
            for offset, payload in enumerate(payloads, first_offset)
        ]
        append_rows(source_dir, "topic_messages", rows)
        trainer = StreamTrainer(spark, trainer_dir, BatchLimits(size=2))
        trainer.catch_up(stream_table(spark, source_dir, "topic_messages"))
        delete_last_commit(trainer_dir)
        valid_models_df = load_models(spark, trainer.model_folder).registry.filter(
            "status = 'ok'"
        )
        statuses = [row[3] for row in to_sorted_tuples(trainer.report())]
        return statuses, to_sorted_tuples(
            valid_models_df.select("model_id", "replaced_saves")
        )

    assert append_and_train(0, make_payload(), make_payload(), make_payload()) == (
        ["ready", "ready"],
        [(1, 0), (2, 0)],
    )
    statuses, valid_models = append_and_train(
        3, make_payload(country="Sudland", employed=""), make_payload()
    )
    assert statuses == ["ready", "too_many_categories", "ready"]
    assert valid_models == [(1, 0), (3, 0)]
