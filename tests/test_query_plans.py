"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from hirewood import limits
from hirewood.plans import batch_files, features, history, messages, requests
from tests.helpers import create_isolated_session


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that explains a job over multi-split tables too large to broadcast."""
    large_table_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
        limits.BROADCAST_BYTES: "0",
    }

    def explain(job):
        job(create_isolated_session(spark, large_table_conf), data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        messages.decode_messages,
        requests.request_features,
        history.history_recap_by_model,
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert plan.count("Exchange ") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "job", [features.training_features, features.weighted_training_rows]
)
def test_feature_jobs_scan_and_shuffle_batch_rows_once(plan_of, job):
    plan = plan_of(job)
    assert plan.count("batch_rows.parquet") == 1
    # One exchange for the rows and one for the list of files.
    assert re.findall(r"Exchange \w+\((\w+)", plan) == ["file_id", "file_id"]


def test_unused_columns_are_pruned(plan_of):
    assert "input_data" not in plan_of(history.history_recap_by_model)
    assert "edlevel" not in plan_of(features.class_weights)


def test_file_name_filter_is_pushed_down(plan_of):
    assert "StringEndsWith(file_name,.csv)" in plan_of(features.class_weights)


def test_preview_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(batch_files.preview_batches)
    )
