"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hirewood.plans import (
    batch_files,
    batch_files_sql,
    batching,
    batching_sql,
    features,
    features_sql,
    history,
    history_sql,
    messages,
    messages_sql,
    models,
    models_sql,
    producer,
    producer_sql,
    recovery,
    recovery_sql,
    requests,
    requests_sql,
    serving,
    serving_sql,
    training,
    training_sql,
)
from hirewood.streaming import (
    ingest,
    ingest_sql,
    monitors,
    monitors_sql,
    service,
    service_sql,
)
from tests.helpers import (
    LOW_LIMITS_CONF,
    assert_frames_equal,
    run_sql,
    create_isolated_session,
)

REFERENCE_SQL = {
    producer.publish_survey_messages: producer_sql.PUBLISHED_MESSAGES,
    producer.survey_file_audit: producer_sql.FILE_AUDIT,
    messages.decode_messages: messages_sql.DECODED_MESSAGES,
    messages.dead_letter_messages: messages_sql.DEAD_LETTERS,
    ingest.ingest_topic_batches: ingest_sql.TOPIC_BATCHES,
    ingest.ingest_limited_runs: ingest_sql.LIMITED_RUNS,
    batching.ingest_fail_fast: batching_sql.STRICT_INGEST,
    batching.batch_csv_lines: batching_sql.BATCH_CSV_LINES,
    batching.single_consumer_batches: batching_sql.SINGLE_CONSUMER_BATCHES,
    batching.fixed_window_batches: batching_sql.FIXED_WINDOW_BATCHES,
    batching.compare_batch_limits: batching_sql.BATCH_LIMIT_COMPARISON,
    batching.ingest_progress: batching_sql.PROGRESS_MARKS,
    batching.rerun_into_batch_folder: batching_sql.FOLDER_AFTER_RERUN,
    recovery.resume_from_commits: recovery_sql.RESUMED_GROUPS,
    recovery.recover_lost_buffers: recovery_sql.LOST_BUFFERS,
    batch_files.number_batch_files: batch_files_sql.FILE_NUMBERS,
    batch_files.infer_batch_schemas: batch_files_sql.INFERRED_SCHEMAS,
    batch_files.load_typed_batches: batch_files_sql.TYPED_BATCHES,
    batch_files.load_batches_by_header: batch_files_sql.ROWS_BY_HEADER,
    batch_files.preview_batches: batch_files_sql.BATCH_PREVIEWS,
    features.category_indexes: features_sql.CATEGORY_INDEXES,
    features.pooled_category_indexes: features_sql.POOLED_CATEGORY_INDEXES,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.dropped_row_report: features_sql.DROPPED_ROWS,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.weighted_training_rows: features_sql.WEIGHTED_TRAINING_ROWS,
    features.batch_fit_check: features_sql.FIT_CHECK,
    features.serving_features_from_rows: features_sql.SERVING_FEATURES,
    training.grow_reproducible_tree: training_sql.REPRODUCIBLE_TREE,
    models.model_registry: models_sql.MODEL_REGISTRY,
    models.retrain_plan: models_sql.RETRAIN_PLAN,
    models.score_batch_rows: models_sql.SCORED_BATCH_ROWS,
    models.saved_model_accuracy: models_sql.SAVED_MODEL_ACCURACY,
    models.model_leaderboard: models_sql.MODEL_LEADERBOARD,
    models.model_feature_importances: models_sql.FEATURE_IMPORTANCES,
    models.unseen_category_report: models_sql.UNSEEN_CATEGORIES,
    requests.request_features: requests_sql.REQUEST_FEATURES,
    requests.rejected_requests: requests_sql.REJECTED_REQUESTS,
    requests.train_serve_skew: requests_sql.TRAIN_SERVE_SKEW,
    requests.model_demand: requests_sql.MODEL_DEMAND,
    serving.serve_single_model: serving_sql.SINGLE_MODEL_ANSWERS,
    serving.serve_multi_model: serving_sql.MULTI_MODEL_ANSWERS,
    serving.serve_trainer_models: serving_sql.TRAINER_MODEL_ANSWERS,
    history.serve_history: serving_sql.HISTORY_CALL_ENTRIES,
    serving.serve_recap: serving_sql.RECAP_ANSWERS,
    serving.serve_all_routes: serving_sql.REPLAYED_REQUESTS,
    serving.serve_with_model_as_of: serving_sql.ANSWERS_AS_OF_RECEIPT,
    serving.multi_model_vote: serving_sql.MULTI_MODEL_VOTES,
    serving.model_agreement: serving_sql.MODEL_AGREEMENT,
    history.export_history: history_sql.ORDERED_HISTORY,
    history.append_history: history_sql.MERGED_HISTORY_COUNTS,
    history.rescore_history: history_sql.RESCORED_HISTORY,
    history.history_recap_by_model: history_sql.RECAP_BY_MODEL,
    history.history_outcomes_by_group: history_sql.OUTCOMES_BY_GROUP,
    monitors.stream_window_metrics: monitors_sql.WINDOW_METRICS,
    monitors.stream_class_weights: monitors_sql.TOPIC_CLASS_WEIGHTS,
    monitors.stream_category_indexes: monitors_sql.MESSAGE_CATEGORY_INDEXES,
    monitors.stream_running_recap: monitors_sql.RUNNING_RECAP,
    monitors.stream_live_accuracy: monitors_sql.ACCURACY_BY_MINUTE,
    service.stream_score_requests: service_sql.LOGGED_ANSWERS,
}

# `cramped` reuses the edge-case rows with low limits that split groups and disable broadcasts.
INPUT_SCENARIOS = ("recorded", "odd", "cramped", "empty")


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir):
    return {
        "recorded": data_dir,
        "odd": odd_dir,
        "cramped": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def run_job(job, tables):
        session = create_isolated_session(
            spark, LOW_LIMITS_CONF if tables == "cramped" else {}
        )
        return job(session, folders[tables]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", INPUT_SCENARIOS)
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, folders, job, tables):
    expected = run_sql(REFERENCE_SQL[job], folders[tables])
    assert expected.num_rows or tables == "empty"
    assert_frames_equal(results[job, tables].result(), expected)
