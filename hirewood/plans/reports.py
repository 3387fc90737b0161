"""Registry for `hirewood report`: jobs whose only output is the DataFrame they return."""

from hirewood.plans import (
    batch_files,
    batching,
    features,
    history,
    messages,
    models,
    producer,
    recovery,
    requests,
    serving,
    training,
)

REPORTS = {
    report.__name__: report
    for report in (
        producer.survey_file_audit,
        messages.decode_messages,
        messages.approx_category_cardinality,
        messages.approx_frequent_tool_lists,
        batching.batch_csv_lines,
        batching.single_consumer_batches,
        batching.fixed_window_batches,
        batching.compare_batch_limits,
        batching.ingest_progress,
        recovery.recover_lost_buffers,
        batch_files.number_batch_files,
        batch_files.infer_batch_schemas,
        batch_files.preview_batches,
        features.category_indexes,
        features.pooled_category_indexes,
        features.training_features,
        features.dropped_row_report,
        features.class_weights,
        features.weighted_training_rows,
        features.batch_fit_check,
        features.serving_features_from_rows,
        features.approx_feature_quantiles,
        training.batch_model_predictions,
        training.preview_predictions,
        training.next_batch_accuracy,
        training.grow_reproducible_tree,
        models.retrain_plan,
        models.score_batch_rows,
        models.saved_model_accuracy,
        models.model_leaderboard,
        models.model_feature_importances,
        models.unseen_category_report,
        requests.request_features,
        requests.train_serve_skew,
        requests.model_demand,
        serving.serve_with_model_as_of,
        serving.multi_model_vote,
        serving.model_agreement,
        history.rescore_history,
        history.history_recap_by_model,
        history.history_outcomes_by_group,
    )
}
