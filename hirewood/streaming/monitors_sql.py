"""DuckDB reference queries for the final results of `monitors`."""

from hirewood.plans.features_sql import (
    IS_TRAINABLE,
    LABEL,
    encode_as_requests,
    rank_category_values,
)
from hirewood.plans.fragments_sql import STATUS_COUNTS
from hirewood.plans.history_sql import MODEL_ID_OR_DEFAULT
from hirewood.plans.messages_sql import VALID_MESSAGES, CHECKED_MESSAGES
from hirewood.plans.models_sql import score_with_served_models

WINDOW_METRICS = f"""
SELECT topic, time_bucket(INTERVAL 10 SECONDS, coalesce(sent_at, arrived_at)) AS window_start,
    count(*) AS message_count, count(reason) AS bad_count,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 10 SECONDS) AS late_count
FROM ({CHECKED_MESSAGES}) GROUP BY ALL"""

TOPIC_CLASS_WEIGHTS = f"""
WITH kept AS (SELECT topic, {LABEL} AS label FROM ({VALID_MESSAGES}) WHERE {IS_TRAINABLE})
SELECT topic, label, count(*) AS class_count,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS total_count,
    total_count / (2 * class_count) AS weight
FROM kept GROUP BY topic, label"""

MESSAGE_CATEGORY_INDEXES = f"""
SELECT field_name, field_value, value_count, frequency_rank AS category_index
FROM ({rank_category_values(VALID_MESSAGES)})"""

RUNNING_RECAP = f"""
WITH hours AS (
    SELECT {MODEL_ID_OR_DEFAULT}, date_trunc('hour', logged_at) AS hour_start, {STATUS_COUNTS}
    FROM prediction_history GROUP BY ALL)
SELECT *, (sum(employed_count) OVER so_far)::BIGINT AS employed_total,
    (sum(unemployed_count) OVER so_far)::BIGINT AS unemployed_total
FROM hours WINDOW so_far AS (PARTITION BY model_id ORDER BY hour_start)"""

ACCURACY_BY_MINUTE = f"""
SELECT model_id, date_trunc('minute', arrived_at) AS minute_start, count(*) AS scored_rows,
    count(*) FILTER (predicted_class = label) AS correct_rows,
    correct_rows / scored_rows AS accuracy
FROM ({score_with_served_models(encode_as_requests(VALID_MESSAGES, "arrived_at"))})
GROUP BY model_id, minute_start"""
