"""DuckDB SQL equivalents of the queries in `history`."""

from hirewood.functions.features import FLAGS
from hirewood.plans.fragments_sql import STATUS_COUNTS, parse_digits, model_id
from hirewood.plans.requests_sql import parse_bodies
from hirewood.plans.serving_sql import SUCCESSFUL_ANSWERS, answer_calls

MODEL_ID_OR_DEFAULT = f"coalesce({parse_digits('model_ref')}, -1) AS model_id"

_PARSED_ENTRIES = parse_bodies("SELECT * FROM prediction_history", "input_data")

ORDERED_HISTORY = f"""
SELECT entry_id, row_number() OVER (ORDER BY logged_at, entry_id) AS history_pos, logged_at,
    model_ref, {parse_digits("model_ref")} AS model_id, input_data, employment_status
FROM prediction_history"""

MERGED_HISTORY_COUNTS = f"""
SELECT model_ref, employment_status, count(*) FILTER (NOT is_new) AS entries_before,
    count(*) FILTER (is_new) AS entries_added, count(*) AS entries_after
FROM (SELECT model_ref, employment_status, false AS is_new FROM prediction_history
    UNION ALL SELECT model_id::VARCHAR, employment_status, true FROM ({SUCCESSFUL_ANSWERS}))
GROUP BY ALL"""

_LOGGED_CALLS = f"""
SELECT entry_id, model_ref, employment_status AS old_status, features,
    {model_id("model_ref")} AS model_id
FROM ({_PARSED_ENTRIES})"""

RESCORED_HISTORY = f"""
SELECT entry_id, model_ref, old_status, outcome, employment_status AS new_status,
    employment_status <> old_status AS changed
FROM ({answer_calls(_LOGGED_CALLS)})"""

RECAP_BY_MODEL = f"""
SELECT {MODEL_ID_OR_DEFAULT}, {STATUS_COUNTS},
    count(*) FILTER (employment_status NOT IN ('Employed', 'Unemployed')) AS other_count,
    min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM prediction_history GROUP BY ALL"""

OUTCOMES_BY_GROUP = f"""
WITH flagged AS (
    SELECT {MODEL_ID_OR_DEFAULT}, employment_status, unnest({list(FLAGS)}) AS flag_name,
        unnest([{", ".join(FLAGS)}])::INT AS flag_value
    FROM ({_PARSED_ENTRIES}) WHERE json_error IS NULL)
SELECT model_id, flag_name, flag_value, count(*) AS entry_count, {STATUS_COUNTS},
    employed_count / nullif(employed_count + unemployed_count, 0) AS employed_share
FROM flagged GROUP BY model_id, flag_name, flag_value"""
