"""DuckDB SQL equivalents of the `serving` plans."""

from hirewood.plans.fragments_sql import (
    STATUS_COUNTS,
    parse_digits,
    expand_template,
    json_member,
    score_rows,
    class_to_status,
    parse_whole_number,
)
from hirewood.plans.models_sql import CHECKED_SAVES, MODEL_REGISTRY, NINE_FEATURE_MODELS
from hirewood.plans.requests_sql import MODEL_CALLS, PARSED_REQUESTS
from hirewood.schemas import CATEGORY_CELLS, CATEGORY_INDEXES, NUMBER_CELLS


def _answer_matched_calls(matched_sql: str) -> str:
    """Build SQL that adds `outcome` and `employment_status` to calls matched to a saved model.

    The input query must include the saved model's `status` and `num_features`.
    """
    validated_sql = f"""
SELECT * EXCLUDE (save_id), save_id AS matched_save,
    CASE WHEN features IS NULL THEN 'invalid_request'
        WHEN status IS DISTINCT FROM 'ok' THEN 'model_not_found'
        WHEN num_features <> 12 THEN 'feature_mismatch' ELSE 'ok' END AS outcome,
    if(outcome = 'ok', save_id, NULL) AS save_id
FROM ({matched_sql})"""
    return f"SELECT *, {class_to_status('predicted_class')} AS employment_status FROM ({score_rows(validated_sql)})"


def answer_calls(calls_sql: str) -> str:
    """Build SQL that scores calls (`model_id`, `features`) with the current models."""
    return _answer_matched_calls(
        f"SELECT * FROM ({calls_sql}) LEFT JOIN ({MODEL_REGISTRY}) USING (model_id)"
    )


ANSWERS = answer_calls(MODEL_CALLS)
SUCCESSFUL_ANSWERS = f"SELECT * FROM ({ANSWERS}) WHERE outcome = 'ok'"

SINGLE_MODEL_ANSWERS = f"""
SELECT request_id, model_ref, outcome, if(outcome = 'ok', model_id, NULL) AS model_id,
    employment_status
FROM ({ANSWERS}) WHERE route = 'single'"""

MULTI_MODEL_ANSWERS = f"""
SELECT request_id, list_pos, model_id, outcome, employment_status
FROM ({ANSWERS}) WHERE route = 'multi'"""

_RECAP_MODELS = f"""
SELECT DISTINCT request_id, received_at, {parse_whole_number("element", "BIGINT")} AS model_id
FROM (SELECT request_id, received_at, unnest(elements)::VARCHAR AS element
    FROM requests WHERE route = 'recap')"""

RECAP_ANSWERS = f"""
WITH requests AS ({PARSED_REQUESTS}),
counts AS (
    SELECT request_id, {STATUS_COUNTS}
    FROM ({_RECAP_MODELS}) JOIN prediction_history
        ON model_id = {parse_digits("model_ref")} AND logged_at <= received_at
    GROUP BY ALL)
SELECT request_id, reason IS NULL AS is_valid,
    if(is_valid, coalesce(employed_count, 0), NULL) AS employed_count,
    if(is_valid, coalesce(unemployed_count, 0), NULL) AS unemployed_count
FROM requests LEFT JOIN counts USING (request_id) WHERE route = 'recap'"""

REPLAYED_REQUESTS = f"""
WITH requests AS ({PARSED_REQUESTS}),
answers AS MATERIALIZED ({ANSWERS}),
added AS (
    SELECT request_id, count(*) FILTER (outcome = 'ok') AS entries, min(outcome) AS only_outcome
    FROM answers GROUP BY ALL),
counts AS (
    SELECT recap.request_id, {STATUS_COUNTS}
    FROM ({_RECAP_MODELS}) AS recap JOIN answers ON recap.model_id = answers.model_id
        AND (answers.received_at, answers.request_id) < (recap.received_at, recap.request_id)
    GROUP BY ALL)
SELECT request_id, route,
    CASE WHEN route = 'single' THEN only_outcome WHEN route = 'unknown' THEN 'unknown_route'
        WHEN reason IS NOT NULL THEN 'invalid_request' ELSE 'ok' END AS outcome,
    coalesce(entries, 0) AS entries_added,
    (sum(entries_added) OVER (ORDER BY received_at, request_id))::BIGINT AS history_size,
    if(route = 'recap' AND reason IS NULL, coalesce(employed_count, 0), NULL) AS employed_count,
    if(route = 'recap' AND reason IS NULL, coalesce(unemployed_count, 0), NULL) AS unemployed_count
FROM requests LEFT JOIN added USING (request_id) LEFT JOIN counts USING (request_id)"""

_SAVES_AS_OF_RECEIPT = f"""
SELECT request_id, model_ref, features, save_id, status, num_features
FROM ({PARSED_REQUESTS}) LEFT JOIN ({CHECKED_SAVES})
    ON model_name = 'rf_employment_model_' || model_ref AND saved_at <= received_at
WHERE route = 'single'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, save_id DESC) = 1"""

ANSWERS_AS_OF_RECEIPT = f"""
SELECT request_id, model_ref, matched_save AS save_id, outcome, employment_status
FROM ({_answer_matched_calls(_SAVES_AS_OF_RECEIPT)})"""

_VOTES = f"""
SELECT DISTINCT request_id, model_id, employment_status
FROM ({SUCCESSFUL_ANSWERS}) WHERE route = 'multi'"""

MULTI_MODEL_VOTES = f"""
WITH tallies AS (
    SELECT request_id, employment_status, count(*)::INT AS votes,
        rank() OVER (PARTITION BY request_id ORDER BY count(*) DESC) AS place
    FROM ({_VOTES}) GROUP BY request_id, employment_status)
SELECT request_id,
    max(if(employment_status = 'Employed', votes, 0)) AS employed_votes,
    max(if(employment_status = 'Unemployed', votes, 0)) AS unemployed_votes,
    max(if(employment_status = 'Other', votes, 0)) AS other_votes,
    if(count(*) FILTER (place = 1) > 1, 'Tie', arg_min(employment_status, place)) AS verdict,
    count(*) = 1 AS unanimous
FROM tallies GROUP BY ALL"""

MODEL_AGREEMENT = f"""
WITH votes AS MATERIALIZED ({_VOTES})
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared_requests,
    count(*) FILTER (a.employment_status = b.employment_status) AS agreed_requests,
    agreed_requests / shared_requests AS agreement
FROM votes AS a JOIN votes AS b ON a.request_id = b.request_id AND a.model_id < b.model_id
GROUP BY model_a, model_b"""

HISTORY_CALL_ENTRIES = f"""
WITH calls AS (
    SELECT request_id, history_size,
        lag(history_size, 1, 0) OVER (ORDER BY received_at, request_id) AS size_before
    FROM ({REPLAYED_REQUESTS}) JOIN (SELECT DISTINCT * FROM api_requests) USING (request_id)
    WHERE route = 'history'),
entries AS (
    SELECT row_number() OVER (ORDER BY received_at, request_id, list_pos) AS place, model_id,
        body AS input_data, employment_status
    FROM ({SUCCESSFUL_ANSWERS}))
SELECT request_id, history_size, coalesce(place, 0) AS history_pos, model_id, input_data,
    employment_status
FROM calls LEFT JOIN entries ON place > size_before AND place <= history_size"""

_LISTED_INDEX = """list_position(
    (SELECT known_values FROM model_categories AS lists
        WHERE lists.save_id = named.save_id AND field_name = '@'),
    if(json_type(@_given) = 'VARCHAR', @_given ->> '$', NULL)) - 1 AS @_listed"""

_ENCODED_BY_FIELD_NAME = f"""
WITH named AS (
    SELECT request_id, list_pos, model_id, save_id, {", ".join(NUMBER_CELLS)},
        if(json_type(age_json) = 'VARCHAR' AND (age_json ->> '$') = '>35', 1, 0) AS age_numeric,
        coalesce(gender_json, '"Man"') AS gender_given,
        coalesce(mainbranch_json, '"Dev"') AS mainbranch_given,
        {json_member("country")} AS country_given,
        coalesce(haveworkedwith_json, '""') AS haveworkedwith_given
    FROM ({MODEL_CALLS}) JOIN ({NINE_FEATURE_MODELS}) USING (model_id)
    JOIN ({PARSED_REQUESTS}) USING (request_id) WHERE reason IS NULL),
listed AS (SELECT *, {expand_template(_LISTED_INDEX, CATEGORY_CELLS)} FROM named),
indexed AS (
    SELECT *, {expand_template("if(@_given IS NULL, 0, @_listed) AS @_index", CATEGORY_CELLS)} FROM listed)
SELECT request_id, list_pos, model_id,
    list_filter([{expand_template("if(@_index IS NULL, '@', NULL)", CATEGORY_CELLS)}],
        lambda name: name IS NOT NULL) AS unknown_fields,
    if(len(unknown_fields) = 0, save_id, NULL) AS save_id,
    [age_numeric, {", ".join(NUMBER_CELLS + CATEGORY_INDEXES)}]::DOUBLE[] AS features
FROM indexed"""

TRAINER_MODEL_ANSWERS = f"""
SELECT request_id, list_pos, model_id, unknown_fields, employed_probability,
    {class_to_status("predicted_class")} AS employment_status
FROM ({score_rows(_ENCODED_BY_FIELD_NAME)})"""
