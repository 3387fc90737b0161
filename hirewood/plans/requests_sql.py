"""DuckDB SQL equivalents of the `requests` plans."""

from hirewood.functions.features import REQUEST_KEYS
from hirewood.plans.features_sql import REQUEST_VECTOR, SERVING_FEATURES
from hirewood.plans.fragments_sql import (
    expand_template,
    json_member,
    json_members,
    model_id,
    parse_number,
    strict_json,
)
from hirewood.plans.models_sql import MODEL_REGISTRY
from hirewood.schemas import NUMBER_CELLS, REQUEST_LAYOUT

_NUMBER = "if(@_json IS NULL, 0, " + parse_number("(@_json ->> '$')") + ") AS @"


def parse_bodies(source_sql: str, body_expr: str) -> str:
    """Build SQL that parses the JSON `body_expr` into twelve features and validation errors."""
    return f"""
WITH parsed AS (SELECT *, {strict_json(body_expr)} AS document FROM ({source_sql})),
opened AS (SELECT *, {json_members("document")} FROM parsed),
picked AS (
    SELECT *, {expand_template(f"{json_member('@')} AS @_json", (*REQUEST_KEYS, "model_ids"))} FROM opened),
encoded AS (
    SELECT *,
        CASE WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object' END AS json_error,
        if(age_json::VARCHAR <> '"<35"', 1, 0)::DOUBLE AS age,
        if(accessibility_json::VARCHAR = '"Yes"', 1, 0)::DOUBLE AS accessibility,
        if(edlevel_json::VARCHAR <> '"Undergraduate"', 1, 0)::DOUBLE AS edlevel,
        if(employment_json::VARCHAR NOT IN ('1', '1.0', 'true'), 0, 1)::DOUBLE AS employment,
        if(gender_json::VARCHAR <> '"Man"', 0, 1)::DOUBLE AS gender,
        if(mentalhealth_json::VARCHAR = '"Yes"', 1, 0)::DOUBLE AS mentalhealth,
        if(mainbranch_json::VARCHAR <> '"Dev"', 0, 1)::DOUBLE AS mainbranch,
        len(string_split(coalesce(haveworkedwith_json ->> '$', ''), ';'))::DOUBLE AS tool_count,
        {expand_template(_NUMBER, NUMBER_CELLS)}
    FROM picked)
SELECT *,
    list_distinct([{expand_template("if(@ IS NULL, '@', NULL)", NUMBER_CELLS)},
        if(json_type(haveworkedwith_json) <> 'VARCHAR', 'haveworkedwith', NULL)]) AS bad_features,
    if(json_error IS NULL AND len(bad_features) = 0, {REQUEST_VECTOR}, NULL) AS features,
    json_extract(model_ids_json, '$[*]') AS elements
FROM encoded"""


_ROUTED = """
SELECT DISTINCT *,
    CASE WHEN regexp_full_match(url_path, '/predict-employed/[^/]+') THEN 'single'
        WHEN url_path = '/predict-multi-models' THEN 'multi'
        WHEN url_path = '/aggregate-predict' THEN 'recap'
        WHEN url_path = '/history' THEN 'history' ELSE 'unknown' END AS route,
    url_path[19:] AS model_ref
FROM api_requests"""

PARSED_REQUESTS = f"""
SELECT *,
    list_sort(if(route IN ('single', 'multi'), bad_features, []) || if(
        route IN ('multi', 'recap') AND json_type(model_ids_json) <> 'ARRAY', ['model_ids'], []))
        AS bad_keys,
    CASE WHEN route = 'history' THEN NULL WHEN route = 'unknown' THEN 'unknown_route'
        WHEN json_error IS NOT NULL THEN json_error WHEN len(bad_keys) > 0 THEN 'bad_value'
        END AS reason
FROM ({parse_bodies(_ROUTED, "body")})"""

MODEL_CALLS = f"""
WITH requests AS ({PARSED_REQUESTS}),
listed AS (
    SELECT *, generate_subscripts(elements, 1)::INT AS list_pos, unnest(elements) ->> '$' AS named
    FROM requests WHERE route = 'multi' AND reason IS NULL),
calls AS (
    SELECT request_id, 1 AS list_pos, {model_id("model_ref")} AS model_id, features
    FROM requests WHERE route = 'single'
    UNION ALL SELECT request_id, list_pos, {model_id("named")}, features FROM listed
    UNION ALL SELECT request_id, 0, NULL, NULL
    FROM requests WHERE route = 'multi' AND reason IS NOT NULL)
SELECT calls.*, received_at, route, model_ref, body FROM calls JOIN requests USING (request_id)"""

REQUEST_FEATURES = f"""
SELECT request_id, {", ".join(REQUEST_LAYOUT.names)} FROM ({PARSED_REQUESTS})
WHERE route IN ('single', 'multi') AND features IS NOT NULL"""

REJECTED_REQUESTS = f"""
SELECT request_id, url_path, reason, bad_keys, body FROM ({PARSED_REQUESTS})
WHERE reason IS NOT NULL"""


def _feature_stats(prefix: str, source_sql: str) -> str:
    return f"""
SELECT feature_name, count(*) AS {prefix}_count, avg(value) AS {prefix}_mean,
    stddev_pop(value) AS {prefix}_stddev
FROM (SELECT unnest({list(REQUEST_LAYOUT.names)}) AS feature_name, unnest({REQUEST_VECTOR}) AS value
    FROM ({source_sql})) GROUP BY ALL"""


TRAIN_SERVE_SKEW = f"""
SELECT feature_name, feature_index, coalesce(train_count, 0) AS train_rows,
    coalesce(serve_count, 0) AS serve_rows, train_mean, train_stddev, serve_mean, serve_stddev
FROM (SELECT unnest({list(REQUEST_LAYOUT.names)}) AS feature_name,
        unnest(range(12))::INT AS feature_index)
    LEFT JOIN ({_feature_stats("train", SERVING_FEATURES)}) USING (feature_name)
    LEFT JOIN ({_feature_stats("serve", REQUEST_FEATURES)}) USING (feature_name)"""

MODEL_DEMAND = f"""
WITH demand AS (
    SELECT coalesce(model_id, -1) AS model_id, request_id, route
    FROM ({MODEL_CALLS}) WHERE features IS NOT NULL),
known AS (SELECT * FROM ({MODEL_REGISTRY}) WHERE model_id IS NOT NULL)
SELECT model_id, coalesce(status, 'absent') AS status, num_features,
    count(*) FILTER (route = 'single') AS single_calls,
    count(*) FILTER (route = 'multi') AS multi_calls,
    count(DISTINCT request_id) AS request_count
FROM demand FULL JOIN known USING (model_id) GROUP BY ALL"""
