"""DuckDB SQL equivalents of the `models` plans."""

from hirewood.plans.batch_files_sql import BATCH_FILES, BATCH_RECORDS, FILE_NUMBERS
from hirewood.plans.features_sql import (
    FIT_CHECK,
    HAS_CATEGORIES,
    HAS_NUMBERS,
    LABEL,
    REQUEST_VECTOR,
    SERVING_FEATURES,
    TRAINER_NUMBERS,
    TRAINER_VECTOR,
)
from hirewood.plans.fragments_sql import (
    unpivot_categories,
    parse_digits,
    expand_template,
    json_member,
    json_members,
    model_id,
    score_rows,
    class_to_status,
    strict_json,
)
from hirewood.schemas import CATEGORY_CELLS, REQUEST_LAYOUT, TRAINER_LAYOUT

_SIZE = (
    f"try_cast({parse_digits(json_member('@') + '::VARCHAR', '[1-9][0-9]*')} AS INT)"
)

CHECKED_SAVES = f"""
WITH parsed AS (SELECT *, {strict_json("metadata_json")} AS document FROM saved_models),
opened AS (SELECT *, {json_members("document")} FROM parsed),
stated AS (
    SELECT *, [{expand_template(_SIZE, ("numFeatures", "numClasses", "numTrees"))}] AS given FROM opened),
sized AS (SELECT *, if(list_count(given) = 3, given, NULL) AS sizes FROM stated)
SELECT model_name, save_id, saved_at,
    if(starts_with(model_name, 'rf_employment_model_'), {model_id("model_name[21:]")}, NULL)
        AS model_id,
    sizes[1] AS num_features, sizes[2] AS num_classes, sizes[3] AS num_trees,
    coalesce(trees, 0)::INT AS trees_found,
    CASE WHEN model_id IS NULL THEN 'bad_name' WHEN sizes IS NULL THEN 'bad_metadata'
        WHEN trees_found <> num_trees THEN 'missing_trees' ELSE 'ok' END AS status
FROM sized
LEFT JOIN (SELECT save_id, count(DISTINCT tree_no) AS trees FROM model_nodes GROUP BY ALL)
    USING (save_id)"""

MODEL_REGISTRY = f"""
SELECT model_name, save_id, saved_at, count(*) OVER (PARTITION BY model_name) - 1 AS replaced_saves,
    model_id, num_features, num_classes, num_trees, trees_found, status
FROM ({CHECKED_SAVES})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, save_id DESC) = 1"""

_VALID_MODELS = f"SELECT model_id, save_id FROM ({MODEL_REGISTRY}) WHERE status = 'ok'"
NINE_FEATURE_MODELS = f"{_VALID_MODELS} AND num_features = 9"
SERVED_MODELS = f"{_VALID_MODELS} AND num_features = 12"

RETRAIN_PLAN = f"""
WITH files AS (
    SELECT file_name, modified_at, model_no, 'rf_employment_model_' || model_no AS model_name,
        status AS fit
    FROM batch_files JOIN ({FILE_NUMBERS}) USING (file_name) JOIN ({FIT_CHECK}) USING (file_name))
SELECT file_name, model_no, model_name, save_id,
    CASE WHEN fit <> 'ready' THEN 'skip' WHEN save_id IS NULL THEN 'train'
        WHEN status <> 'ok' THEN 'repair' WHEN saved_at < modified_at THEN 'refresh'
        ELSE 'keep' END AS decision
FROM files LEFT JOIN ({MODEL_REGISTRY}) USING (model_name)"""

_KNOWN_VALUES = """
SELECT save_id, field_name, unnest(known_values) AS field_value,
    generate_subscripts(known_values, 1) - 1 AS place
FROM model_categories"""

_JOIN_KNOWN = """JOIN (SELECT save_id, field_value AS @, place AS @_index
    FROM known WHERE field_name = '@') USING (save_id, @)"""

_ENCODED_BY_MODEL = f"""
WITH known AS ({_KNOWN_VALUES}),
complete AS (
    SELECT file_name, line_no, {TRAINER_NUMBERS}, {", ".join(CATEGORY_CELLS)}, {LABEL} AS label,
        unnest((SELECT list(models) FROM ({NINE_FEATURE_MODELS}) AS models), recursive := true)
    FROM ({BATCH_RECORDS}) WHERE {HAS_CATEGORIES} AND {HAS_NUMBERS})
SELECT model_id, save_id, file_name, line_no, label, {TRAINER_VECTOR} AS features
FROM complete {expand_template(_JOIN_KNOWN, CATEGORY_CELLS, " ")}"""

SCORED_BATCH_ROWS = f"""
SELECT model_id, file_name, line_no, predicted_class, employed_probability,
    {class_to_status("predicted_class")} AS employment_label
FROM ({score_rows(_ENCODED_BY_MODEL)})"""

SAVED_MODEL_ACCURACY = f"""
SELECT model_id, file_name, count(*) AS scored_rows,
    count(*) FILTER (predicted_class = 1 AND label = 1) AS true_employed,
    count(*) FILTER (predicted_class = 0 AND label = 0) AS true_unemployed,
    count(*) FILTER (predicted_class = 1 AND label = 0) AS false_employed,
    count(*) FILTER (predicted_class = 0 AND label = 1) AS false_unemployed,
    count(*) FILTER (predicted_class > 1) AS predicted_other,
    (true_employed + true_unemployed) / scored_rows AS accuracy
FROM ({score_rows(_ENCODED_BY_MODEL)}) WHERE label IS NOT NULL GROUP BY model_id, file_name"""


def score_with_served_models(features_sql: str) -> str:
    """Build SQL that scores each row's twelve feature columns with every served model."""
    return score_rows(f"""
SELECT *, {REQUEST_VECTOR} AS features,
    unnest((SELECT list(models) FROM ({SERVED_MODELS}) AS models), recursive := true)
FROM ({features_sql})""")


MODEL_LEADERBOARD = f"""
WITH hits AS (
    SELECT model_id, label, (predicted_class = label)::INT AS hit
    FROM ({score_with_served_models(SERVING_FEATURES)}))
SELECT model_id, count(hit) AS scored_rows, count(*) FILTER (hit = 1) AS correct_rows,
    avg(hit) AS accuracy, avg(hit) FILTER (label = 1) AS employed_recall,
    avg(hit) FILTER (label = 0) AS unemployed_recall,
    (rank() OVER (ORDER BY correct_rows DESC))::INT AS accuracy_rank
FROM ({SERVED_MODELS}) LEFT JOIN hits USING (model_id) GROUP BY model_id"""

FEATURE_IMPORTANCES = f"""
WITH models AS (
    SELECT *, {list(TRAINER_LAYOUT.names)} AS names FROM ({NINE_FEATURE_MODELS})
    UNION ALL SELECT *, {list(REQUEST_LAYOUT.names)} FROM ({SERVED_MODELS})),
features AS (
    SELECT model_id, save_id, (generate_subscripts(names, 1) - 1)::INT AS feature_index,
        unnest(names) AS feature_name
    FROM models),
nodes AS (
    SELECT *, list_sum(class_stats) AS weight,
        1 - list_dot_product(class_stats, class_stats) / weight ** 2 AS gini
    FROM model_nodes),
splits AS (
    SELECT node.save_id, node.tree_no, node.node_no, node.feature_index, node.weight,
        any_value(node.gini) - sum(child.gini * child.weight) / sum(child.weight) AS gain
    FROM nodes AS node JOIN nodes AS child USING (save_id, tree_no)
    WHERE child.node_no IN (node.left_child, node.right_child) GROUP BY ALL),
shares AS (
    SELECT *, if(gain > 1e-12, gain * weight, NULL) AS counted,
        counted / sum(counted) OVER (PARTITION BY save_id, tree_no) AS share
    FROM splits)
SELECT model_id, feature_index, feature_name, count(node_no) AS split_count,
    coalesce(sum(share) / sum(sum(share)) OVER (PARTITION BY model_id), 0) AS importance
FROM features LEFT JOIN shares USING (save_id, feature_index)
GROUP BY model_id, feature_index, feature_name"""

_ALL_FILES_AND_ROWS = (
    f"SELECT * FROM ({BATCH_FILES}) LEFT JOIN batch_rows USING (file_id)"
)

UNSEEN_CATEGORIES = f"""
WITH asked AS (
    SELECT file_name, field_name, field_value,
        unnest((SELECT list(models) FROM ({NINE_FEATURE_MODELS}) AS models), recursive := true)
    FROM ({unpivot_categories(_ALL_FILES_AND_ROWS)}))
SELECT model_id, file_name, field_name, count(field_value) AS filled_rows,
    count(field_value) FILTER (place IS NULL) AS unseen_rows,
    count(DISTINCT field_value) FILTER (place IS NULL) AS unseen_values
FROM asked LEFT JOIN ({_KNOWN_VALUES}) USING (save_id, field_name, field_value) GROUP BY ALL"""
