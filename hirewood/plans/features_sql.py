"""DuckDB SQL equivalents of the queries in `features`."""

from hirewood.plans.batch_files_sql import BATCH_FILES, BATCH_RECORDS
from hirewood.plans.fragments_sql import (
    CATEGORY_LIST,
    unpivot_categories,
    expand_template,
    parse_number,
)
from hirewood.schemas import (
    CATEGORY_CELLS,
    NUMBER_CELLS,
    REQUEST_LAYOUT,
    TRAINER_LAYOUT,
)

HAS_CATEGORIES = expand_template("coalesce(@, '') <> ''", CATEGORY_CELLS, " AND ")
HAS_NUMBERS = expand_template(f"{parse_number('@')} IS NOT NULL", NUMBER_CELLS, " AND ")
LABEL = f"CASE {parse_number('employed')} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
IS_TRAINABLE = f"({HAS_CATEGORIES} AND {HAS_NUMBERS} AND {LABEL} IS NOT NULL)"

TRAINER_VECTOR = f"[{', '.join(TRAINER_LAYOUT.names)}]::DOUBLE[]"
REQUEST_VECTOR = f"[{', '.join(REQUEST_LAYOUT.names)}]"
TRAINER_NUMBERS = f"""if(age = '>35', 1, 0) AS age_numeric,
    {expand_template(f"{parse_number('@')} AS @", NUMBER_CELLS)}"""


def encode_as_requests(records_sql: str, columns: str) -> str:
    """`columns`, the twelve request features and the label of the usable `records`."""
    return f"""
SELECT {columns},
    if(age NOT IN ('', '<35'), 1, 0)::DOUBLE AS age,
    if(accessibility = 'Yes', 1, 0)::DOUBLE AS accessibility,
    if(edlevel NOT IN ('', 'Undergraduate'), 1, 0)::DOUBLE AS edlevel,
    if(coalesce(employment, '') = '' OR {parse_number("employment")} = 1, 1, 0)::DOUBLE AS employment,
    if(gender NOT IN ('', 'Man'), 0, 1)::DOUBLE AS gender,
    if(mentalhealth = 'Yes', 1, 0)::DOUBLE AS mentalhealth,
    if(mainbranch NOT IN ('', 'Dev'), 0, 1)::DOUBLE AS mainbranch,
    {expand_template(f"coalesce({parse_number('@')}, 0) AS @", NUMBER_CELLS[:3])},
    len(string_split(coalesce(haveworkedwith, ''), ';'))::DOUBLE AS tool_count,
    coalesce({parse_number("computerskills")}, 0) AS computerskills,
    {LABEL} AS label
FROM ({records_sql})
WHERE label IS NOT NULL
    AND {expand_template(f"(coalesce(@, '') = '' OR {parse_number('@')} IS NOT NULL)", NUMBER_CELLS, " AND ")}"""


def rank_category_values(records_sql: str) -> str:
    """Build SQL for each category value's `value_count` and `frequency_rank` over all records."""
    return f"""
SELECT field_name, field_value, count(*) AS value_count,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value) - 1
        AS frequency_rank
FROM ({unpivot_categories(records_sql)}) WHERE field_value IS NOT NULL GROUP BY field_name, field_value"""


CATEGORY_INDEXES = f"""
SELECT file_name, field_name, field_value, count(*) AS value_count,
    (row_number() OVER (PARTITION BY file_name, field_name ORDER BY count(*) DESC, field_value)
        - 1)::INT AS category_index
FROM ({unpivot_categories(BATCH_RECORDS)}) WHERE field_value IS NOT NULL
GROUP BY file_name, field_name, field_value"""

POOLED_CATEGORY_INDEXES = f"""
SELECT *, least(frequency_rank, 9999)::INT AS category_index
FROM ({rank_category_values(BATCH_RECORDS)})"""

_BATCH_INDEX_LOOKUP = """(SELECT category_index FROM indexes WHERE indexes.file_name = records.file_name
    AND field_name = '@' AND field_value = @) AS @_index"""

TRAINING_FEATURES = f"""
WITH indexes AS ({CATEGORY_INDEXES})
SELECT file_name, line_no, {TRAINER_NUMBERS}, {expand_template(_BATCH_INDEX_LOOKUP, CATEGORY_CELLS)}, {LABEL} AS label
FROM ({BATCH_RECORDS}) AS records WHERE {IS_TRAINABLE}"""

DROPPED_ROWS = f"""
WITH fates AS (
    SELECT file_name, age, CASE WHEN NOT ({HAS_CATEGORIES}) THEN 'missing_category'
        WHEN NOT ({HAS_NUMBERS}) THEN 'missing_number' WHEN {LABEL} IS NULL THEN 'bad_label'
        ELSE 'kept_rows' END AS fate
    FROM ({BATCH_RECORDS}))
SELECT file_name, count(fate) AS total_rows,
    count(*) FILTER (fate = 'missing_category') AS missing_category,
    count(*) FILTER (fate = 'missing_number') AS missing_number,
    count(*) FILTER (fate = 'bad_label') AS bad_label,
    count(*) FILTER (fate = 'kept_rows') AS kept_rows,
    count(*) FILTER (fate = 'kept_rows' AND coalesce(age, '') NOT IN ('<35', '>35'))
        AS age_defaulted
FROM ({BATCH_FILES}) LEFT JOIN fates USING (file_name) GROUP BY ALL"""

CLASS_WEIGHTS = f"""
WITH kept AS (SELECT file_name, {LABEL} AS label FROM ({BATCH_RECORDS}) WHERE {IS_TRAINABLE})
SELECT file_name, label, count(*) AS class_count,
    (sum(count(*)) OVER (PARTITION BY file_name))::BIGINT AS total_count,
    total_count / (2 * class_count) AS weight
FROM kept GROUP BY file_name, label"""

WEIGHTED_TRAINING_ROWS = f"""
SELECT file_name, line_no, {TRAINER_VECTOR} AS features, label, class_count, weight
FROM ({TRAINING_FEATURES}) JOIN ({CLASS_WEIGHTS}) USING (file_name, label)"""

FIT_CHECK = f"""
WITH counts AS (
    SELECT file_name, count(line_no) AS total_rows, count(*) FILTER ({IS_TRAINABLE}) AS kept_rows,
        (count(DISTINCT {LABEL}) FILTER ({IS_TRAINABLE}))::INT AS label_count,
        [{expand_template("count(DISTINCT nullif(@, ''))", CATEGORY_CELLS)}] AS widths
    FROM ({BATCH_FILES}) LEFT JOIN batch_rows USING (file_id) GROUP BY ALL)
SELECT file_name, total_rows, kept_rows, label_count,
    {CATEGORY_LIST}[list_position(widths, nullif(list_max(widths), 0))] AS widest_field,
    list_max(widths) AS widest_count,
    CASE WHEN total_rows = 0 THEN 'empty' WHEN kept_rows = 0 THEN 'no_usable_rows'
        WHEN widest_count > kept_rows OR widest_count > 10000 THEN 'too_many_categories'
        ELSE 'ready' END AS status
FROM counts"""

SERVING_FEATURES = encode_as_requests(BATCH_RECORDS, "file_name, line_no")
