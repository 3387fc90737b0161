"""DuckDB SQL fragments shared by the `*_sql` modules."""

from collections.abc import Iterable

from hirewood.schemas import CATEGORY_CELLS, FIELDS

FIELD_LIST = str(list(FIELDS))
CATEGORY_LIST = str(list(CATEGORY_CELLS))

STATUS_COUNTS = """
count(*) FILTER (employment_status = 'Employed') AS employed_count,
count(*) FILTER (employment_status = 'Unemployed') AS unemployed_count"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def parse_number(expr: str) -> str:
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    as_double = f"try_cast({expr} AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({as_double})
        THEN {as_double} END"""


def parse_whole_number(expr: str, data_type: str) -> str:
    as_decimal = f"try_cast({expr} AS DECIMAL(38, 18))"
    return f"""CASE WHEN ({parse_number(expr)}) % 1 = 0 AND {as_decimal} % 1 = 0
        THEN try_cast({as_decimal} AS {data_type}) END"""


def parse_digits(expr: str, pattern: str = "[0-9]{1,18}") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS BIGINT) END"


def model_id(expr: str) -> str:
    return parse_digits(expr, "[1-9][0-9]{0,17}")


def strict_json(expr: str) -> str:
    """Build SQL that maps invalid JSON to NULL. DuckDB alone accepts NaN and trailing commas."""
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({expr})
        AND NOT regexp_matches({outside_strings}, ',\s*[\]}}]|(?i)nan|inf') THEN {expr} END"""


def json_members(document: str) -> str:
    """Build a JSON object's `keys` and `items` columns, in reverse order, for `json_member`."""
    return f"""list_reverse(json_keys({document})) AS keys,
        list_reverse(json_extract({document}, '$.*')) AS items"""


def json_member(key: str) -> str:
    return f"items[list_position(keys, '{key}')]"


def class_to_status(predicted_class: str) -> str:
    return f"""CASE WHEN {predicted_class} = 0 THEN 'Unemployed' WHEN {predicted_class} = 1
        THEN 'Employed' WHEN {predicted_class} > 1 THEN 'Other' END"""


def unpivot_categories(rows_sql: str) -> str:
    """Build SQL that unpivots the category fields to `field_name` and a nullable `field_value`."""
    values = expand_template("nullif(@, '')", CATEGORY_CELLS)
    return f"""SELECT *, unnest({CATEGORY_LIST}) AS field_name, unnest([{values}]) AS field_value
        FROM ({rows_sql})"""


def score_rows(rows_sql: str) -> str:
    """Build SQL that adds `predicted_class` and `employed_probability` to each row.

    `rows_sql` must provide the `save_id` and `features` columns.
    """
    return f"""
WITH RECURSIVE asked AS MATERIALIZED (SELECT *, row_number() OVER () AS ask_no FROM ({rows_sql})),
walk AS (
    SELECT ask_no, save_id, features, tree_no, node_no
    FROM asked JOIN model_nodes USING (save_id) WHERE node_no = 0
    UNION ALL
    SELECT ask_no, save_id, features, tree_no,
        CASE WHEN if(num_categories > 0, list_contains(split_values, features[feature_index + 1]),
                features[feature_index + 1] <= split_values[1])
            THEN left_child ELSE right_child END
    FROM walk JOIN model_nodes USING (save_id, tree_no, node_no) WHERE feature_index >= 0),
shares AS (
    SELECT ask_no, tree_no, generate_subscripts(class_stats, 1) - 1 AS class,
        unnest(class_stats) / list_sum(class_stats) AS share
    FROM walk JOIN model_nodes USING (save_id, tree_no, node_no) WHERE feature_index < 0),
means AS (
    SELECT ask_no, class, sum(share ORDER BY tree_no) / count(*) AS probability
    FROM shares GROUP BY ALL),
verdicts AS (
    SELECT ask_no, first(class ORDER BY probability DESC, class)::INT AS predicted_class,
        coalesce(max(probability) FILTER (class = 1), 0) AS employed_probability
    FROM means GROUP BY ALL)
SELECT * EXCLUDE (ask_no) FROM asked LEFT JOIN verdicts USING (ask_no)"""
