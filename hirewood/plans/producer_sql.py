"""DuckDB SQL equivalents of the `producer` plans."""

from hirewood.plans.fragments_sql import FIELD_LIST

_CELL_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'

SPLIT_LINES = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_CELL_PATTERN},', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) END AS cells
    FROM survey_lines),
headers AS (
    SELECT file_name, cells AS names FROM split
    WHERE line_no = 1 AND line_text <> '' AND list_unique(cells) = len(cells)
        AND NOT list_contains(cells, 'null'))
SELECT * FROM split LEFT JOIN headers USING (file_name)"""

PUBLISHED_MESSAGES = f"""
WITH sent AS (
    SELECT file_name, line_no, names AS field_names, list_resize(cells, len(names)) AS field_values,
        CASE WHEN len(cells) > len(names) THEN cells[len(names) + 1:] END AS surplus
    FROM ({SPLIT_LINES})
    WHERE line_no > 1 AND line_text <> '' AND names IS NOT NULL AND cells IS NOT NULL)
SELECT *, (to_json(map(field_names, field_values))::VARCHAR)[:-2]
    || if(surplus IS NULL, '', ',"null":' || to_json(surplus)::VARCHAR) || '}}' AS payload
FROM sent"""

FILE_AUDIT = f"""
WITH lines AS (SELECT *, line_no <> 1 AND line_text <> '' AS is_record FROM ({SPLIT_LINES}))
SELECT file_name, names IS NOT NULL AS header_usable,
    if(names IS NULL, NULL, list_filter({FIELD_LIST}, lambda f: NOT list_contains(names, f)))
        AS missing_fields,
    list_filter(names, lambda name: NOT list_contains({FIELD_LIST}, name)) AS unknown_fields,
    count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
    count(*) FILTER (is_record AND cells IS NULL) AS malformed_records,
    if(names IS NULL, NULL, count(*) FILTER (is_record AND len(cells) < len(names)))
        AS short_records,
    if(names IS NULL, NULL, count(*) FILTER (is_record AND len(cells) = len(names)))
        AS whole_records,
    if(names IS NULL, NULL, count(*) FILTER (is_record AND len(cells) > len(names)))
        AS long_records
FROM lines GROUP BY file_name, names"""
