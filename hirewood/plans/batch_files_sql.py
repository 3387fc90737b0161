"""DuckDB reference queries for `batch_files`."""

from hirewood.plans.batch_files import WHOLE_NUMBER_CELLS
from hirewood.plans.fragments_sql import parse_number, parse_whole_number
from hirewood.plans.producer_sql import SPLIT_LINES
from hirewood.schemas import CELLS, FIELDS, NUMBER_CELLS
from hirewood.sources.headers import OPTIONAL_FIELDS

BATCH_FILES = "SELECT * FROM batch_files WHERE file_name LIKE '%.csv'"

BATCH_RECORDS = f"""
SELECT file_name, line_no, {", ".join(CELLS)}
FROM ({BATCH_FILES}) JOIN batch_rows USING (file_id)"""

FILE_NUMBERS = rf"""
WITH numbers AS (
    SELECT file_id, (row_number() OVER (ORDER BY file_name))::INT AS model_no FROM ({BATCH_FILES}))
SELECT file_name, model_no,
    try_cast(regexp_extract(file_name, '^output([0-9]{{1,9}})\.csv$', 1) AS INT) AS batch_no,
    count(line_no) AS row_count
FROM batch_files LEFT JOIN numbers USING (file_id) LEFT JOIN batch_rows USING (file_id)
GROUP BY ALL"""

INFERRED_SCHEMAS = f"""
WITH cells AS (
    SELECT file_name, unnest({list(CELLS)}) AS field_name, unnest([{", ".join(CELLS)}]) AS cell
    FROM ({BATCH_FILES}) LEFT JOIN batch_rows USING (file_id)),
counts AS (
    SELECT file_name, field_name, count(*) FILTER (cell <> '') AS filled_cells,
        count(*) FILTER (cell NOT IN ('', 'NaN') AND {parse_number("cell")} IS NULL) AS text_cells,
        count(try_cast(cell AS INT)) FILTER (cell SIMILAR TO '[+-]?[0-9]+') AS ints,
        count(try_cast(cell AS BIGINT)) FILTER (cell SIMILAR TO '[+-]?[0-9]+') AS bigints
    FROM cells GROUP BY ALL)
SELECT file_name, field_name, filled_cells, text_cells,
    CASE WHEN filled_cells = 0 OR text_cells > 0 THEN 'string' WHEN ints = filled_cells THEN 'int'
        WHEN bigints = filled_cells THEN 'bigint' ELSE 'double' END AS inferred_type
FROM counts"""

_TYPED = (
    {col_name: f"nullif({col_name}, '')" for col_name in CELLS}
    | {col_name: parse_number(col_name) for col_name in NUMBER_CELLS}
    | {
        col_name: parse_whole_number(col_name, dtype)
        for col_name, dtype in WHOLE_NUMBER_CELLS.items()
    }
)
_BAD_CELLS = [
    f"(coalesce({col_name}, '') <> '' AND {sql} IS NULL)::INT"
    for col_name, sql in _TYPED.items()
]

TYPED_BATCHES = f"""
SELECT file_name, line_no, {", ".join(f"{sql} AS {col_name}" for col_name, sql in _TYPED.items())},
    {" + ".join(_BAD_CELLS)} AS bad_cells
FROM ({BATCH_RECORDS})"""

BATCH_PREVIEWS = f"""
SELECT * FROM ({BATCH_RECORDS})
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 20"""

_REQUIRED_FIELDS = [field for field in FIELDS if field not in OPTIONAL_FIELDS]
_CELLS_BY_NAME = ", ".join(
    f"if(row_status = 'loaded', nullif(cells[list_position(names, '{field}')], ''), NULL) AS {col_name}"
    for field, col_name in zip(FIELDS, CELLS, strict=True)
)

ROWS_BY_HEADER = f"""
SELECT file_name, line_no,
    CASE WHEN names IS NULL OR NOT list_has_all(names, {_REQUIRED_FIELDS}) THEN 'file_skipped'
        WHEN cells IS NULL THEN 'malformed' ELSE 'loaded' END AS row_status,
    {_CELLS_BY_NAME}
FROM ({SPLIT_LINES}) WHERE ends_with(file_name, '.csv') AND line_no <> 1 AND line_text <> ''"""
