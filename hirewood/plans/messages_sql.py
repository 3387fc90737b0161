"""DuckDB SQL equivalents of the queries in `messages`."""

from hirewood.plans.fragments_sql import (
    FIELD_LIST,
    json_member,
    json_members,
    strict_json,
)
from hirewood.schemas import CELLS, FIELDS

_CELLS = ", ".join(
    f"nullif({json_member(field)} ->> '$', '') AS {column}"
    for field, column in zip(FIELDS, CELLS, strict=True)
)

CHECKED_MESSAGES = f"""
WITH parsed AS (
    SELECT *, {strict_json("payload")} AS document FROM (SELECT DISTINCT * FROM topic_messages)),
opened AS (SELECT *, {json_members("document")} FROM parsed)
SELECT topic, msg_offset, arrived_at, sent_at, payload, {_CELLS},
    coalesce(list_sort(list_distinct(
        list_filter(keys, lambda key: NOT list_contains({FIELD_LIST}, key)))), []) AS unknown_keys,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN len(unknown_keys) > 0 THEN 'unknown_field' END AS reason
FROM opened"""

VALID_MESSAGES = f"SELECT * FROM ({CHECKED_MESSAGES}) WHERE reason IS NULL"

DECODED_MESSAGES = (
    f"SELECT topic, msg_offset, {', '.join(CELLS)} FROM ({VALID_MESSAGES})"
)

DEAD_LETTERS = f"""
SELECT topic, msg_offset, reason, unknown_keys, payload
FROM ({CHECKED_MESSAGES}) WHERE reason IS NOT NULL"""
