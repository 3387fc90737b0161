"""DuckDB reference queries for `batching`."""

from hirewood.plans.fragments_sql import expand_template
from hirewood.plans.messages_sql import VALID_MESSAGES, CHECKED_MESSAGES
from hirewood.schemas import CELLS, FIELDS


def _assign_batches(
    partition_by: str, order_by: str, size: int = 10_000, age_seconds: int = 10
) -> str:
    """Build SQL that adds `place`, `batch_no`, the batch bounds and `closed_by` to the `good` CTE."""
    return f"""
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT *, {partition_by} AS feed, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place
    FROM good),
starts AS (
    SELECT feed, 1 AS batch_no, 0::BIGINT AS after, arrived_at AS clock FROM placed WHERE place = 1
    UNION ALL
    SELECT feed, batch_no + 1, min(place), arg_min(arrived_at, place)
    FROM starts JOIN placed USING (feed)
    WHERE place > after AND (place = after + {size} OR arrived_at >= clock + INTERVAL {age_seconds} SECONDS)
    GROUP BY feed, batch_no),
spans AS (
    SELECT feed, batch_no, after, lead(after) OVER (PARTITION BY feed ORDER BY after) AS closing
    FROM starts)
SELECT placed.*, batch_no, after, closing,
    CASE WHEN closing IS NULL THEN 'end' WHEN closing - after = {size} THEN 'size' ELSE 'age' END
        AS closed_by
FROM placed ASOF JOIN spans ON placed.feed = spans.feed AND place > after"""


BATCHED_BY_TOPIC = f"""
WITH good AS ({VALID_MESSAGES}) SELECT * FROM ({_assign_batches("topic", "msg_offset")})"""

BATCHED_AS_ONE_FEED = f"""
WITH good AS ({VALID_MESSAGES})
SELECT * FROM ({_assign_batches("'all'", "arrived_at, topic, msg_offset")})"""

_QUOTED_CELL = r"""coalesce(
    if(regexp_matches(@, '[",\r\n]'), '"' || replace(@, '"', '""') || '"', @), '')"""

BATCH_CSV_LINES = f"""
WITH batched AS ({BATCHED_BY_TOPIC})
SELECT topic, batch_no, place - after + 1 AS line_no, msg_offset,
    concat_ws(',', {expand_template(_QUOTED_CELL, CELLS)}) AS line_text
FROM batched
UNION ALL
SELECT DISTINCT topic, batch_no, 1, NULL::BIGINT, '{",".join(FIELDS)}' FROM batched"""

SINGLE_CONSUMER_BATCHES = f"""
SELECT batch_no, count(*) AS row_count, count(DISTINCT topic) AS topic_count,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, closed_by
FROM ({BATCHED_AS_ONE_FEED}) GROUP BY ALL"""

FIXED_WINDOW_BATCHES = f"""
WITH windowed AS (
    SELECT topic, msg_offset, time_bucket(INTERVAL 10 SECONDS, arrived_at) AS window_start
    FROM ({VALID_MESSAGES})),
pieces AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, window_start ORDER BY msg_offset) + 9999)
        // 10000 AS piece
    FROM windowed)
SELECT topic, window_start, piece::INT AS piece_no,
    (row_number() OVER (PARTITION BY topic ORDER BY window_start, piece))::INT AS batch_no,
    count(*) AS row_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM pieces GROUP BY topic, window_start, piece"""


def _batch_stats_for_limits(size: int, age_seconds: int) -> str:
    return f"""
SELECT {size} AS size_limit, {age_seconds} AS age_seconds,
    count(*) FILTER (closed_by = 'size') AS size_closed,
    count(*) FILTER (closed_by = 'age') AS age_closed,
    count(*) FILTER (closed_by = 'end') AS tails,
    count(*) FILTER (row_count = 1) AS one_row_batches,
    coalesce(max(row_count), 0) AS largest_batch,
    coalesce(sum(row_count), 0)::BIGINT AS total_rows
FROM (SELECT feed, batch_no, closed_by, count(*) AS row_count
    FROM ({_assign_batches("topic", "msg_offset", size, age_seconds)}) GROUP BY ALL)"""


_LIMIT_STATS_QUERIES = [
    _batch_stats_for_limits(size, age_seconds)
    for size in (100, 1_000, 10_000)
    for age_seconds in (10, 60)
]

BATCH_LIMIT_COMPARISON = f"""
WITH good AS MATERIALIZED (SELECT topic, msg_offset, arrived_at FROM ({VALID_MESSAGES}))
{" UNION ALL ".join(_LIMIT_STATS_QUERIES)}"""

PROGRESS_MARKS = f"""
SELECT topic, place AS rows_so_far, msg_offset, arrived_at, batch_no,
    if(place = closing, place, after) AS rows_closed
FROM ({BATCHED_BY_TOPIC}) WHERE place % 100 = 0"""

STRICT_INGEST = f"""
WITH judged AS ({CHECKED_MESSAGES}),
stops AS (
    SELECT topic, min(msg_offset) FILTER (reason IS NOT NULL) AS stop_offset
    FROM judged GROUP BY topic),
ends AS (
    SELECT topic, msg_offset, batch_no, closed_by,
        max(msg_offset) OVER (PARTITION BY topic, batch_no) AS batch_end
    FROM ({BATCHED_BY_TOPIC})),
fates AS (
    SELECT topic, msg_offset, stop_offset, batch_no, batch_no IS NOT NULL
        AND (stop_offset IS NULL OR (closed_by <> 'end' AND batch_end < stop_offset)) AS written
    FROM judged JOIN stops USING (topic) LEFT JOIN ends USING (topic, msg_offset))
SELECT topic, stop_offset, count(DISTINCT batch_no) FILTER (written) AS batches_written,
    count(*) FILTER (written) AS rows_written,
    count(*) FILTER (NOT written AND msg_offset < stop_offset) AS rows_buffered,
    count(*) FILTER (msg_offset > stop_offset) AS messages_unread
FROM fates GROUP BY ALL"""

FOLDER_AFTER_RERUN = f"""
WITH older AS (
    SELECT file_name, count(line_no) AS rows_before
    FROM batch_files LEFT JOIN batch_rows USING (file_id) GROUP BY ALL),
newer AS (SELECT 'output' || batch_no || '.csv' AS file_name, row_count
    FROM ({SINGLE_CONSUMER_BATCHES}))
SELECT file_name,
    CASE WHEN row_count IS NULL THEN 'kept' WHEN rows_before IS NULL THEN 'added'
        ELSE 'replaced' END AS file_state,
    rows_before, coalesce(row_count, rows_before) AS rows_after,
    if(file_name LIKE '%.csv',
        row_number() OVER (PARTITION BY file_name LIKE '%.csv' ORDER BY file_name), NULL)::INT
        AS model_no
FROM older FULL JOIN newer USING (file_name)"""
