"""DuckDB reference queries for the final results of `ingest`."""

from hirewood.plans.batching_sql import BATCHED_BY_TOPIC

TOPIC_BATCHES = f"""
SELECT topic, batch_no, 'output' || batch_no || '.csv' AS file_name, count(*) AS row_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, closed_by
FROM ({BATCHED_BY_TOPIC}) GROUP BY ALL"""

LIMITED_RUNS = f"""
WITH runs AS (SELECT topic, unnest([1, 2]) AS run_no FROM topic_messages GROUP BY topic),
batches AS (SELECT *, (batch_no + 2) // 3 AS due_in FROM ({TOPIC_BATCHES}))
SELECT topic, run_no, (count(*) FILTER (due_in = run_no))::INT AS batches_written,
    sum(if(due_in = run_no, row_count, 0))::BIGINT AS rows_written,
    max(last_offset) FILTER (due_in <= run_no) AS last_offset,
    sum(if(due_in > run_no, row_count, 0))::BIGINT AS rows_waiting
FROM runs LEFT JOIN batches USING (topic) GROUP BY topic, run_no"""
