"""DuckDB SQL equivalents of the `recovery` plans."""

from hirewood.plans.batching_sql import BATCHED_BY_TOPIC

_RESUME_OFFSETS = """
SELECT group_name, topic, min(committed_at) AS joined_at,
    first(last_offset ORDER BY committed_at DESC, last_offset DESC)
        FILTER (last_offset IS NOT NULL) AS resume_after
FROM consumer_commits GROUP BY ALL"""

RESUMED_GROUPS = f"""
SELECT group_name, points.topic, if(resume_after IS NULL, 'latest', 'committed') AS start_mode,
    resume_after, count(DISTINCT msg_offset) AS messages_read, min(msg_offset) AS first_offset,
    coalesce(max(msg_offset), resume_after) AS new_position
FROM ({_RESUME_OFFSETS}) AS points LEFT JOIN topic_messages AS log
    ON points.topic = log.topic
    AND if(resume_after IS NULL, arrived_at > joined_at, msg_offset > resume_after)
GROUP BY group_name, points.topic, resume_after"""

LOST_BUFFERS = f"""
WITH batched AS (
    SELECT *, max(msg_offset) OVER (PARTITION BY topic, batch_no) AS batch_end
    FROM ({BATCHED_BY_TOPIC}))
SELECT group_name, topic, msg_offset, batch_no, payload
FROM ({_RESUME_OFFSETS}) JOIN batched USING (topic)
WHERE msg_offset <= resume_after AND (closed_by = 'end' OR batch_end > resume_after)"""
