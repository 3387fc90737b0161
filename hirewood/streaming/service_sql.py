"""DuckDB reference query for the final result of `service`."""

from hirewood.plans.serving_sql import SUCCESSFUL_ANSWERS

LOGGED_ANSWERS = f"""
SELECT request_id, list_pos, model_id, received_at AS logged_at, body AS input_data,
    employment_status
FROM ({SUCCESSFUL_ANSWERS})"""
