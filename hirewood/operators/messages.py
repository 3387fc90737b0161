"""Validate topic messages and decode them into applicant records, in batch or streaming mode.

A message is valid if its payload is a JSON object whose keys are all among the 15 fields.
Validation is much cheaper than decoding, and one payload is cheaper to shuffle than 15 columns,
so jobs validate first and decode last, if at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.functions.cells import null_if_empty
from hirewood.functions.json_text import STRING_PATTERN, is_json, parse_validated_json
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.operators.repeats import deduplicate, deduplicate_against_seen
from hirewood.schemas import CELLS, FIELDS

MESSAGE_KEY = ["topic", "msg_offset"]
ARRIVAL_ORDER = ["arrived_at", *MESSAGE_KEY]

# The producer's format for a complete record. Matching payloads are valid and skip parsing.
_FULL_RECORD_PATTERN = (
    r"\A\{" + ", ?".join(f'"{field}": ?{STRING_PATTERN}' for field in FIELDS) + r"\}\z"
)
_RECORD_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add `reason`: `empty`, `not_json`, `not_object` or `unknown_field`; null if valid."""
    payload = F.col("payload")
    reason = (
        F.when(payload.rlike(_FULL_RECORD_PATTERN), None)
        .when(null_if_empty(payload).isNull(), "empty")
        .when(~is_json(payload), "not_json")
        .when(~payload.rlike(r"\A\s*\x7b"), "not_object")
        .when(F.size(_unknown_keys(payload)) > 0, "unknown_field")
    )
    return block_filter_pushdown(messages_df.withColumn("reason", reason), "reason")


def deduplicate_messages(
    messages_df: DataFrame, seen_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate messages by topic and offset; also drop those in `seen_df` (batch only)."""
    # Put the offset first so that sorting rarely has to compare topic names.
    keys = ["msg_offset", "topic"]
    return (
        deduplicate(messages_df, keys)
        if seen_df is None
        else deduplicate_against_seen(messages_df, seen_df, keys)
    )


def select_valid_messages(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid messages, shuffling only the message key and `columns`."""
    return deduplicate_messages(
        validated_df.filter(F.col("reason").isNull()).select(*MESSAGE_KEY, *columns)
    )


def select_invalid_messages(validated_df: DataFrame) -> DataFrame:
    """Return deduplicated invalid messages with their reason, sorted `unknown_keys` and payload."""
    invalid_df = validated_df.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY, "reason", "payload"
    )
    unknown_keys = F.when(
        F.col("reason") == "unknown_field", _unknown_keys(F.col("payload"))
    )
    sorted_keys = F.sort_array(unknown_keys.otherwise(F.array())).alias("unknown_keys")
    return deduplicate_messages(invalid_df).select(
        *MESSAGE_KEY, "reason", sorted_keys, "payload"
    )


def decode_payloads(valid_df: DataFrame) -> DataFrame:
    """Replace the `payload` of valid messages with its 15 decoded columns.

    Missing keys, JSON nulls and empty strings become null. Non-string values are kept as JSON
    text. If a key is duplicated, its last value is used.
    """
    record = F.col("payload")
    decoded_cols = [
        null_if_empty(record[field]).alias(name)
        for field, name in zip(FIELDS, CELLS, strict=True)
    ]
    parsed_df = valid_df.withColumn(
        "payload", parse_validated_json(record, _RECORD_SCHEMA)
    )
    return parsed_df.select("*", *decoded_cols).drop("payload")


def decode_valid_messages(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid messages with their key, `columns` and 15 decoded columns."""
    return decode_payloads(select_valid_messages(validated_df, *columns, "payload"))


def with_payloads(batched_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Join `payload` back onto rows batched without it. `messages_df` must be deduplicated."""
    return batched_df.join(
        messages_df.select(*MESSAGE_KEY, "payload").hint("merge"), MESSAGE_KEY
    )


def _unknown_keys(payload: Column) -> Column:
    keys = F.map_keys(parse_validated_json(payload, "map<string, string>"))
    return F.array_except(keys, F.lit(list(FIELDS)))
