"""Request log readers for the `api_requests` table or `.jsonl` files with the same columns.

In a JSON line, `body` may be a nested object or a JSON-encoded string. A line that is not a JSON
object with a `request_id` becomes a request to `UNREADABLE_PATH`, with the raw line as its body
and a synthetic negative ID, so it is quarantined like any other rejected request.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.json_text import is_json, parse_validated_json
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.operators.requests import UNREADABLE_PATH
from hirewood.schemas import TABLES
from hirewood.sources.tables import (
    read_table,
    repartition_small_scan,
    stream_reader,
    stream_table,
)

JSON_LINES_SUFFIX = ".jsonl"


def read_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read requests from the folder containing the table, or a path such as `calls/*.jsonl`."""
    if source.endswith(JSON_LINES_SUFFIX):
        return _parse_request_lines(spark.read.text(source))
    return repartition_small_scan(
        read_table(spark, source, "api_requests"), "request_id"
    )


def stream_requests(spark: SparkSession, source: str) -> DataFrame:
    """Stream the same sources as `read_requests`, including files added later."""
    if source.endswith(JSON_LINES_SUFFIX):
        folder, _, name = source.rpartition("/")
        pattern = f"{folder or '.'}/{{{name}}}"
        return _parse_request_lines(stream_reader(spark).text(pattern))
    return stream_table(spark, source, "api_requests")


def _parse_request_lines(lines: DataFrame) -> DataFrame:
    line = F.col("value")
    request = F.col("request")
    is_valid = F.col("is_whole")
    parsed_df = lines.filter(F.trim(line) != "").select(
        line,
        F.xxhash64("_metadata.file_path", line).bitwiseOR(-(2**63)).alias("line_id"),
        parse_validated_json(line, f"{TABLES['api_requests']}, corrupt string").alias(
            "request"
        ),
    )
    matches_schema = request["corrupt"].isNull() & request["request_id"].isNotNull()
    validated_df = block_filter_pushdown(
        parsed_df.withColumn("is_whole", matches_schema & is_json(line)), "is_whole"
    )
    return validated_df.select(
        F.when(is_valid, request["request_id"])
        .otherwise(F.col("line_id"))
        .alias("request_id"),
        F.when(is_valid, request["received_at"]).alias("received_at"),
        F.when(is_valid, request["url_path"])
        .otherwise(UNREADABLE_PATH)
        .alias("url_path"),
        F.when(is_valid, request["body"]).otherwise(line).alias("body"),
    )
