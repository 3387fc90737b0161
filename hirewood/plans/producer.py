"""Producer that publishes source CSV records as JSON messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.csv_text import is_valid_record, split_record
from hirewood.operators.joins import lookup_join
from hirewood.operators.ordering import add_running_totals
from hirewood.schemas import FIELDS
from hirewood.sources.sinks import append_if_absent
from hirewood.sources.survey_files import (
    LINE_KEY,
    EXTRA_FIELDS_KEY,
    first_line,
    parse_header,
    read_survey_lines,
)
from hirewood.sources.topics import FolderTopic, Topic
from hirewood.workspace import job_folder, materialize


def parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return `field_names` for each file with a well-formed header and no duplicate fields."""
    field_names = parse_header(F.col("line_text")).alias("field_names")
    return lines.filter(F.col("line_no") == 1).select("file_name", field_names).dropna()


def validate_records(lines: DataFrame) -> DataFrame:
    """Return non-empty records with their file's `field_names` and, if invalid, a `reason`.

    `sequence_no` is the line number across all files concatenated in name order. It gives the
    records a global order without sorting them.
    """
    file_lengths = lines.groupBy("file_name").agg(
        F.max("line_no").alias("length"),
        parse_header(first_line()).alias("field_names"),
    )
    file_offsets = add_running_totals(
        file_lengths, [], ["file_name"], {"end": "length"}
    ).select(
        "file_name", (F.col("end") - F.col("length")).alias("start"), "field_names"
    )
    records = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    reason = F.when(F.col("field_names").isNull(), "unusable_header").when(
        ~is_valid_record(F.col("line_text")), "malformed_record"
    )
    return (
        lookup_join(records, file_offsets, ["file_name"])
        .withColumns(
            {"reason": reason, "sequence_no": F.col("start") + F.col("line_no")}
        )
        .drop("start")
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Add `field_values`, `surplus` and the JSON `payload` to valid records.

    The payload maps each file's header names to string values. Missing trailing fields are
    encoded as JSON nulls.
    """
    cells = F.col("cells")
    num_fields = F.size("field_names")
    num_extra = F.size(cells) - num_fields
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), -num_extra))
    fields_json = F.to_json(F.map_from_arrays("field_names", "field_values"))
    json_with_extras = F.concat(
        F.regexp_replace(fields_json, r".\z", f',"{EXTRA_FIELDS_KEY}":'),
        F.to_json("surplus"),
        F.lit("}"),
    )
    return (
        records.withColumn("cells", split_record(F.col("line_text")))
        .withColumn(
            "field_values",
            F.when(num_extra == 0, cells).otherwise(F.slice(padded, 1, num_fields)),
        )
        .withColumn(
            "surplus", F.when(num_extra > 0, F.slice(cells, num_fields + 1, num_extra))
        )
        .withColumn(
            "payload",
            F.when(F.col("surplus").isNull(), fields_json).otherwise(json_with_extras),
        )
        .drop("cells")
    )


def publish(lines: DataFrame, topic: Topic, quarantine_path: str) -> DataFrame:
    """Publish valid records to `topic`, quarantine the rest, and return the published messages."""
    records = materialize(validate_records(lines))
    is_rejected = F.col("reason").isNotNull()
    rejected = records.filter(is_rejected).select(*LINE_KEY, "reason", "line_text")
    append_if_absent(rejected, quarantine_path, LINE_KEY)
    messages = encode_records(records.filter(~is_rejected))
    topic.publish(messages)
    return messages.select(
        *LINE_KEY, "field_names", "field_values", "surplus", "payload"
    )


def publish_survey_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source records and return one row per message with its field names and values."""
    output_dir = job_folder(spark, "producer")
    lines = read_survey_lines(spark, data_dir)
    return publish(
        lines, FolderTopic(f"{output_dir}/topic"), f"{output_dir}/quarantine"
    )


def survey_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the 15 expected fields, and its records against the header.

    Run this before publishing, since the consumer rejects any message with an unknown field.
    Columns that depend on the header are null for files without a valid one.
    """
    lines = read_survey_lines(spark, data_dir)
    line_text = F.col("line_text")
    width = F.col("width")
    field_names = F.col("field_names")
    # Pre-aggregate by field count so the join sees only a few rows per file, regardless of size.
    width_counts = lines.groupBy(
        "file_name",
        (F.col("line_no") != 1).alias("is_record"),
        F.when(line_text == "", 0)
        .otherwise(F.array_size(split_record(line_text)))
        .alias("width"),
    ).count()

    def count_records(condition: Column) -> Column:
        return F.sum(
            F.when(F.col("is_record") & condition, F.col("count")).otherwise(0)
        )

    expected_fields = F.lit(list(FIELDS))
    header_width = F.array_size(field_names)
    return (
        width_counts.join(parse_valid_headers(lines), "file_name", "left")
        .groupBy("file_name", "field_names")
        .agg(
            field_names.isNotNull().alias("header_usable"),
            F.array_except(expected_fields, field_names).alias("missing_fields"),
            F.array_except(field_names, expected_fields).alias("unknown_fields"),
            count_records(width == 0).alias("empty_lines"),
            count_records(width.isNull()).alias("malformed_records"),
            F.when(
                header_width > 0, count_records(width.between(1, header_width - 1))
            ).alias("short_records"),
            F.when(header_width > 0, count_records(width == header_width)).alias(
                "whole_records"
            ),
            F.when(header_width > 0, count_records(width > header_width)).alias(
                "long_records"
            ),
        )
        .drop("field_names")
    )
