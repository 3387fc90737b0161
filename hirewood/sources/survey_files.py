"""Readers that load source CSV files as raw records with the `survey_lines` schema."""

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.csv_text import is_valid_record, split_record
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.ordering import (
    add_row_numbers,
    add_row_numbers_presorted,
    add_running_totals,
)
from hirewood.sources.folders import exists, is_folder, relative_path
from hirewood.sources.tables import read_table, repartition_small_scan, table_path
from hirewood.workspace import materialize, stage_as_parquet

LINE_KEY = ["file_name", "line_no"]

# Fields beyond the header's width are sent as a list under this key, so no header may use it.
EXTRA_FIELDS_KEY = "null"


def read_survey_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the `survey_lines` table in `source`, falling back to the CSV files there."""
    if not source.endswith(".csv") and exists(
        spark, table_path(source, "survey_lines")
    ):
        return repartition_small_scan(
            read_table(spark, source, "survey_lines"), *LINE_KEY
        )
    return stage_as_parquet(read_csv_records(spark, source), "source-records")


def read_csv_records(spark: SparkSession, source: str) -> DataFrame:
    """Read a CSV file, folder or glob into one row per record, numbered by its starting line.

    File names are relative to the source, so `*/x.csv` gives `a/x.csv` and `b/x.csv`.
    """
    text_df = spark.read.text(source, lineSep="\n", pathGlobFilter="*.csv")
    prefix, *glob_suffix = re.split(r"[*?\[{]", source, maxsplit=1)
    base_dir = (
        source
        if not glob_suffix and is_folder(spark, source)
        else posixpath.dirname(prefix)
    )
    file_name = relative_path(spark, base_dir or ".", F.col("_metadata.file_path"))
    return reassemble_records(placed_lines(text_df, file_name))


def placed_lines(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Select `file_name`, `line_text` and each line's position in its file from a text scan."""
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_slice"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line_text"),
    )


def parse_header(header: Column) -> Column:
    """Return a header's field names, or null if it is malformed or has duplicate or reserved names."""
    field_names = split_record(header)
    is_valid = (F.array_distinct(field_names) == field_names) & ~F.array_contains(
        field_names, EXTRA_FIELDS_KEY
    )
    return F.when((header != "") & is_valid, field_names)


def first_line() -> Column:
    """Return an aggregate expression that selects the first line from a file's records."""
    return F.max(F.when(F.col("line_no") == 1, F.col("line_text")))


def reassemble_records(raw_lines: DataFrame) -> DataFrame:
    """Reassemble CSV records from the output of `placed_lines`.

    Spark's multiline CSV reader processes each file in a single task. This reads plain-text splits
    in parallel instead, then merges the few records that have a line break inside quotes.
    """
    lines = add_row_numbers_presorted(raw_lines, ["file_name"], "line_no").select(
        *LINE_KEY, "line_text"
    )

    multiline_keys = materialize(_find_multiline_record_lines(lines))
    can_broadcast = fits_broadcast(multiline_keys)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_df = (
        lookup_join(lines, multiline_keys, LINE_KEY, small=can_broadcast)
        .groupBy("file_name", "first_line")
        .agg(F.array_join(sorted_lines, "\n").alias("line_text"))
        .withColumnRenamed("first_line", "line_no")
    )
    records = lookup_join(
        lines, multiline_keys, LINE_KEY, "left_anti", can_broadcast
    ).unionByName(merged_df)
    return records.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the line keys of each multiline record, along with the record's `first_line`.

    A multiline record starts and ends on lines with an odd quote count, and every line in between
    must be valid inside a quoted field. An unmatched quote invalidates only its own line.
    """
    text = F.regexp_replace("line_text", r"\r\z", "")
    quote = F.lit('"')
    can_open = F.col("can_open")
    can_close = F.col("can_close")
    has_odd_quotes = F.regexp_count("line_text", quote) % 2 == 1
    boundary_lines = lines.filter(
        text.contains(quote) & ~is_valid_record(F.concat(quote, text, quote))
    ).select(
        *LINE_KEY,
        (has_odd_quotes & is_valid_record(F.concat(text, quote))).alias("can_open"),
        (has_odd_quotes & is_valid_record(F.concat(quote, text))).alias("can_close"),
    )
    # Group boundary lines into chains, splitting before a line that cannot close a record and after
    # one that cannot open a record. Within a chain, lines alternate between opening and closing.
    breaks_before = (~can_close).cast("int")
    breaks_after = (~can_open).cast("int")
    breaks_df = materialize(
        boundary_lines.withColumn("breaks", breaks_before + breaks_after)
    )
    chains = (
        add_running_totals(breaks_df, ["file_name"], ["line_no"], {"chain": "breaks"})
        .filter(can_open | can_close)
        .select(*LINE_KEY, (F.col("chain") - breaks_after).alias("chain"))
    )
    return (
        add_row_numbers(chains, ["file_name", "chain"], ["line_no"], "turn")
        .groupBy("file_name", "chain", F.ceil(F.col("turn") / 2))
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter(F.col("last_line") > F.col("first_line"))
        .select(
            "file_name",
            "first_line",
            F.explode(F.sequence("first_line", "last_line")).alias("line_no"),
        )
    )
