"""Validate CSV headers and map cells to columns using each file's header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.functions.cells import null_if_empty
from hirewood.functions.csv_text import split_record
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.schemas import CELLS, FIELDS
from hirewood.sources.survey_files import LINE_KEY, first_line, parse_header
from hirewood.workspace import materialize

# Fields that are not required for the training features or the label.
OPTIONAL_FIELDS = ("id", "Accessibility", "EdLevel", "Employment", "MentalHealth")


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `field_names`, required `missing_fields` and failure `reason`.

    The reason is `unusable_header` or `missing_fields`, or null if the header is valid.
    """
    required_fields = F.lit([field for field in FIELDS if field not in OPTIONAL_FIELDS])
    reason = F.when(F.col("field_names").isNull(), "unusable_header").when(
        F.size("missing_fields") > 0, "missing_fields"
    )
    headers = lines.groupBy("file_name").agg(
        parse_header(first_line()).alias("field_names")
    )
    validated = headers.withColumn(
        "missing_fields", F.array_except(required_fields, "field_names")
    )
    return materialize(validated.withColumn("reason", reason))


def map_cells_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each non-empty record after the header into a `row_status` and the 15 cells.

    The status is `file_skipped`, `malformed` or `loaded`, and only loaded rows have cell values.
    Empty or missing cells are null; unknown columns and extra cells are ignored.
    """
    field_positions = F.array(
        *(F.array_position("field_names", field) - 1 for field in FIELDS)
    )
    layouts = headers.filter(F.col("reason").isNull()).select(
        "file_name", field_positions.alias("places")
    )
    records = lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    joined = lookup_join(
        records, layouts, ["file_name"], "left", fits_broadcast(layouts)
    )
    parsed = block_filter_pushdown(
        joined.withColumn("cells", split_record(F.col("line_text"))), "cells"
    )
    status = (
        F.when(F.col("places").isNull(), "file_skipped")
        .when(F.col("cells").isNull(), "malformed")
        .otherwise("loaded")
    )
    cells = (
        null_if_empty(F.get("cells", F.col("places")[index].cast("int"))).alias(cell)
        for index, cell in enumerate(CELLS)
    )
    return parsed.select(*LINE_KEY, status.alias("row_status"), *cells)
