"""Profile and load the trainer's input files: model numbering, schema inference and previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.cells import (
    WIDENING_TYPES,
    null_if_empty,
    narrowest_type_index,
    parse_number,
    parse_integer,
)
from hirewood.functions.names import extract_batch_no, is_batch_file
from hirewood.limits import group_rows, get_task_count
from hirewood.operators.ordering import top_n_per_group
from hirewood.schemas import CELLS, NUMBER_CELLS
from hirewood.sources.batch_folder import (
    BatchFolder,
    assign_model_numbers,
    stored_name,
    write_batch_files,
    write_empty_batch_files,
)
from hirewood.sources.folders import partition_writer
from hirewood.sources.headers import map_cells_by_header, validate_headers
from hirewood.sources.sinks import append_if_absent
from hirewood.sources.survey_files import read_survey_lines
from hirewood.workspace import job_folder, stage_as_parquet

WHOLE_NUMBER_CELLS = {"applicant_id": "bigint", "employment": "int", "employed": "int"}
PREVIEW_ROWS = 20


def number_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each directory entry with its assigned model number and the batch number in its name.

    The two often differ because model numbers follow the lexicographic order of the file names.
    """
    folder = BatchFolder(spark, data_dir)
    model_numbers = assign_model_numbers(folder.files().select("file_name"))
    batch_no = extract_batch_no(F.col("file_name")).alias("batch_no")
    entries = folder.with_row_counts(folder.entries()).join(
        model_numbers, "file_name", "left"
    )
    return entries.select("file_name", "model_no", batch_no, "row_count")


def infer_batch_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file. One non-numeric value widens a column to string."""
    folder = BatchFolder(spark, data_dir)
    group_keys = ["file_id", "field_name"]
    string_type_index = WIDENING_TYPES.index("string")
    column_stats = (
        folder.rows()
        .unpivot("file_id", list(CELLS), "field_name", "cell")
        .select(*group_keys, narrowest_type_index(F.col("cell")).alias("type"))
        .groupBy(*group_keys)
        .agg(
            F.count("type").alias("filled_cells"),
            F.count_if(F.col("type") == string_type_index).alias("text_cells"),
            F.max("type").alias("widest"),
        )
    )
    return (
        folder.names()
        .withColumn("field_name", F.explode(F.lit(list(CELLS))))
        .join(column_stats, group_keys, "left")
        .fillna({"filled_cells": 0, "text_cells": 0, "widest": string_type_index})
        .withColumn("inferred_type", F.get(F.lit(list(WIDENING_TYPES)), "widest"))
        .select(
            "file_name", "field_name", "filled_cells", "text_cells", "inferred_type"
        )
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Cast columns to their declared types, counting non-empty values that fail in `bad_cells`."""
    numeric_casts = {
        col_name: parse_number(F.col(col_name)) for col_name in NUMBER_CELLS
    }
    numeric_casts |= {
        col_name: parse_integer(F.col(col_name), dtype)
        for col_name, dtype in WHOLE_NUMBER_CELLS.items()
    }
    casts = {
        col_name: null_if_empty(F.col(col_name)) for col_name in CELLS
    } | numeric_casts
    non_empty_count = sum(
        null_if_empty(F.col(col_name)).isNotNull().cast("int")
        for col_name in numeric_casts
    )
    parsed_count = sum(
        F.col(col_name).isNotNull().cast("int") for col_name in numeric_casts
    )
    converted = records.withColumns({**casts, "_given": non_empty_count})
    return converted.withColumn("bad_cells", F.col("_given") - parsed_count).drop(
        "_given"
    )


def store_typed_batches(records: DataFrame, table_path: str) -> DataFrame:
    """Write typed records and return the table. Each source file overwrites only its own partition."""
    spark = records.sparkSession
    typed = cast_records(records)
    output = typed.withColumn("batch", stored_name(F.col("file_name")))
    chunk_id = F.floor(F.col("line_no") / group_rows(spark))
    repartitioned = output.repartition(get_task_count(spark), "batch", chunk_id)
    partition_writer(repartitioned, table_path, "batch").parquet(table_path)
    return spark.read.schema(output.schema).parquet(table_path).drop("batch")


def load_typed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batch files into one typed applicant table. Values that fail to cast become null."""
    records = BatchFolder(spark, data_dir).numbered_records()
    return store_typed_batches(records, job_folder(spark, "applicants"))


def import_batches(lines: DataFrame, output_dir: str, skipped_path: str) -> DataFrame:
    """Write the CSV files in `lines` to `output_dir` as batches, regardless of column order.

    Files missing a required training field are recorded in the table at `skipped_path` instead,
    with the reason. Returns every record with its `row_status` and field values.
    """
    lines = lines.filter(is_batch_file(F.col("file_name")))
    headers = validate_headers(lines)
    has_valid_header = F.col("reason").isNull()
    append_if_absent(
        headers.filter(~has_valid_header).drop("field_names"),
        skipped_path,
        ["file_name", "reason"],
    )
    rows = stage_as_parquet(map_cells_by_header(lines, headers), "imported-rows")
    loaded = rows.filter(F.col("row_status") == "loaded")
    write_batch_files(loaded, output_dir, ["file_name"])
    non_empty_files = loaded.select("file_name").distinct()
    empty_files = headers.filter(has_valid_header).join(
        non_empty_files, "file_name", "left_anti"
    )
    write_empty_batch_files(empty_files, output_dir, ["file_name"])
    return rows


def load_batches_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the source CSV files as training batches, resolving columns by header name."""
    output_dir = job_folder(spark, "imported-batches")
    lines = read_survey_lines(spark, data_dir)
    return import_batches(lines, f"{output_dir}/batches", f"{output_dir}/skipped")


def preview_batches(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `rows` raw records of each batch file."""
    folder = BatchFolder(spark, data_dir)
    first_rows = top_n_per_group(folder.numbered_rows(), ["file_id"], ["line_no"], rows)
    return (
        folder.names()
        .join(first_rows, "file_id")
        .select("file_name", "line_no", *CELLS)
    )
