"""Read and write folders of numbered CSV batches.

Spark writes a batch as `file_name=output3.csv/part-*.csv`, each part with the 15-field header. The
readers also accept plain files such as `output3.csv`, whose columns are resolved from the file's
header, and the tables `batch_files` and `batch_rows`.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.clock import to_utc
from hirewood.functions.names import is_batch_file, unescape_path
from hirewood.limits import group_rows, get_task_count
from hirewood.operators.batch_list import BatchList
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.messages import decode_payloads
from hirewood.operators.ordering import add_row_numbers, add_row_numbers_presorted
from hirewood.schemas import CELLS, CELLS_SCHEMA, FIELDS
from hirewood.sources.folders import exists, partition_writer, relative_path
from hirewood.sources.headers import map_cells_by_header, validate_headers
from hirewood.sources.sinks import append_if_absent
from hirewood.sources.survey_files import reassemble_records, placed_lines
from hirewood.sources.tables import read_table, repartition_small_scan, table_path
from hirewood.workspace import materialize, stage_as_parquet

_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "recursiveFileLookup": True,
}
_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first cell that starts with the comment character; `"` is quoted anyway.
    "comment": '"',
}

_BATCH_FOLDER_PATTERN = r"(?<![^/])file_name=([^/]+)\z"

# Escaping may triple a name's length, paths cannot contain control characters, and Spark's file
# listing skips names that look like incomplete uploads. Such names are hashed, and this table maps
# each hash back to the original name.
_NAME_MAPPING_PATH = "_hirewood/names"
_HASHED_NAME_PATTERN = r"(?<==)[0-9a-f]{40}(?:\.[a-zA-Z]{1,8})?(?=/)"
_MAX_NAME_BYTES = 80
_UNSAFE_NAME_PATTERN = r"\p{Cntrl}|\._COPYING_\z"


class BatchFolder:
    """Reader for training input at `path`: `batch_files` and `batch_rows` tables, or CSV batches.

    `file_id` is the join key between rows and entries; for CSV batches it is the entry's URI.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._has_tables = exists(spark, table_path(path, "batch_files"))

    @classmethod
    def of_own_batches(cls, spark: SparkSession, path: str) -> "BatchFolder":
        """Open a folder written only by this module, skipping the scan for external files."""
        folder = cls(spark, path)
        folder._foreign_records = None
        return folder

    def entries(self) -> DataFrame:
        """Return `file_id`, `file_name` and `modified_at` for every entry in the folder."""
        return self._table("batch_files") if self._has_tables else self._csv_entries

    def files(self) -> DataFrame:
        """Return the batch files, i.e. the entries whose name ends in `.csv`."""
        return self.entries().filter(is_batch_file(F.col("file_name")))

    def names(self) -> DataFrame:
        """Return `file_id` and `file_name` for each batch file."""
        return self.files().drop("modified_at")

    def row_counts(self) -> DataFrame:
        """Return the `row_count` of each `file_id` that has rows."""
        rows = self._table("batch_rows") if self._has_tables else self._csv_rows
        return rows.groupBy("file_id").agg(F.count("*").alias("row_count"))

    def with_row_counts(self, entries: DataFrame) -> DataFrame:
        """Add a `row_count` column to `entries`."""
        return entries.join(self.row_counts(), "file_id", "left").fillna(
            0, ["row_count"]
        )

    def listed(self, files: DataFrame | None = None) -> BatchList:
        """Build a `BatchList` for per-batch operators from `files`, defaulting to `names()`."""
        batches = self.names() if files is None else files
        return BatchList("file_id", batches, materialize(self.row_counts()))

    def rows(self) -> DataFrame:
        """Return `file_id` and the 15 string cells of each row. May include non-batch entries.

        Per-file jobs start from these rows and join `files` afterwards, when there is less data
        to shuffle.
        """
        if self._has_tables:
            return self.numbered_rows().drop("line_no")
        return self._csv_rows.filter(is_batch_file(F.col("file_id"))).select(
            "file_id", *CELLS
        )

    def numbered_rows(self) -> DataFrame:
        """Return the rows of all entries with their `line_no` in the file; the header is line 1."""
        if self._has_tables:
            return repartition_small_scan(
                self._table("batch_rows"), "file_id", "line_no"
            )
        if self._foreign_records is None:
            rows = materialize(
                self._csv_rows.withColumn("_place", F.monotonically_increasing_id())
            )
            numbered = add_row_numbers_presorted(
                rows.withColumn("_slice", rows.part), ["file_id"], "row_no"
            )
        else:
            numbered = add_row_numbers(
                self._csv_rows, ["file_id"], ["part", "line_no"], "row_no"
            )
        return numbered.select(
            "file_id", (F.col("row_no") + 1).alias("line_no"), *CELLS
        )

    def records(self) -> DataFrame:
        """Return `rows` filtered to batch files."""
        if not self._has_tables:
            return self.rows()
        batch_file_ids = self.files().select("file_id")
        if fits_broadcast(batch_file_ids):
            return self.rows().join(F.broadcast(batch_file_ids), "file_id", "left_semi")
        # Too many batch files to broadcast. Few non-batch files have rows, so anti-join on those.
        non_batch_files = self.row_counts().join(batch_file_ids, "file_id", "left_anti")
        return lookup_join(self.rows(), non_batch_files, ["file_id"], "left_anti")

    def numbered_records(self) -> DataFrame:
        """Return `file_name`, `line_no` and the 15 cells for every batch file row."""
        names = self.names()
        joined = lookup_join(
            self.numbered_rows(), names, ["file_id"], small=fits_broadcast(names)
        )
        return joined.select("file_name", "line_no", *CELLS)

    def with_csv_names(self, entries: DataFrame) -> DataFrame:
        """Derive `file_name` from `file_id`, keeping subfolders, e.g. `topic=north/output3.csv`."""
        path = relative_path(self._spark, self._path, F.col("file_id"))
        batch_name = unescape_path(F.regexp_replace(path, _BATCH_FOLDER_PATTERN, "$1"))
        name = F.when(path.rlike(_BATCH_FOLDER_PATTERN), batch_name).otherwise(path)
        named = entries.withColumn("file_name", name)
        mapping_path = f"{self._path}/{_NAME_MAPPING_PATH}"
        if not exists(self._spark, mapping_path):
            return named
        mapping = self._spark.read.schema("stored string, real string").parquet(
            mapping_path
        )
        restored_name = F.coalesce(
            F.replace("file_name", "stored", "real"), "file_name"
        )
        hashed_folder = F.regexp_extract("file_name", _HASHED_NAME_PATTERN, 0)
        for join_key in (F.substring_index("file_name", "/", -1), hashed_folder):
            joined = lookup_join(
                named.withColumn("stored", join_key), mapping, ["stored"], "left"
            )
            named = joined.select(*entries.columns, restored_name.alias("file_name"))
        return named

    def with_header_faults(self, files: DataFrame) -> DataFrame:
        """Set `status` to the failure reason for each file that fails header validation."""
        if self._has_tables or self._foreign_records is None:
            return files
        by_entry = self._headers.groupBy(_entry_uri(F.col("file_name")))
        validated = files.join(
            by_entry.agg(F.max("reason").alias("fault")), "file_id", "left"
        )
        return validated.withColumn("status", F.coalesce("fault", "status")).select(
            *files.columns
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._path, name)

    # Creating a reader triggers a file listing, so each is created only once.
    @cached_property
    def _csv_entries(self) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        by_entry = reader.load(self._path).groupBy(
            _entry_uri(F.col("_metadata.file_path"))
        )
        entries = by_entry.agg(to_utc(F.max("modificationTime")).alias("modified_at"))
        return self.with_csv_names(entries).select(
            "file_id", "file_name", "modified_at"
        )

    @cached_property
    def _csv_rows(self) -> DataFrame:
        """The parsed CSV rows. All cells are null for malformed records and unreadable files."""
        if self._foreign_records is None:
            rows = (
                self._spark.read.schema(CELLS_SCHEMA)
                .options(**_READ_OPTIONS)
                .csv(self._path)
            )
            rows = rows.select(F.col("_metadata.file_path").alias("part"), *CELLS)
        else:
            rows = map_cells_by_header(self._foreign_records, self._headers).drop(
                "row_status"
            )
            rows = rows.withColumnRenamed("file_name", "part")
        return rows.select(_entry_uri(F.col("part")), "*")

    @cached_property
    def _foreign_records(self) -> DataFrame | None:
        """The raw records of all files, or `None` if every file is in this module's output format.

        Such files are well-formed and in field order, so Spark's CSV reader gives the same rows.
        """
        text = self._spark.read.text(self._path, lineSep="\n", recursiveFileLookup=True)
        lines = placed_lines(text, F.col("_metadata.file_path"))
        header_pos = F.min(
            F.when(F.col("line_text") == ",".join(FIELDS), F.col("_place"))
        )
        is_native = header_pos.eqNullSafe(F.min("_place")) & _is_part_file(
            F.col("file_name")
        )
        files = (
            lines.filter("_slice = 0")
            .groupBy("file_name")
            .agg(is_native.alias("is_own"))
        )
        if files.filter("NOT is_own").isEmpty():
            return None
        return stage_as_parquet(reassemble_records(lines), "batch-records")

    @cached_property
    def _headers(self) -> DataFrame:
        return validate_headers(self._foreign_records)


def assign_model_numbers(files: DataFrame) -> DataFrame:
    """Add `model_no`: each file's place by name, so `output10.csv` precedes `output2.csv`."""
    numbered = add_row_numbers(files, [], ["file_name"], "model_no")
    return numbered.withColumn("model_no", F.col("model_no").cast("int"))


def write_batch_files(
    records: DataFrame,
    folder: str,
    names: Sequence[str],
    files: DataFrame | None = None,
) -> None:
    """Write the 15 cells of `records` in `line_no` order, partitioned by the `names` columns.

    `names` ends in `file_name`; a preceding column, such as `topic`, adds a folder level.
    An existing file of the same name is overwritten, and other files are left untouched. Pass
    `files`, with the `names` columns and `row_count`, to avoid extra scans of `records`.
    """
    write_name_mapping(records if files is None else files, folder, names)
    max_rows = None if files is None else _max_file_rows(files, names)
    _write_records(_repartition_by_file(records, names, max_rows), folder, names)


def write_message_batches(
    valid_messages: DataFrame,
    folder: str,
    names: Sequence[str],
    max_rows: int | None = None,
) -> None:
    """Repartition messages by output file, then write them with `write_sorted_messages`.

    Pass `max_rows`, the maximum row count of a file, to avoid computing `valid_messages` twice.
    """
    write_sorted_messages(
        _repartition_by_file(valid_messages, names, max_rows), folder, names
    )


def write_sorted_messages(
    valid_messages: DataFrame, folder: str, names: Sequence[str]
) -> None:
    """Write messages with already ordered partitions like `write_batch_files`, without a shuffle.

    The `payload` is decoded on write. A batch gets one part file per partition that it spans.
    If the values of `names` may not be path-safe, call `write_name_mapping` first.
    """
    _write_records(decode_payloads(valid_messages), folder, names)


def write_name_mapping(files: DataFrame, folder: str, names: Sequence[str]) -> None:
    """Save the values of `names` that `stored_name` hashes, so that readers can restore them."""
    originals = files.select(F.explode(F.array(*names)).alias("real"))
    hashed = originals.withColumn("stored", stored_name(F.col("real"))).filter(
        "stored != real"
    )
    if not hashed.isEmpty():
        append_if_absent(
            hashed.distinct(), f"{folder}/{_NAME_MAPPING_PATH}", ["stored"]
        )


def write_empty_batch_files(
    files: DataFrame, folder: str, names: Sequence[str]
) -> None:
    """Write header-only files in the same layout as `write_batch_files`."""
    write_name_mapping(files, folder, names)
    partition_cols = [stored_name(F.col(name)).alias(name) for name in names]
    headers = files.select(
        *partition_cols, *(F.lit(field).alias(field) for field in FIELDS)
    )
    repartitioned = headers.repartition(get_task_count(files.sparkSession), *names)
    _overwrite_partitions(repartitioned, folder, names, header=False)


def stored_name(name: Column) -> Column:
    """Return `name` if it is path-safe, otherwise its SHA-1 hash plus the original extension."""
    extension = F.regexp_extract(name, r"\.[a-zA-Z]{1,8}\z", 0)
    is_safe = F.octet_length(name).between(1, _MAX_NAME_BYTES) & ~name.rlike(
        _UNSAFE_NAME_PATTERN
    )
    return F.when(is_safe, name).otherwise(F.concat(F.sha1(name), extension))


def _max_file_rows(files: DataFrame, names: Sequence[str]) -> int:
    row_counts = files.groupBy(*names).agg(F.sum("row_count").alias("row_count"))
    return row_counts.agg(F.max("row_count")).first()[0] or 0


def _repartition_by_file(
    rows: DataFrame, names: Sequence[str], max_rows: int | None
) -> DataFrame:
    """Repartition rows by file, splitting oversized files across adjacent partitions."""
    spark = rows.sparkSession
    if max_rows is not None and max_rows <= group_rows(spark):
        # Hash partitioning avoids a sampling pass. It is less balanced, so double the task count.
        return rows.repartition(2 * get_task_count(spark), *names)
    chunk_no = F.floor(F.col("line_no") / group_rows(spark))
    return rows.repartitionByRange(get_task_count(spark), F.xxhash64(*names), chunk_no)


def _write_records(records: DataFrame, folder: str, names: Sequence[str]) -> None:
    sanitized = records.withColumns({name: stored_name(F.col(name)) for name in names})
    cells = [
        F.col(cell).alias(field) for cell, field in zip(CELLS, FIELDS, strict=True)
    ]
    sorted_rows = sanitized.sortWithinPartitions(*names, "line_no").select(
        *names, *cells
    )
    _overwrite_partitions(sorted_rows, folder, names, header=True)


def _overwrite_partitions(
    rows: DataFrame, folder: str, names: Sequence[str], header: bool
) -> None:
    partition_writer(rows, folder, *names).options(**_WRITE_OPTIONS).csv(
        folder, header=header
    )


def _is_part_file(path: Column) -> Column:
    return F.substring_index(path, "/", -2).startswith("file_name=")


def _entry_uri(path: Column) -> Column:
    """Return the `file_id`: the parent batch folder for a part file, otherwise `path` itself."""
    parent = F.left(
        path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1
    )
    return F.when(_is_part_file(path), parent).otherwise(path).alias("file_id")
