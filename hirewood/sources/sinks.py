"""Idempotent Parquet sinks for appends and upserts. Neither deletes or overwrites files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.sources.folders import list_child_names, exists
from hirewood.workspace import empty_frame


def append_if_absent(
    df: DataFrame, path: str, keys: Sequence[str], time_col: str | None = None
) -> None:
    """Append only rows with new keys, so retrying a full or partial write adds no duplicates.

    Pass `time_col` to skip stored rows older than the input; equal keys must have equal times.
    """
    spark = df.sparkSession
    if exists(spark, path):
        existing_df = spark.read.schema(df.schema).parquet(path)
        if time_col is not None:
            min_time = F.lit(df.agg(F.min(time_col).cast("string")).first()[0])
            is_recent = F.col(time_col) >= min_time.cast(df.schema[time_col].dataType)
            existing_df = existing_df.filter(is_recent | F.col(time_col).isNull())
        df = df.join(
            existing_df,
            [df[key].eqNullSafe(existing_df[key]) for key in keys],
            "left_anti",
        )
    df.write.mode("append").parquet(path)


def epoch_partition_path(table_dir: str, epoch: int) -> str:
    """Return a micro-batch's partition path, the only partition a replay needs to check."""
    return f"{table_dir}/epoch={epoch}"


def last_epoch(spark: SparkSession, table_dir: str) -> int:
    """Return the latest epoch with a partition in the table, or -1 if there is none."""
    partitions = (name.partition("=") for name in list_child_names(spark, table_dir))
    return max(
        (int(value) for column, _, value in partitions if column == "epoch"), default=-1
    )


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each upsert writes the changed rows to a new version folder, committed by Spark's `_SUCCESS`
    marker. Reads return the latest row per key. Every `snapshot_every`-th version is a full
    snapshot, and reads start from the latest one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._written: list[str] = []

    def is_new(self) -> bool:
        return not self._live_folders()

    def read(self) -> DataFrame:
        """Return the current table state. Later upserts don't affect the returned DataFrame."""
        folders = self._live_folders()
        versioned_df = self._read_versions(folders)
        return (
            self._newest_rows(versioned_df)
            if len(folders) > 1
            else versioned_df.drop("_version")
        )

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or replace the rows in `df`, which must have unique keys."""
        folders = self._live_folders()
        version = _parse_version(folders[-1]) + 1 if folders else 0
        df = df.to(empty_frame(self._spark, self._schema).schema)
        if folders and version % self._snapshot_every == 0:
            updates_df = df.withColumn("_version", F.lit(version))
            df = self._newest_rows(self._read_versions(folders).union(updates_df))
            folders = []
        folder_name = f"{version:012d}-{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._path}/{folder_name}")
        self._written = [*folders, folder_name]

    def _live_folders(self) -> list[str]:
        # Use the writer's cached list to avoid ever-growing listings in a long-running stream.
        return self._written or self._listed_folders()

    def _listed_folders(self) -> list[str]:
        committed_folders = []
        for name in reversed(list_child_names(self._spark, self._path)):
            if exists(self._spark, f"{self._path}/{name}/_SUCCESS"):
                committed_folders.append(name)
                if _parse_version(name) % self._snapshot_every == 0:
                    break
        return committed_folders[::-1]

    def _read_versions(self, folders: list[str]) -> DataFrame:
        """Read `folders` in a single scan, tagging each row with its folder's `_version`."""
        if not folders:
            return empty_frame(self._spark, f"{self._schema}, _version bigint")
        paths = (f"{self._path}/{name}" for name in folders)
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        version = (
            F.substring_index(relative_path, "-", 1).cast("bigint").alias("_version")
        )
        return (
            self._spark.read.schema(self._schema).parquet(*paths).select("*", version)
        )

    def _newest_rows(self, versioned_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*versioned_df.drop("_version").columns), "_version"
        ).alias("row")
        return versioned_df.groupBy(*self._keys).agg(latest_row).select("row.*")


def _parse_version(folder_name: str) -> int:
    return int(folder_name.split("-")[0])
