"""Path and I/O helpers for the Hadoop file system that Spark is configured to use."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.names import unescape_path
from hirewood.workspace import empty_frame


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, which resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str, **options: bool
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it doesn't exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).options(**options).parquet(path)
    return empty_frame(spark, schema)


def partition_writer(df: DataFrame, folder: str, *columns: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions of `folder` that are present in `df`."""
    writer = df.write.partitionBy(*columns)
    # Dynamic partition overwrite adds a sequential move per partition, so skip it for a new folder.
    if not exists(df.sparkSession, folder):
        return writer
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the unescaped path of `uri` relative to `folder`, which must contain it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    depth = file_system.makeQualified(hadoop_path).depth()
    # Match the scheme, an optional host, and the path segments up to and including `folder`.
    prefix_pattern = rf"\A[^/]*/(?:/[^/]*/)?(?:[^/]+/){{0,{depth}}}"
    return unescape_path(F.regexp_replace(uri, prefix_pattern, ""))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
