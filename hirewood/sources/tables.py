"""Input table readers. Each `<data_dir>/<name>.parquet` file or folder uses its declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hirewood.limits import get_max_trigger_bytes
from hirewood.schemas import TABLES

_MIN_SCAN_PARTITIONS = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: bool
) -> DataFrame:
    """Read the table as a stream, including files added later."""
    reader = stream_reader(spark).schema(TABLES[name]).options(**options)
    # The file source requires a folder or a glob, and only a glob also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in size-limited micro-batches."""
    # Without a large maxFileAge, Spark skips files a week older than the newest it has seen.
    options = {
        "maxBytesPerTrigger": get_max_trigger_bytes(spark),
        "maxFileAge": "36500d",
    }
    return spark.readStream.options(**options)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few input splits to increase parsing parallelism."""
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, _MIN_SCAN_PARTITIONS
    )
    if 2 * df.rdd.getNumPartitions() > num_partitions:
        return df
    return df.repartition(num_partitions, *keys)
