"""Shared checkpoint storage, so that intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hirewood-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the checkpoint directory for one run of `job_name`."""
    return f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store it as a reliable checkpoint in the shared directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Materialize `df` and preserve its partitioning, so that joins on the key avoid a shuffle."""
    # Disable AQE, because checkpointing an adaptive plan loses its output partitioning.
    conf = df.sparkSession.conf
    aqe_enabled = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, "false")
    try:
        return materialize(df)
    finally:
        conf.set(_AQE_ENABLED_KEY, aqe_enabled)


def stage_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so that readers benefit from column pruning."""
    staging_dir = job_folder(df.sparkSession, name)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
