"""SparkSession builder and default configuration for hirewood jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every micro-batch; let Spark clean up those files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache size of 100. With artifact
    # isolation, each stream would get an isolated session that shares none of the cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("hirewood").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    # In local mode, avoid the default of 200 partitions, which gives each stream 200 state stores.
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark
