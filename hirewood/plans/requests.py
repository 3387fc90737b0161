"""Reports on the service's request log that do not require model scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.functions.features import unpack_features
from hirewood.functions.names import coalesce_model_id
from hirewood.operators.features import encode_as_requests
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.operators.requests import (
    SCORING_ROUTES,
    explode_model_calls,
    parse_requests,
    select_rejected_requests,
)
from hirewood.schemas import REQUEST_LAYOUT
from hirewood.sources.batch_folder import BatchFolder
from hirewood.sources.model_folder import load_models
from hirewood.sources.request_log import read_requests
from hirewood.sources.sinks import append_if_absent
from hirewood.workspace import job_folder


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve features of each valid scoring request, with defaults for missing keys."""
    return _load_encoded_requests(spark, data_dir).select(
        "request_id", *unpack_features(REQUEST_LAYOUT)
    )


def quarantine_requests(requests: DataFrame, quarantine_path: str) -> DataFrame:
    """Append rejected requests to the quarantine table and return the full table."""
    rejected = select_rejected_requests(parse_requests(requests))
    append_if_absent(rejected, quarantine_path, ["request_id"])
    return requests.sparkSession.read.schema(rejected.schema).parquet(quarantine_path)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests rejected as `unknown_route`, `not_json`, `not_object` or `bad_value`."""
    return quarantine_requests(
        read_requests(spark, data_dir), job_folder(spark, "rejected")
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean and standard deviation in training batches and live requests."""
    training = encode_as_requests(BatchFolder(spark, data_dir).records())
    datasets = {"train": training, "serve": _load_encoded_requests(spark, data_dir)}
    feature_names = F.posexplode(F.lit(list(REQUEST_LAYOUT.names))).alias(
        "feature_index", "feature_name"
    )
    report = spark.range(1).select(feature_names)
    for prefix, df in datasets.items():
        values = df.select(F.posexplode("features").alias("feature_index", "value"))
        stats = values.groupBy("feature_index").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.avg("value").alias(f"{prefix}_mean"),
            F.stddev_pop("value").alias(f"{prefix}_stddev"),
        )
        report = report.join(stats, "feature_index", "left").fillna(
            0, [f"{prefix}_rows"]
        )
    return report.select(
        "feature_name",
        "feature_index",
        *(f"{prefix}_rows" for prefix in datasets),
        *(f"{prefix}_{stat}" for prefix in datasets for stat in ("mean", "stddev")),
    )


def model_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call counts and registry status per model, to find busy models and wasted calls."""
    calls = explode_model_calls(
        parse_requests(read_requests(spark, data_dir), *SCORING_ROUTES)
    )
    route_filters = {
        f"{route}_calls": F.col("route") == route for route in SCORING_ROUTES
    }
    call_counts = (
        calls.filter(F.col("features").isNotNull())
        .groupBy("request_id", coalesce_model_id(F.col("model_id")).alias("model_id"))
        .agg(
            *(
                F.count_if(matches_route).alias(name)
                for name, matches_route in route_filters.items()
            )
        )
        .groupBy("model_id")
        .agg(
            *(F.sum(name).alias(name) for name in route_filters),
            F.count("*").alias("request_count"),
        )
    )
    registered_models = load_models(spark, data_dir).registry.filter(
        F.col("model_id").isNotNull()
    )
    return (
        registered_models.select("model_id", "status", "num_features")
        .join(call_counts, "model_id", "full")
        .fillna("absent", ["status"])
        .fillna(0, [*route_filters, "request_count"])
    )


def _load_encoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_requests(read_requests(spark, data_dir), *SCORING_ROUTES)
    return block_filter_pushdown(parsed, "features").filter(
        F.col("features").isNotNull()
    )
