"""Score prediction requests and compute counts for recap requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.functions.features import pack_features
from hirewood.functions.names import employment_status, status_counts
from hirewood.operators.categories import (
    apply_indexes,
    default_index_struct,
    explode_category_lists,
)
from hirewood.operators.forest_score import ForestScorer
from hirewood.operators.joins import fits_broadcast, lookup_join
from hirewood.operators.ordering import add_running_totals
from hirewood.operators.registry import SavedModels
from hirewood.operators.requests import with_trainer_cells
from hirewood.schemas import (
    CATEGORY_CELLS,
    CATEGORY_INDEXES,
    REQUEST_LAYOUT,
    TRAINER_LAYOUT,
)

_UNKNOWN_INDEX = -1


class ModelService:
    """Validates and loads the current models once, then scores any number of requests."""

    def __init__(self, models: SavedModels) -> None:
        valid_models = models.registry.filter(F.col("status") == "ok")
        self._catalog = valid_models.select("model_id", "save_id", "num_features")
        self._small = fits_broadcast(self._catalog)
        self._scorer = models.scorer(models.usable(REQUEST_LAYOUT))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `outcome` and `employment_status` to requests with a `model_id` and `features`."""
        matched = lookup_join(
            requests, self._catalog, ["model_id"], "left", self._small
        )
        return score_matched_requests(matched, self._scorer).drop("save_id")


def score_matched_requests(requests: DataFrame, scorer: ForestScorer) -> DataFrame:
    """Score requests that have a `save_id` and, if that saved model is valid, its `num_features`.

    In order of precedence, `outcome` is `invalid_request` for null features, `model_not_found`,
    `feature_mismatch` if the model's feature count differs from the request layout's, or `ok`.
    Only `ok` requests get an `employment_status`.
    """
    outcome = (
        F.when(F.col("features").isNull(), "invalid_request")
        .when(F.col("num_features").isNull(), "model_not_found")
        .when(F.col("num_features") != REQUEST_LAYOUT.width, "feature_mismatch")
        .otherwise("ok")
    )
    is_ok = F.col("outcome") == "ok"
    scoring_input = requests.withColumn("outcome", outcome).withColumns(
        {
            "_matched": F.col("save_id"),
            "save_id": F.when(is_ok, F.col("save_id")),
            "features": F.when(is_ok, F.col("features")).otherwise(F.array()),
        }
    )
    status = F.when(is_ok, employment_status(F.col("predicted_class")))
    return (
        scorer.score(scoring_input)
        .withColumns({"employment_status": status, "save_id": F.col("_matched")})
        .drop(
            "_matched",
            "features",
            "num_features",
            "predicted_class",
            "employed_probability",
        )
    )


def score_with_trainer_models(requests: DataFrame, models: SavedModels) -> DataFrame:
    """Score valid requests to nine-feature models, encoding each with its model's category lists.

    A missing country is imputed with the model's most frequent one. `unknown_fields` lists the
    categorical fields with values unseen by the model; such a request has the `outcome`
    `unknown_category` and no `employed_probability` or `employment_status`.
    """
    usable_models = models.usable(TRAINER_LAYOUT)
    valid_requests = requests.filter(F.col("features").isNotNull())
    raw_features = with_trainer_cells(
        lookup_join(valid_requests, usable_models, ["model_id"])
    )
    indexes = explode_category_lists(models.categories.join(usable_models, "save_id"))
    encoded = apply_indexes(
        raw_features, indexes, ["save_id"], default_index_struct(_UNKNOWN_INDEX)
    )
    unknown_fields = (
        F.when(F.col(f"{field}_index") == _UNKNOWN_INDEX, field)
        for field in CATEGORY_CELLS
    )
    is_known = F.least(*CATEGORY_INDEXES) > _UNKNOWN_INDEX
    scoring_input = (
        encoded.withColumn("country_index", F.expr("if(no_country, 0, country_index)"))
        .withColumn("save_id", F.when(is_known, F.col("save_id")))
        .withColumn("features", pack_features(TRAINER_LAYOUT))
    )
    return (
        models.scorer(usable_models)
        .score(scoring_input)
        .select(
            *requests.drop("features").columns,
            F.array_compact(F.array(*unknown_fields)).alias("unknown_fields"),
            F.when(is_known, "ok").otherwise("unknown_category").alias("outcome"),
            "employed_probability",
            F.when(is_known, employment_status(F.col("predicted_class"))).alias(
                "employment_status"
            ),
        )
    )


def compute_recap_counts(
    recaps: DataFrame, log_entries: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Count Employed and Unemployed log entries for each recap's models, as of that request.

    `recaps` has `request_id` and `recap_ids`, `log_entries` has `model_id` and `employment_status`,
    and both have `order_cols`. Entries at or before the request in that order are counted. Instead
    of a join, requests are unioned into each model's timeline and take the running totals at their
    position. Requests without ids produce no row.
    """
    grouped_entries = log_entries.filter(F.col("model_id").isNotNull()).groupBy(
        "model_id", *order_cols
    )
    recap_rows = recaps.select(
        F.col("request_id").alias("_asker"),
        *order_cols,
        F.explode("recap_ids").alias("model_id"),
    ).withColumns({"employed_count": F.lit(0), "unemployed_count": F.lit(0)})
    timeline = add_running_totals(
        grouped_entries.agg(*status_counts()).unionByName(
            recap_rows, allowMissingColumns=True
        ),
        ["model_id"],
        [*order_cols, F.asc_nulls_first("_asker")],
        {"_employed": "employed_count", "_unemployed": "unemployed_count"},
    )
    return (
        timeline.filter(F.col("_asker").isNotNull())
        .groupBy(F.col("_asker").alias("request_id"))
        .agg(
            F.sum("_employed").alias("employed_count"),
            F.sum("_unemployed").alias("unemployed_count"),
        )
    )
