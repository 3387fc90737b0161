"""Route, validate and encode requests to the scoring service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.functions.cells import parse_integer
from hirewood.functions.features import (
    OLDER,
    REQUEST_KEYS,
    encode_request_flags,
    parse_request_number,
    build_request_vector,
)
from hirewood.functions.json_text import (
    is_list,
    is_string,
    list_members,
    member_text,
    parse_validated_json,
)
from hirewood.functions.names import parse_canonical_model_id
from hirewood.operators.parsing import block_filter_pushdown, with_json_object
from hirewood.operators.repeats import deduplicate
from hirewood.schemas import CATEGORY_CELLS, NUMBER_CELLS, REQUEST_LAYOUT

# Service endpoints: one takes the model as a path parameter, and three have fixed paths.
SINGLE_PATH_PATTERN = r"\A/predict-employed/([^/]+)\z"
FIXED_PATHS = {
    "multi": "/predict-multi-models",
    "recap": "/aggregate-predict",
    "history": "/history",
}
SCORING_ROUTES = ("single", "multi")

# Sentinel path for a request log line that could not be parsed.
UNREADABLE_PATH = "<unreadable line>"

# Defaults that nine-feature models use for categorical fields missing from a request.
_CATEGORY_DEFAULTS = {"gender": "Man", "mainbranch": "Dev", "haveworkedwith": ""}

# Each column derived from `model_ids` is evaluated only for the route that uses it.
_MODEL_LIST_ROUTES = {"listed_ids": "multi", "recap_ids": "recap"}


def parse_bodies(df: DataFrame, body_col: str) -> DataFrame:
    """Parse the JSON in `body_col`, regardless of route, and add the following columns.

    - `json_error`: why the body is not a JSON object, or null if it is one.
    - `flags`: a struct of the seven binary features.
    - `bad_feature_keys`: keys of numeric fields that fail to parse and of a non-string tool list.
    - `features`: the twelve request features; null unless the body is an object with no bad keys.
    - `bad_model_list`: whether `model_ids` is present but not a list.
    - `listed_ids`: the model ID of each list element (3 or "3"), or null if it is invalid.
    - `recap_ids`: the distinct integers in the list (3 or 3.0, but not strings).
    """
    document = F.col("document")
    model_list = document["model_ids"]
    employment = document["employment"]
    values = {key: member_text(document[key]) for key in REQUEST_KEYS}
    values |= {key: parse_request_number(values[key]) for key in NUMBER_CELLS}
    # JSON true is treated as the number 1, but the string "1" is not.
    values["employment"] = (
        F.when(employment == "true", "1")
        .when(is_string(employment), "0")
        .otherwise(employment)
    )
    invalid_by_key = {key: F.col(key).isNull() for key in NUMBER_CELLS}
    invalid_by_key["haveworkedwith"] = ~is_string(document["haveworkedwith"])
    bad_keys = F.array(
        *(
            F.when(is_invalid, key).otherwise("")
            for key, is_invalid in invalid_by_key.items()
        )
    )
    is_valid = document.isNotNull() & (F.size("bad_feature_keys") == 0)
    elements = list_members(model_list)
    return (
        with_json_object(df, body_col, [*REQUEST_KEYS, "model_ids"])
        .withColumns(values)
        .withColumn("bad_feature_keys", F.array_remove(bad_keys, ""))
        .select(
            *df.columns,
            "json_error",
            F.struct(
                *(flag.alias(name) for name, flag in encode_request_flags().items())
            ).alias("flags"),
            "bad_feature_keys",
            F.when(is_valid, build_request_vector()).alias("features"),
            (model_list.isNotNull() & ~is_list(model_list)).alias("bad_model_list"),
            F.transform(elements, _parse_listed_id).alias("listed_ids"),
            F.array_distinct(
                F.array_compact(F.transform(elements, _parse_recap_id))
            ).alias("recap_ids"),
        )
    )


def parse_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Route, deduplicate and parse requests, filtering to `routes` if any are given.

    Adds `route`, `model_ref` for single-model paths, the features and model lists from
    `parse_bodies`, and `reason` and `bad_keys` for rejected requests.
    """
    path, route = F.col("url_path"), F.col("route")
    route_expr = F.when(path.rlike(SINGLE_PATH_PATTERN), "single")
    for name, fixed_path in FIXED_PATHS.items():
        route_expr = route_expr.when(path == fixed_path, name)
    routed = requests.withColumns(
        {
            "route": route_expr.otherwise("unknown"),
            "model_ref": F.nullif(
                F.regexp_extract(path, SINGLE_PATH_PATTERN, 1), F.lit("")
            ),
        }
    )
    if routes:
        routed = routed.filter(route.isin(*routes))

    has_invalid_list = route.isin("multi", "recap") & F.col("bad_model_list")
    bad_keys = F.concat(
        F.when(route.isin(*SCORING_ROUTES), F.col("bad_feature_keys")).otherwise(
            F.array()
        ),
        F.when(has_invalid_list, F.lit(["model_ids"])).otherwise(F.array()),
    )
    reason = (
        F.when(route == "history", None)
        .when(path == UNREADABLE_PATH, "unreadable_line")
        .when(route == "unknown", "unknown_route")
        .when(F.size("bad_keys") > 0, "bad_value")
        .otherwise(F.col("json_error"))
    )
    validated = (
        parse_bodies(deduplicate(routed, ["request_id"]), "body")
        .withColumn("bad_keys", F.sort_array(bad_keys))
        .withColumn("reason", reason)
        .withColumns(
            {
                name: F.when(route == route_name, F.col(name))
                for name, route_name in _MODEL_LIST_ROUTES.items()
            }
        )
        .drop("flags", "json_error", "bad_feature_keys", "bad_model_list")
    )
    return block_filter_pushdown(validated, "reason")


def select_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the rejected requests with their original path and body."""
    rejected = parsed.filter(F.col("reason").isNotNull())
    return rejected.select("request_id", "url_path", "reason", "bad_keys", "body")


def explode_model_calls(parsed: DataFrame) -> DataFrame:
    """Explode scoring requests to one row per model, adding `list_pos` (1-based) and `model_id`.

    An invalid request yields one row with null `features`; on the multi route its `list_pos` is 0.
    """
    is_single = F.col("route") == "single"
    is_valid = F.col("reason").isNull()
    requested_ids = (
        F.when(is_single, F.array(parse_canonical_model_id(F.col("model_ref"))))
        .when(is_valid, F.col("listed_ids"))
        .otherwise(F.array(F.lit(None)))
    )
    return (
        parsed.filter(F.col("route").isin(*SCORING_ROUTES))
        .select(
            "request_id",
            "received_at",
            "route",
            "model_ref",
            "body",
            F.when(is_valid, F.col("features")).alias("features"),
            (is_single | is_valid).cast("int").alias("_first_pos"),
            F.posexplode(requested_ids).alias("list_pos", "model_id"),
        )
        .withColumn("list_pos", F.col("list_pos") + F.col("_first_pos"))
        .drop("_first_pos")
    )


def with_trainer_cells(calls: DataFrame) -> DataFrame:
    """Replace the `features` of valid calls with the trainer's numeric and categorical columns.

    Non-string categories become null. A missing country is also null, and is flagged by `no_country`.
    """
    document = F.col("document")
    string_fields = F.col("texts")
    schema = ", ".join(f"{col_name} string" for col_name in CATEGORY_CELLS)
    parsed = with_json_object(calls, "body", ["age", *CATEGORY_CELLS])
    categories = (
        F.when(is_string(document[col_name]), string_fields[col_name])
        .when(document[col_name].isNull(), _CATEGORY_DEFAULTS.get(col_name))
        .alias(col_name)
        for col_name in CATEGORY_CELLS
    )
    return parsed.withColumn(
        "texts", parse_validated_json(F.col("body"), schema)
    ).select(
        *calls.drop("features").columns,
        member_text(document["age"]).eqNullSafe(OLDER).cast("int").alias("age_numeric"),
        *(
            F.col("features")[REQUEST_LAYOUT.names.index(col_name)].alias(col_name)
            for col_name in NUMBER_CELLS
        ),
        *categories,
        document["country"].isNull().alias("no_country"),
    )


def _parse_listed_id(element: Column) -> Column:
    return parse_canonical_model_id(member_text(element))


def _parse_recap_id(element: Column) -> Column:
    return F.when(~is_string(element), parse_integer(element))
