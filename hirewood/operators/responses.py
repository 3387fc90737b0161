"""Build the service's response to each request: an outcome, an HTTP status and a JSON body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.functions.json_text import parse_validated_json

# The HTTP status of each outcome.
HTTP_STATUS = {
    "ok": 200,
    "invalid_request": 400,
    "unknown_route": 404,
    "model_not_found": 404,
    "feature_mismatch": 409,
}


def group_answers_by_request(answers: DataFrame) -> DataFrame:
    """Collect each request's `answers` in list order and count the `ok` ones as `entries_added`.

    The size of each array is bounded by the number of models listed in the request body.
    """
    answer = F.struct("list_pos", "model_id", "outcome", "employment_status")
    return answers.groupBy("request_id").agg(
        F.sort_array(F.collect_list(answer)).alias("answers"),
        F.count_if(F.col("outcome") == "ok").alias("entries_added"),
    )


def model_list_json() -> Column:
    """Return `model_ids` as JSON text, the only part of a request body echoed in the response."""
    has_list = F.col("route").isin("multi", "recap") & F.col("reason").isNull()
    model_ids_json = parse_validated_json(F.col("body"), "model_ids string").model_ids
    return F.when(has_list, F.coalesce(model_ids_json, F.lit("[]"))).alias("model_list")


def with_responses(requests: DataFrame) -> DataFrame:
    """Add `outcome`, `http_status` and `response` to parsed requests.

    Requires `model_list`, `answers`, the `history_size` after each request, and the counts for
    recap requests. The history is too large for one row, so a history response contains only
    the `history_pos` range of its entries.
    """
    route = F.col("route")
    outcome = F.col("outcome")
    first_answer = F.get("answers", 0)
    outcome_expr = (
        F.when(route == "unknown", "unknown_route")
        .when(F.col("reason").isNotNull(), "invalid_request")
        .when(route == "single", first_answer["outcome"])
        .otherwise("ok")
    )
    recap_json = F.format_string(
        '{"model_ids":%s,"employed_count":%d,"unemployed_count":%d}',
        "model_list",
        "employed_count",
        "unemployed_count",
    )
    # Echo each model ID as it was sent, so the caller can tell which model an error refers to.
    requested_ids = F.coalesce(
        parse_validated_json(F.col("model_list"), "array<variant>"), F.array()
    )
    results = F.zip_with("answers", requested_ids, _result_struct)
    error_message = F.concat(F.lit("Model "), "model_ref", _model_error(outcome))
    response = (
        F.when(
            F.col("reason").isNotNull(), _json(F.struct(F.col("reason").alias("error")))
        )
        .when(route == "multi", F.coalesce(_json(results), F.lit("[]")))
        .when(route == "recap", recap_json)
        .when(
            route == "history",
            F.format_string('{"first_pos":1,"last_pos":%d}', "history_size"),
        )
        .when(outcome == "ok", _json(_result_struct(first_answer, F.lit(None))))
        .otherwise(_json(F.struct(error_message.alias("error"))))
    )
    status = F.coalesce(
        *(F.when(outcome == name, code) for name, code in HTTP_STATUS.items())
    )
    with_outcome = requests.withColumn("outcome", outcome_expr)
    return with_outcome.withColumns({"http_status": status, "response": response})


def _result_struct(answer: Column, listed_as: Column) -> Column:
    return F.struct(
        F.coalesce(listed_as, answer["model_id"].cast("variant")).alias("model_id"),
        answer["employment_status"].alias("employment_status"),
        F.concat(F.lit("Model"), _model_error(answer["outcome"])).alias("error"),
    )


def _model_error(outcome: Column) -> Column:
    return F.when(outcome == "model_not_found", " not found").when(
        outcome == "feature_mismatch", " was fitted on other features"
    )


def _json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})
