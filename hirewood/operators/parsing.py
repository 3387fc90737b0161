"""Parsing steps that run once per row, however many columns and filters build on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.functions.json_text import is_json, object_members, parse_object


def block_filter_pushdown(rows: DataFrame, name: str) -> DataFrame:
    """Keep filters on a costly column from being pushed below the step that computes it.

    Pushing a filter through a projection copies the column's expression into every condition,
    which would repeat the parse. Filters don't pass a generator that they depend on.
    """
    return rows.withColumn(name, F.explode(F.array(name)))


def with_json_object(rows: DataFrame, source: str, keys: Sequence[str]) -> DataFrame:
    """Parse the text column `source` strictly, for the members with these keys.

    Adds the struct `document`, null unless the text is a JSON object, and `json_error`, which
    then says why: `not_json` or `not_object`.
    """
    text, document = F.col(source), F.col("document")
    error = F.when(is_json(text), "not_object").otherwise("not_json")
    return (
        block_filter_pushdown(
            rows.withColumn("document", parse_object(text, keys)), "document"
        )
        .withColumn("document", object_members(document, keys))
        .withColumn("json_error", F.when(document.isNull(), error))
    )
