"""Convert applicant records into labelled feature rows, in either feature layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.functions.cells import null_if_empty, parse_number
from hirewood.functions.features import (
    OLDER,
    REQUEST_KEYS,
    YOUNGER,
    class_weight,
    parse_label,
    parse_request_number,
    build_request_vector,
)
from hirewood.operators.parsing import block_filter_pushdown
from hirewood.schemas import CATEGORY_CELLS, CELLS, NUMBER_CELLS


def prepare_records(records: DataFrame) -> DataFrame:
    """Replace the 15 raw columns with typed training inputs, without dropping any rows.

    `kept` flags the rows that are valid for training. For the rest, `drop_cause` is the first failed
    check: `missing_category`, `missing_number` or `bad_label`. An unknown age is still valid: it
    defaults to the younger group and is flagged `age_defaulted`.
    """
    age = F.coalesce("age", F.lit(""))
    parsed = records.select(
        *_other_columns(records),
        (age == OLDER).cast("int").alias("age_numeric"),
        (~age.isin(YOUNGER, OLDER)).alias("age_defaulted"),
        *(parse_number(F.col(column)).alias(column) for column in NUMBER_CELLS),
        *(null_if_empty(F.col(column)).alias(column) for column in CATEGORY_CELLS),
        parse_label(F.col("employed")).alias("label"),
    )
    drop_cause = (
        F.when(_any_null(CATEGORY_CELLS), "missing_category")
        .when(_any_null(NUMBER_CELLS), "missing_number")
        .when(F.col("label").isNull(), "bad_label")
    )
    validated = block_filter_pushdown(
        parsed.withColumn("drop_cause", drop_cause), "drop_cause"
    )
    return validated.withColumn("kept", F.col("drop_cause").isNull())


def encode_as_requests(records: DataFrame) -> DataFrame:
    """Replace the 15 raw columns with `label` and `features`, encoded as for a request.

    Missing values use the service's defaults. Records without a 0/1 label, or with non-numeric
    text in a numeric column, are dropped.
    """
    string_cols = {key: null_if_empty(F.col(key)) for key in REQUEST_KEYS}
    numeric_cols = {key: parse_request_number(string_cols[key]) for key in NUMBER_CELLS}
    parsed = records.withColumns(
        {**string_cols, **numeric_cols, "label": parse_label(F.col("employed"))}
    )
    validated = block_filter_pushdown(
        parsed.withColumn("_usable", ~_any_null([*NUMBER_CELLS, "label"])), "_usable"
    )
    features = build_request_vector().alias("features")
    return validated.filter("_usable").select(
        *_other_columns(records), features, "label"
    )


def count_classes(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `class_count`, `total_count` and the balanced `weight` per key and observed label.

    Both labels are counted in one aggregation, so on a stream a new row updates both weights.
    """
    counts = F.array(*(F.count_if(F.col("label") == value) for value in (0, 1)))
    return (
        labelled.groupBy(*keys)
        .agg(counts.alias("counts"), F.count("label").alias("total_count"))
        .select(
            *keys, F.posexplode("counts").alias("label", "class_count"), "total_count"
        )
        .filter(F.col("class_count") > 0)
        .withColumn("weight", class_weight(F.col("total_count"), F.col("class_count")))
    )


def check_fit(
    batches: DataFrame, prepared: DataFrame, key: str, max_bins: int
) -> DataFrame:
    """Add row counts, cardinalities and `fit_status` to each batch, based on its `prepared` rows."""
    valid_label = F.when(F.col("kept"), F.col("label"))
    value_counts = (
        prepared.select(key, valid_label.alias("label"), *CATEGORY_CELLS)
        .unpivot([key, "label"], list(CATEGORY_CELLS), "field", "value")
        .groupBy(key, "field", "value")
        .agg(
            F.count("*").alias("total_rows"),
            F.count("label").alias("kept_rows"),
            F.sum("label").alias("employed_rows"),
        )
    )
    # Unpivoting repeats every row once per field, so take the row counts from a single field.
    count_columns = ["total_rows", "kept_rows", "employed_rows"]
    field_filters = {column: F.col("field") == column for column in CATEGORY_CELLS}
    batch_stats = value_counts.groupBy(key).agg(
        *(
            F.sum(F.when(field_filters["gender"], F.col(name))).alias(name)
            for name in count_columns
        ),
        *(
            F.count(F.when(condition, F.col("value"))).alias(column)
            for column, condition in field_filters.items()
        ),
    )

    valid_count = F.col("kept_rows")
    employed_count = F.col("employed_rows")
    max_cardinality = F.greatest(*CATEGORY_CELLS)
    max_cardinality_field = F.coalesce(
        *(F.when(F.col(column) == max_cardinality, column) for column in CATEGORY_CELLS)
    )
    with_stats = batches.join(batch_stats, key, "left").fillna(
        0, [*count_columns, *CATEGORY_CELLS]
    )
    return with_stats.select(
        *batches.columns,
        *count_columns,
        (
            (employed_count > 0).cast("int")
            + (employed_count < valid_count).cast("int")
        ).alias("label_count"),
        F.when(max_cardinality > 0, max_cardinality_field).alias("widest_field"),
        max_cardinality.alias("widest_count"),
        fit_status(F.col("total_rows"), valid_count, max_cardinality, max_bins),
    )


def fit_status(
    total_count: Column, valid_count: Column, max_cardinality: Column, max_bins: int
) -> Column:
    """Return a batch's `status`: `empty`, `no_usable_rows`, `too_many_categories` or `ready`.

    A forest needs one bin per category of its highest-cardinality field, and cannot have more bins
    than training rows.
    """
    return (
        F.when(total_count == 0, "empty")
        .when(valid_count == 0, "no_usable_rows")
        .when(
            max_cardinality > F.least(valid_count, F.lit(max_bins)),
            "too_many_categories",
        )
        .otherwise("ready")
        .alias("status")
    )


def _other_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name not in CELLS]


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*(F.col(name).isNull() for name in columns))
