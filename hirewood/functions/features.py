"""Encoding rules for labels, weights and features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirewood.functions.cells import parse_number
from hirewood.schemas import NUMBER_CELLS, REQUEST_LAYOUT, FeatureLayout

# The two age group values used in records and requests.
YOUNGER, OLDER = "<35", ">35"

# Request flags that test for one category: (category, flag if equal, flag if the key is missing).
CATEGORICAL_FLAGS = {
    "age": (YOUNGER, 0, 0),
    "accessibility": ("Yes", 1, 0),
    "edlevel": ("Undergraduate", 0, 0),
    "gender": ("Man", 1, 1),
    "mentalhealth": ("Yes", 1, 0),
    "mainbranch": ("Dev", 1, 1),
}
FLAGS = tuple(
    name
    for name in REQUEST_LAYOUT.names
    if name in CATEGORICAL_FLAGS or name == "employment"
)
REQUEST_KEYS = (*FLAGS, *NUMBER_CELLS, "haveworkedwith")


def parse_label(employed: Column) -> Column:
    """Parse the training label as 0 or 1; return null for any other value."""
    value = parse_number(employed)
    return F.when(value == 1, 1).when(value == 0, 0)


def class_weight(total_count: Column, class_count: Column) -> Column:
    """Return the balanced row weight, which gives each of two classes half the total weight."""
    return total_count / (2 * class_count)


def encode_request_flags() -> dict[str, Column]:
    """The seven 0/1 request features, from a text column per key (null where it is absent)."""
    flags = {
        name: F.when(F.col(name).isNull(), if_missing)
        .when(F.col(name) == category, if_equal)
        .otherwise(1 - if_equal)
        for name, (category, if_equal, if_missing) in CATEGORICAL_FLAGS.items()
    }
    employment = F.col("employment")
    flags["employment"] = F.when(
        employment.isNull() | (parse_number(employment) == 1), 1
    ).otherwise(0)
    return {name: flags[name] for name in FLAGS}


def parse_request_number(text: Column) -> Column:
    """Parse a numeric request feature: 0 if missing, null if present but not numeric."""
    return F.when(text.isNull(), 0.0).otherwise(parse_number(text))


def build_request_vector() -> Column:
    """The twelve request features as an array, from a column per key.

    The four number columns must hold their `request_number`, the others text.
    """
    tools = F.coalesce("haveworkedwith", F.lit(""))
    separator_count = F.octet_length(tools) - F.octet_length(
        F.replace(tools, F.lit(";"))
    )
    numeric_features = {name: F.col(name) for name in NUMBER_CELLS}
    features = {
        **encode_request_flags(),
        **numeric_features,
        "tool_count": separator_count + 1,
    }
    return F.array(*(features[name].cast("double") for name in REQUEST_LAYOUT.names))


def pack_features(layout: FeatureLayout) -> Column:
    """Assemble the layout's feature columns into the `features` array."""
    return F.array(*(F.col(name).cast("double") for name in layout.names)).alias(
        "features"
    )


def unpack_features(layout: FeatureLayout) -> list[Column]:
    """Expand the `features` array into one column per feature in the layout."""
    return [
        F.col("features")[index].alias(name) for index, name in enumerate(layout.names)
    ]
