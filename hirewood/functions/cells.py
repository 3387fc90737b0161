"""Parse typed values from string cells. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
ZERO_PATTERN = r"\A *[+-]?0+(?:\.0+)?(?:[eE][+-]?[0-9]+)? *\z"

# Candidate column types, ordered from narrowest to widest.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def null_if_empty(cell: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(cell != "", cell)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string as a finite double. `NaN`, `1d` and `52,000` return null."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMERIC_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string such as `7`, `7.0` or `7e2`; null unless integral and within `data_type`."""
    # A decimal keeps all 19 digits of a bigint; the double rules out extreme exponents first.
    decimal_value = text.try_cast("decimal(38, 19)")
    is_integral = F.abs(parse_number(text)).between(1, 1e19) & (decimal_value % 1 == 0)
    return (
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
        .when(text.rlike(ZERO_PATTERN), F.lit(0).cast(data_type))
        .when(is_integral, decimal_value.try_cast(data_type))
    )


def narrowest_type_index(cell: Column) -> Column:
    """Return the `WIDENING_TYPES` index of the cell's narrowest type, or null if it is missing."""
    is_integer = cell.rlike(INTEGER_PATTERN)
    return (
        F.when(is_integer & cell.try_cast("int").isNotNull(), 0)
        .when(is_integer & cell.try_cast("bigint").isNotNull(), 1)
        .when((cell == "NaN") | parse_number(cell).isNotNull(), 2)
        .when(cell != "", 3)
    )
