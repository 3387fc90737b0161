"""Column expressions to parse and format strict CSV records with any number of cells.

A cell is either free of quotes, commas and line breaks, or wrapped in quotes with inner quotes
doubled. `from_csv` is unsuitable: it needs a fixed column count and repairs malformed records.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_UNQUOTED_RECORD_PATTERN = r'\A[^"\r\n]*+\z'


def is_valid_record(text: Column) -> Column:
    """Check whether the text is exactly one well-formed CSV record."""
    return text.rlike(_RECORD_PATTERN)


def split_record(record: Column) -> Column:
    """Split a record into unquoted cells, or return null if it is malformed."""
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    return F.when(record.rlike(_UNQUOTED_RECORD_PATTERN), F.split(record, ",")).when(
        is_valid_record(record), F.transform(cells, _unquote)
    )


def join_record(cells: Iterable[Column]) -> Column:
    """Join cells into a CSV record, quoting only where needed. Nulls become empty cells."""
    return F.array_join(F.array(*map(_quote, cells)), ",", "")


def _unquote(cell: Column) -> Column:
    content = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)
