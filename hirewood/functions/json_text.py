"""Strict (RFC 8259) JSON parsing with `from_json`.

`from_json` ignores trailing content after the first value, and reads `1` and `"1"` as the same
string. Inserting a space after every quote solves both. It does not change whether the JSON is
valid, but prefixes every key and string with a marker:

- a value is a string if and only if it starts with the marker;
- the text is parsed as the array `[text, sentinel]`. The sentinel has no marker, so no input can
  spoof it, and the array parses intact only if the text is exactly one complete JSON value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNESCAPED = r'[^"\\\x00-\x1f]*+'
STRING_PATTERN = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'

_STRING_MARKER = " "
_UNLIMITED = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}


def parse_validated_json(text: Column, schema: str) -> Column:
    """Parse text that is known to be valid JSON."""
    return F.from_json(text, schema, _PARSER_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value, of any type."""
    parsed = _parse_with_sentinel(text, '"end"', "string")
    # Bind the result to a lambda argument so the parse runs once, however often it is referenced.
    return F.exists(
        F.array(parsed), lambda x: _is_fully_parsed(x, F.get(x["items"], 1))
    )


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys from `text`. The result must be read with `object_members`."""
    # A JSON null would look like a missing member. As `false` it is present and matches nothing.
    nulls_replaced = F.when(
        text.contains("null"), F.regexp_replace(text, r"(:\s*)null", "$1false")
    )
    return _parse_with_sentinel(
        F.coalesce(nulls_replaced, text),
        '{"end":"end"}',
        _object_type(keys, _STRING_MARKER),
    )


def object_members(parsed: Column, keys: Sequence[str]) -> Column:
    """Return a struct of the members for `keys`; null unless the text was exactly one JSON object.

    Missing members are null and strings keep their marker. Other values are compact JSON text in
    which every string has the marker.
    """
    members = F.get(parsed["items"], 0)
    sentinel = F.get(parsed["items"], 1)
    return F.when(
        _is_fully_parsed(parsed, sentinel["end"]), members.cast(_object_type(keys))
    )


def is_string(member: Column) -> Column:
    return member.startswith(_STRING_MARKER)


def is_list(member: Column) -> Column:
    return member.startswith("[")


def member_text(member: Column) -> Column:
    """Strip the member's leading marker, for comparison with text that contains no quotes."""
    return F.when(is_string(member), F.substr(member, F.lit(2))).otherwise(member)


def list_members(member: Column) -> Column:
    """Return the elements of a JSON array, encoded like object members; null for other types."""
    return F.when(is_list(member), parse_validated_json(member, "array<string>"))


def _object_type(keys: Sequence[str], prefix: str = "") -> str:
    fields = "".join(f"`{prefix}{key}`: string, " for key in keys)
    return f"struct<{fields}end: string>"


def _parse_with_sentinel(text: Column, sentinel: str, item_type: str) -> Column:
    marked = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_MARKER}'))
    envelope = F.concat(F.lit('{"items":['), marked, F.lit(f",{sentinel}]}}"))
    return F.from_json(
        envelope, f"items array<{item_type}>, corrupt string", _PARSER_OPTIONS
    )


def _is_fully_parsed(parsed: Column, sentinel: Column) -> Column:
    return (
        parsed["corrupt"].isNull()
        & (F.size(parsed["items"]) == 2)
        & sentinel.eqNullSafe("end")
    )
