"""Strict JSON parsing with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.functions.text import matches

_STRING_LEADING_BRACKET_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def build_string_struct_schema(fields: Iterable[str], **nested: str) -> str:
    """Build a DDL struct schema in which every field is a string unless ``nested`` specifies its type."""
    types = dict.fromkeys(fields, "string") | nested
    return (
        "struct<"
        + ", ".join(f"`{field}`: {data_type}" for field, data_type in types.items())
        + ">"
    )


def with_parsed_json(
    rows: DataFrame, text: str, fields: Sequence[str], name: str, **nested: str
) -> DataFrame:
    """Parse the given JSON fields into a struct column, which is null unless the entire text is one valid object.

    Fields are read as strings, so a type mismatch in one does not affect the others. See
    ``build_string_struct_schema`` for ``nested``, and ``scalar`` for fields that must not be objects or arrays.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    a trailing sentinel and accepted only if the sentinel parses as the second element. The sentinel is a hash of the
    text, so the input cannot spoof it. Passing the array through a generator stops downstream filters re-parsing it.
    """
    schema = literal(f"array<{build_string_struct_schema(fields, **nested)}>")
    sentinel = f"string(xxhash64({text}))"
    sentinel_field = next(field for field in fields if field not in nested)
    parse_expr = f"""from_json(concat('[', {text}, ',{{"{sentinel_field}":"', {sentinel}, '"}}]'), {schema}, {_STRICT_JSON_OPTIONS})"""
    parsed = rows.selectExpr("*", f"explode(array({parse_expr})) AS _values")
    return parsed.selectExpr(
        "* EXCEPT (_values)",
        f"IF(get(_values, 1).{sentinel_field} = {sentinel}, _values[0], NULL) AS {name}",
    )


def scalar(field: str, text: str, path: str) -> str:
    """Return a SQL expression for ``field`` that is null if its JSON value is an object or an array.

    ``field`` was read as a string from ``path`` in the JSON ``text``. A JSON string can also start with a bracket,
    so the value is re-parsed to check its type, but only in the rare documents that contain such a string.
    """
    type_expr = f"schema_of_variant(try_variant_get(try_parse_json({text}), {path}))"
    is_string = (
        f"{matches(text, _STRING_LEADING_BRACKET_PATTERN)} AND {type_expr} = 'STRING'"
    )
    return f"IF(ascii({field}) IN (ascii('{{'), ascii('[')), IF({is_string}, {field}, NULL), {field})"
