"""Infer field paths and types from JSON documents with an unknown schema.

Documents differ in their values but share a small number of structures, or *shapes*. Jobs normalize
each document to its shape and group by it, so only distinct shapes are parsed and traversed.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    get_json_object,
    lit,
    regexp_replace,
    when,
)

from eventferry.functions.json_text import starts_with_json_object

_ESCAPE = r'\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}'
_QUOTED = "|".join(rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "\"'")
_WELL_FORMED = "|".join(
    rf"({quote})(?:[^{quote}\\\x00-\x1f]++|{_ESCAPE})*+({quote})" for quote in "\"'"
)
# Both patterns anchor to the end of the previous match, so they stop at the first malformed string.
_NEXT_STRING_VALUE = rf"""\G((?:[^"']++|(?:{_QUOTED})\s*+:)*+)(?:{_WELL_FORMED})"""
_NEXT_DIGITS = rf"""\G((?:[^"'1-9]++|{_QUOTED})*+)[1-9][0-9]*+"""


def json_shape(text: Column) -> Column:
    """Normalize JSON by emptying string values and replacing numbers' significant digits with 1.

    The result has the same paths and types as ``text``, and parses if and only if ``text`` does.
    """
    without_strings = regexp_replace(text, _NEXT_STRING_VALUE, "$1$2$3$4$5")
    return regexp_replace(without_strings, _NEXT_DIGITS, r"$1\1")


def shape_fields(shape: Column) -> Column:
    """Return the distinct ``(field_path, json_type)`` of fields and array elements at any depth.

    Only the leading JSON object is inspected. A malformed shape yields an empty array.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        type(None): "null",
    }

    def extract_fields(document: str) -> list[tuple[str, str]]:
        fields = set()
        stack = list(json.loads(document).items())
        while stack:
            path, value = stack.pop()
            fields.add((path, type_names[type(value)]))
            if isinstance(value, dict):
                stack.extend(
                    (f"{path}.{name}", member) for name, member in value.items()
                )
            elif isinstance(value, list):
                stack.extend((f"{path}[]", element) for element in value)
        return sorted(fields)

    @arrow_udf("array<struct<field_path: string, json_type: string>>")
    def extract_fields_udf(shapes: pa.Array) -> pa.Array:
        field_type = pa.struct({"field_path": pa.string(), "json_type": pa.string()})
        return pa.array(map(extract_fields, shapes.to_pylist()), pa.list_(field_type))

    strict_json = when(starts_with_json_object(shape), get_json_object(shape, "$"))
    return extract_fields_udf(coalesce(strict_json, lit("{}")))
