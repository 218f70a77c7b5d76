"""Column expressions for parsing and serializing JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

# Spark's default formats would truncate timestamps to milliseconds.
TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_CORRUPT_RECORD_FIELD = StructField("_flagged_text", StringType())
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}
_CHECKED_TYPES = (StructType, ArrayType, IntegralType)

# Match the rest of a string literal after an opening double or single quote.
_DOUBLE, _SINGLE = (rf"(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "\"'")
# Match a key and its colon (group 1), or a string value (opening quote in group 2 or 3).
_JSON_STRING_PATTERN = rf"""((?:"{_DOUBLE}|'{_SINGLE})\s*:)|("){_DOUBLE}|('){_SINGLE}"""


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def starts_with_json_object(text: Column) -> Column:
    """Check whether ``text`` starts with a complete JSON object. The result is never null."""
    parsed = from_json(text, StructType([_CORRUPT_RECORD_FIELD]), _PERMISSIVE_OPTIONS)
    return parsed.eqNullSafe(
        struct(lit(None).cast("string").alias(_CORRUPT_RECORD_FIELD.name))
    )


def parse_json_permissive(text: Column, schema: StructType) -> Column:
    """Parse ``text`` against ``schema``, flagging corrupt records for ``null_if_malformed``."""
    return from_json(
        text, StructType([*schema, _CORRUPT_RECORD_FIELD]), _PERMISSIVE_OPTIONS
    )


def null_if_malformed(parsed: Column, schema: StructType) -> Column:
    """Return the fields from ``parse_json_permissive``, or null if the JSON is malformed.

    A type mismatch nulls only the affected field. Spark's parser can retain the leading fields of
    a truncated document, or an earlier value of a duplicate key whose last value is mistyped, so
    the few records it flags as corrupt are revalidated. Valid records are parsed only once.
    """
    corrupt_record = parsed[_CORRUPT_RECORD_FIELD.name]
    return when(
        corrupt_record.isNull(), parsed.dropFields(_CORRUPT_RECORD_FIELD.name)
    ).when(
        starts_with_json_object(corrupt_record),
        _nullify_mistyped_fields(parsed, blank_string_values(corrupt_record), schema),
    )


def blank_string_values(text: Column) -> Column:
    """Empty all JSON string values, so a value's type is still identifiable when read as text."""
    return regexp_replace(text, _JSON_STRING_PATTERN, "$1$2$2$3$3")


def _nullify_mistyped_fields(
    value: Column, blanked_json: Column, schema: StructType
) -> Column:
    """Null out struct fields whose last value in ``blanked_json`` has the wrong type."""
    field_types = {
        f.name: f.dataType for f in schema if isinstance(f.dataType, _CHECKED_TYPES)
    }
    last_values = from_json(
        blanked_json,
        StructType([StructField(name, StringType()) for name in field_types]),
    )
    validated = {
        name: _null_if_type_mismatch(value[name], last_values[name], dtype)
        for name, dtype in field_types.items()
    }
    return struct(
        *(validated.get(name, value[name]).alias(name) for name in schema.names)
    )


def _null_if_type_mismatch(
    value: Column, blanked_json: Column, dtype: DataType
) -> Column:
    if isinstance(dtype, StructType):
        is_object = blanked_json.startswith("{") & value.isNotNull()
        return when(is_object, _nullify_mistyped_fields(value, blanked_json, dtype))
    if isinstance(dtype, ArrayType):
        elements = from_json(blanked_json, "array<string>")
        element_type = dtype.elementType
        validated = zip_with(
            value,
            elements,
            lambda x, text: _null_if_type_mismatch(x, text, element_type),
        )
        return when(blanked_json.startswith("["), validated)
    if isinstance(dtype, IntegralType):
        return when(blanked_json.try_cast(dtype).isNotNull(), value)
    return value


def encode_json(value: Column) -> Column:
    """Serialize a struct to compact UTF-8 JSON bytes, including null fields."""
    return to_json(value, {"ignoreNullFields": "false", **TIMESTAMP_FORMATS}).cast(
        "binary"
    )
