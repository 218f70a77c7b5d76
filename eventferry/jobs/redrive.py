"""Reprocess quarantined records after repairing unambiguous formatting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DataType, StructType

from eventferry.functions.json_text import (
    encode_json,
    starts_with_json_object,
    blank_string_values,
)
from eventferry.jobs.ingest import VALID, land_json, validate_records
from eventferry.operators.decode import pushdown_barrier
from eventferry.schemas import POSITION_COLUMNS, TEXT, event_schema
from eventferry.streaming.control import DEFAULT_INTERVAL

ISO_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.(\d{1,6}))?Z?\z"
WHOLE_NUMBER_PATTERN = r"\A(-?\d+)(?:\.0+)?\z"


def repair_records(records: DataFrame) -> DataFrame:
    """Return each record's position and its value with formatting errors repaired.

    Normalizes wrongly cased field names, ISO 8601 timestamps in UTC or without a time zone, and
    integer ages written as strings or with a zero fraction. Missing values are not imputed, and a
    wrongly cased field is used only when the exact name is absent.
    """
    text = col("record_value").cast("string")
    parsed = _parse_case_insensitive(
        text, blank_string_values(text), event_schema(age_type=TEXT)
    )
    parsed_or_null = pushdown_barrier(when(starts_with_json_object(text), parsed))
    events = records.select(*POSITION_COLUMNS, parsed_or_null.alias("event"))
    devices = transform(
        "event.data.devices",
        lambda entry: entry.withField("age", _normalize_age(entry["age"])),
    )
    event = (
        col("event")
        .withField("eventTime", _normalize_timestamp(col("event.eventTime")))
        .withField("data.devices", devices)
    )
    return events.select(*POSITION_COLUMNS, encode_json(event).alias("record_value"))


def _parse_case_insensitive(
    text: Column, masked_text: Column, data_type: DataType
) -> Column:
    """Parse JSON recursively with case-insensitive field names, keeping leaf values as strings.

    ``masked_text`` is the same JSON with string values blanked, to distinguish objects from strings.
    """
    if isinstance(data_type, ArrayType):
        texts, masked_texts = (
            from_json(json_col, "array<string>") for json_col in (text, masked_text)
        )
        elements = zip_with(
            texts,
            masked_texts,
            lambda raw, masked: _parse_case_insensitive(
                raw, masked, data_type.elementType
            ),
        )
        has_non_object = exists(
            array_compact(masked_texts), lambda element: ~element.startswith("{")
        )
        return when(masked_text.startswith("[") & ~has_non_object, elements)
    if not isinstance(data_type, StructType):
        return text

    def build_struct(entries_pair: Column) -> Column:
        def parse_field(name: str, field_type: DataType) -> Column:
            return _parse_case_insensitive(
                _get_field_case_insensitive(entries_pair[0], name),
                _get_field_case_insensitive(entries_pair[1], name),
                field_type,
            ).alias(name)

        return struct(*(parse_field(field.name, field.dataType) for field in data_type))

    maps = (
        from_json(json_col, "map<string, string>") for json_col in (text, masked_text)
    )
    entries = array(*map(map_entries, maps))
    # Bind the entries to a lambda argument so they are parsed once rather than once per field.
    return when(
        masked_text.rlike(r"\A\s*\{"), transform(array(entries), build_struct)[0]
    )


def _get_field_case_insensitive(entries: Column, name: str) -> Column:
    """Return the last value keyed by ``name``, falling back to the last case-insensitive match."""
    case_insensitive_matches = F.filter(
        entries, lambda entry: entry["key"].rlike(rf"(?i)\A{name}\z")
    )
    exact_matches = F.filter(entries, lambda entry: entry["key"] == name)
    return try_element_at(concat(case_insensitive_matches, exact_matches), lit(-1))[
        "value"
    ]


def _normalize_timestamp(text: Column) -> Column:
    padded = rpad(regexp_replace(text, ISO_TIME_PATTERN, "$1 $2.$3"), 26, "0")
    return when(
        text.rlike(ISO_TIME_PATTERN), replace(padded, lit(".000000"))
    ).otherwise(text)


def _normalize_age(text: Column) -> Column:
    """Cast whole-number ages to int. Other values stay strings, so they fail validation again."""
    number = regexp_extract(text, WHOLE_NUMBER_PATTERN, 1).try_cast("int")
    return coalesce(number.cast("variant"), text.cast("variant"))


def start_redrive(
    quarantined_df: DataFrame,
    landing_path: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write each record that is valid after ``repair_records`` exactly once, with its position.

    ``quarantined_df`` streams from the quarantine, which retains every record's original bytes.
    """
    valid_df = validate_records(repair_records(quarantined_df)).filter(
        col("verdict") == VALID
    )
    return land_json(
        valid_df.select(*POSITION_COLUMNS, "event.*"),
        landing_path,
        checkpoint,
        trigger=trigger,
    )
