"""Column expressions for the nested event envelope that producers use to send device readings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, regexp_replace, struct, when

# Producer defaults: the publisher name (also the record key) and the initial counter value.
DEFAULT_PUBLISHER = "device"
FIRST_COUNTER = 100

PLAIN_NUMBER_PATTERN = r"\A(?:0|[1-9][0-9]{0,17})\z"


def deterministic_uuid(namespace: str, key: Column) -> Column:
    """Derive a lowercase UUID in version 4 format from the MD5 of ``namespace:key``.

    Unlike a random UUID, the ID is stable across task retries and reruns.
    """
    digest = md5(concat(lit(f"{namespace}:"), key.cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )


def build_device_entry(device_id: Column, name: Column, age: Column) -> Column:
    """Build one element of the envelope's ``devices`` array."""
    return struct(device_id.alias("deviceId"), name.alias("name"), age.alias("age"))


def build_payload(devices: Column) -> Column:
    """Wrap an array of device entries in the ``data`` struct."""
    return struct(devices.alias("devices"))


def build_envelope(
    event_id: Column,
    counter: Column,
    publisher: Column,
    payload: Column,
    event_time: Column,
) -> Column:
    """Build an event struct with the field names and order of the JSON wire format."""
    return struct(
        event_id.alias("eventId"),
        counter.alias("eventOffset"),
        publisher.alias("eventPublisher"),
        payload.alias("data"),
        event_time.alias("eventTime"),
    )


def to_json_number_or_string(text: Column) -> Column:
    """Return a variant that serializes as a JSON number if ``text`` round-trips, else a string."""
    number = text.try_cast("bigint").cast("variant")
    return when(text.rlike(PLAIN_NUMBER_PATTERN), number).otherwise(
        text.cast("variant")
    )
