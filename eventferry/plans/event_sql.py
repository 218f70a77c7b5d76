"""DuckDB SQL fragments for parsing events, shared by the ``*_sql`` modules."""

_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9A-CEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.)"
# Hex-encoded UTF-8 patterns: a complete character, and the longest prefix of an incomplete one.
_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_SEQUENCE = (
    f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|.."
)

_TOKEN = r"""(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"''{}]+|."""


def decode_utf8(bytes_expr: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return rf"""coalesce(try(decode({bytes_expr})), url_decode(array_to_string(list_transform(
        regexp_extract_all(hex({bytes_expr}), '{_VALID_SEQUENCE}|{_INVALID_SEQUENCE}'),
        lambda unit: CASE WHEN regexp_full_match(unit, '{_VALID_SEQUENCE}')
            THEN regexp_replace(unit, '(..)', '%\1', 'g') ELSE '%EF%BF%BD' END), '')))"""


def json_member(json_expr: str, key: str) -> str:
    """Return SQL that extracts a JSON member, using the last occurrence of a duplicate key."""
    return f"""list_reverse(json_extract({json_expr}, '$.*'))[
        list_position(list_reverse(json_keys({json_expr})), '{key}')]"""


def text_member(json_expr: str, key: str) -> str:
    """Return SQL that extracts a JSON member as a string, regardless of its JSON type."""
    return f"json_extract_string({json_member(json_expr, key)}, '$')"


def int_member(json_expr: str, key: str) -> str:
    """Return SQL that extracts a JSON member if it is a 32-bit integer literal, otherwise null."""
    return f"try_cast(regexp_extract({json_member(json_expr, key)}, '^-?[0-9]+$') AS INTEGER)"


def parse_events(source: str, value_column: str) -> str:
    """Return a subquery of ``source`` plus the event parsed from its binary ``value_column``."""
    return rf"""(
    WITH texts AS (SELECT *, {decode_utf8(value_column)} AS text FROM {source}),
    tokenized AS (
        SELECT *,
            CASE WHEN NOT json_valid(text) THEN regexp_extract_all(text, '{_TOKEN}') END tokens
        FROM texts),
    closed AS (
        SELECT *, list_position(list_transform(tokens, lambda token, place: token = '}}'
            AND len(list_filter(tokens[:place], lambda other: other = '{{'))
                = len(list_filter(tokens[:place], lambda other: other = '}}'))), true) AS closing
        FROM tokenized),
    strict AS (
        SELECT *, CASE WHEN json_valid(text) THEN text ELSE array_to_string(list_transform(
            tokens[:closing], lambda token: CASE WHEN token LIKE '''%'''
                THEN '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
                ELSE token END), '') END AS leading_value
        FROM closed),
    documents AS (
        SELECT * EXCLUDE (tokens, closing, leading_value),
            CASE WHEN try(json_type(leading_value)) = 'OBJECT' THEN leading_value::JSON END document
        FROM strict),
    payloads AS (SELECT *, {json_member("document", "data")} AS payload FROM documents),
    lists AS (SELECT *, {json_member("payload", "devices")} AS list FROM payloads),
    elements AS (
        SELECT *, CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') END elements
        FROM lists)
    SELECT * EXCLUDE (payload, list),
        document IS NOT NULL AS readable,
        {text_member("document", "eventId")} AS event_id,
        {text_member("document", "eventOffset")} AS event_offset,
        {text_member("document", "eventPublisher")} AS event_publisher,
        CASE WHEN json_type(payload) = 'OBJECT' THEN struct_pack(devices := list_transform(
            elements, lambda element: CASE WHEN json_type(element) = 'OBJECT' THEN struct_pack(
                device_id := {text_member("element", "deviceId")},
                device_name := {text_member("element", "name")},
                age := {int_member("element", "age")}) END)) END AS event_data,
        {text_member("document", "eventTime")} AS event_time
    FROM elements)"""


def entries(events: str) -> str:
    """Return a subquery that explodes ``devices``, keeping one row for an event with no entries."""
    return f"""(
    SELECT *, unnest(event_data.devices[entry_index + 1]) FROM (
        SELECT *, unnest(CASE WHEN len(event_data.devices) > 0
            THEN range(len(event_data.devices)) ELSE [NULL] END)::INTEGER AS entry_index
        FROM {events}))"""


def extract_sightings(events: str) -> str:
    """Return a subquery of the ``entries`` with a non-null device ID."""
    return f"(SELECT * FROM {entries(events)} WHERE device_id IS NOT NULL)"


def filter_timestamped_events(events: str) -> str:
    """Return a subquery of the events with a valid event time, parsed into ``event_ts``."""
    return (
        f"(SELECT *, {VALID_TIME} AS event_ts FROM {events} WHERE event_ts IS NOT NULL)"
    )


def format_event_time(timestamp_expr: str) -> str:
    """Return SQL that formats a timestamp as an event time string."""
    return rf"regexp_replace(strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', '')"


VALID_TIME = r"""CASE WHEN event_time NOT LIKE '0000%' AND regexp_full_match(event_time,
    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
    THEN try_cast(event_time AS TIMESTAMP) END"""
COUNTER = "try_cast(regexp_extract(event_offset, '^[0-9]{1,18}$') AS BIGINT)"
ENTRY_COUNT = "len(event_data.devices)::INTEGER"
HEADER_COLUMNS = "event_id, event_offset, event_publisher, event_time"
HEADER_COLUMNS_WITH_COUNT = f"{HEADER_COLUMNS}, {ENTRY_COUNT} AS entry_count"
POSITION_COLUMNS = "record_partition, record_offset"
IS_EXPORTABLE = "(file_path LIKE '%.json' AND file_path NOT LIKE '%/%')"

DEVICE_RECORDS = "(SELECT * FROM topic_records WHERE topic = 'devices')"
COMMITTED_FILES = (
    "(SELECT * FROM landed_files SEMI JOIN sink_commits USING (file_path))"
)


def parse_line_events(files: str) -> str:
    """Return a subquery that parses each non-empty line of ``files`` as an event."""
    lines = rf"""(
    SELECT * EXCLUDE (pieces), unnest(pieces)::BLOB AS line,
        generate_subscripts(pieces, 1) AS line_number
    FROM (SELECT * EXCLUDE (file_content),
        list_filter(string_split(file_content::VARCHAR, '\x0A'), lambda piece: piece <> '') pieces
        FROM {files}))"""
    return parse_events(lines, "line")


ALL_EVENTS = parse_events("topic_records", "record_value")
TOPIC_EVENTS = parse_events(DEVICE_RECORDS, "record_value")
FOLDER_EVENTS = parse_line_events(COMMITTED_FILES)
