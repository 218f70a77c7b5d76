"""Tests for the parsing rules. All malformed values are synthetic."""

import json
import random
from datetime import datetime

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, lit, struct, to_json

from eventferry.functions.fields import parse_counter, parse_event_time
from eventferry.functions.json_text import encode_json, starts_with_json_object
from eventferry.jobs.ingest import validate_records
from eventferry.jobs.redrive import repair_records
from eventferry.operators.decode import decode, parse_events, expand
from eventferry.operators.json_shapes import json_shape, shape_fields
from eventferry.schemas import EVENT_SCHEMA, WIRE_EVENT_SCHEMA
from tests.support import to_tuples


def make_event_json(devices):
    return f'{{"eventId":"e","data":{{"devices":{devices}}},"eventTime":"t"}}'


# Pairs of (record value, expected output line). The line is None if the value cannot be parsed.
CASES = [
    (
        make_event_json('[{"deviceId":1},{"deviceId":2}]'),
        make_event_json('[{"deviceId":"1"},{"deviceId":"2"}]'),
    ),
    (make_event_json("[]"), make_event_json("[]")),
    (make_event_json("[null]"), make_event_json("[null]")),
    (make_event_json('[{"age":"7","name":"a"}]'), make_event_json('[{"name":"a"}]')),
    (make_event_json('[{"age":7.5,"name":"a"}]'), make_event_json('[{"name":"a"}]')),
    (
        make_event_json('[{"age":3000000000},{"age":3}]'),
        make_event_json('[{},{"age":3}]'),
    ),
    (
        make_event_json('[{"age":{"years":[7]},"name":"a"}]'),
        make_event_json('[{"name":"a"}]'),
    ),
    (make_event_json('{"deviceId":1}'), '{"eventId":"e","data":{},"eventTime":"t"}'),
    ('{"data":7,"eventTime":"t"}', '{"eventTime":"t"}'),
    ('{"eventId":"e","x":1}', '{"eventId":"e"}'),
    ('{"EVENTID":"e"}', "{}"),
    ('{"eventId":{"a": 1}}', r'{"eventId":"{\"a\":1}"}'),
    ('{"eventOffset":1.50}', '{"eventOffset":"1.5"}'),
    ('{"eventId":"a","eventId":"b"}', '{"eventId":"b"}'),
    (
        make_event_json('[{"age":3,"age":"7"},{"age":"7","age":4}]'),
        make_event_json('[{},{"age":4}]'),
    ),
    (
        make_event_json(r'[{"age":3,"age":"3","name":"a\":"},null]'),
        make_event_json(r'[{"name":"a\":"},null]'),
    ),
    (
        make_event_json('[{"age":3}],"devices":"[{}]"'),
        '{"eventId":"e","data":{},"eventTime":"t"}',
    ),
    ('{"data":{"devices":[]},"data":7,"eventTime":"t"}', '{"eventTime":"t"}'),
    ("{'data':{'devices':[]},'data':'{}'}", "{}"),
    ("{'eventId':'e'}", '{"eventId":"e"}'),
    ('{"eventId":"a"}{"eventId":"b"}', '{"eventId":"a"}'),
    ('\n {\n "eventId" : "a"\n}', '{"eventId":"a"}'),
    (r'{"eventId":"정"}', '{"eventId":"정"}'),
    (b'{"eventId":"a\xff"}', '{"eventId":"a�"}'),
    ('{"_flagged_text":"{","eventId":"e"}', '{"eventId":"e"}'),
    ("{}", "{}"),
    ('{"eventId":"e","data":', None),
    ('{"eventId":"e","data":{"x":tru},"eventTime":"t"}', None),
    ('[{"eventId":"e"}]', None),
    ("not json", None),
    ("null", None),
    (" ", None),
    ("", None),
    (None, None),
]


def make_records_df(spark, values):
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return spark.createDataFrame(
        list(enumerate(encoded)), "number int, record_value binary"
    )


def test_each_value_decodes_to_one_line(spark):
    events_df = decode(
        make_records_df(spark, [value for value, _ in CASES]), keep=["number"]
    )
    lines_df = events_df.sort("number").select(to_json(struct(*EVENT_SCHEMA.names)))
    assert to_tuples(lines_df) == [(line or "{}",) for _, line in CASES]


def test_readable_flag_distinguishes_empty_object_from_malformed_value(spark):
    events_df = parse_events(
        make_records_df(spark, [value for value, _ in CASES]), keep=["number"]
    )
    assert [row.readable for row in events_df.sort("number").collect()] == [
        line is not None for _, line in CASES
    ]


def test_truncated_value_decodes_to_all_nulls(spark):
    full_json = make_event_json(
        '[{"deviceId":1,"age":"x","name":{"a":[1,2.5]}},null,{"age":7}]'
    )
    records_df = make_records_df(
        spark, [full_json[:length] for length in range(len(full_json))]
    )
    assert set(to_tuples(decode(records_df))) == {(None,) * 5}
    assert set(to_tuples(parse_events(records_df, ["event_id"]))) == {(False, None)}


def test_json_shape_preserves_validity_and_fields_of_corrupted_documents(spark):
    """Compare randomly corrupted synthetic documents with their JSON shapes."""
    original = r"""{"a1": "x\"2é:", 'b"' : ['y"3', -10.05e-2, 0, 170, {"c": "it's"}], "d": true}"""
    rng, documents = random.Random(3), [original]
    for _ in range(3000):
        position = rng.randrange(len(original))
        replacement = rng.choice(["", *"\"'\\:,{}[]019.e- \n"])
        documents.append(
            original[:position] + replacement + original[position + rng.randrange(3) :]
        )
    text = col("record_value").cast("string")
    records_df = make_records_df(spark, documents).sort("number")
    text_results, shape_results = (
        to_tuples(
            records_df.select(starts_with_json_object(json_col), shape_fields(json_col))
        )
        for json_col in (text, json_shape(text))
    )
    assert shape_results == text_results
    assert 500 < sum(readable for readable, _ in text_results) < 2500
    assert records_df.select(json_shape(text)).first()[0] == (
        """{"a1": "", 'b"' : ['', -1.01e-1, 0, 1, {"c": ""}], "d": true}"""
    )


def test_json_shape_preserves_types_of_large_numbers(spark):
    fields = shape_fields(json_shape(lit('{"a": 1e999, "b": %s}' % ("9" * 40))))
    assert to_tuples(spark.range(1).select(inline(fields))) == [
        ("a", "float"),
        ("b", "integer"),
    ]


def test_expand_flattens_one_level_and_preserves_column_order(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('data', struct(2), 'x', 3) AS data, 4 AS z"
    )
    assert expand(df, "data").dtypes == [
        ("a.b", "int"),
        ("data", "struct<col1:int>"),
        ("x", "int"),
        ("z", "int"),
    ]


def test_parse_event_time_requires_valid_timestamp_in_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00.000001",
        "9999-12-31 23:59:59.999999",
    ]
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 00:00:60",
        "2025-03-01",
    ]
    invalid += [
        "2025-03-01 00:00:00.250",
        "2025-03-01T00:00:00",
        "2025-03-01 00:00:00\n",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2025-13-01 00:00:00",
        "2025-3-1 0:0:0",
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "event_time string"
    )
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert dict(to_tuples(df.select("event_time", parse_event_time()))) == expected


def test_parse_counter_accepts_up_to_eighteen_ascii_digits(spark):
    expected = {"000114": 114, "0": 0, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["1" * 19, "-1", "+1", "1.0", " 1", "1\n", "٧", "", None])
    df = spark.createDataFrame([(text,) for text in expected], "event_offset string")
    assert dict(to_tuples(df.select("event_offset", parse_counter()))) == expected


texts = st.none() | st.text()
longs = st.none() | st.integers(-(2**63), 2**63 - 1)
ages = st.none() | st.integers(-(2**31), 2**31 - 1)
elements = st.none() | st.fixed_dictionaries(
    {"deviceId": longs, "name": texts, "age": ages}
)
wire_events = st.fixed_dictionaries(
    {
        "eventId": texts,
        "eventOffset": longs,
        "eventPublisher": texts,
        "data": st.none()
        | st.fixed_dictionaries({"devices": st.none() | st.lists(elements)}),
        "eventTime": texts,
    }
)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(wire_events, min_size=5, max_size=20))
def test_encode_decode_round_trip_casts_ids_and_offsets_to_strings(spark, events):
    df = spark.createDataFrame(events, WIRE_EVENT_SCHEMA).select(
        struct("*").alias("sent")
    )
    records_df = df.select(
        df.sent.cast(EVENT_SCHEMA), encode_json(df.sent).alias("record_value")
    )
    decoded = decode(records_df, keep=["sent", "record_value"]).collect()
    assert [json.loads(row.record_value) for row in decoded] == events
    assert [row[2:] for row in decoded] == [tuple(row.sent) for row in decoded]


def valid_event(members):
    return '{"eventId":"e","eventTime":"2025-03-08 10:00:00",%s}' % members


def test_validation_uses_last_duplicate_key_even_with_wrong_type(spark):
    duplicate_members = [
        '"data":{"devices":[{"deviceId":1,"age":3,"age":"7"}]}',
        '"data":{"devices":[{"deviceId":1}]},"data":7',
        '"data":{"devices":[{"deviceId":1}],"devices":"x"}',
        '"data":7,"data":{"devices":[{"deviceId":1}]}',
    ]
    validated_df = validate_records(
        make_records_df(spark, map(valid_event, duplicate_members))
    ).sort("number")
    verdicts = [row.verdict for row in validated_df.collect()]
    assert verdicts == ["bad_age", "no_device", "no_device", "ok"]


def test_repair_matches_keys_case_insensitively_only_when_exact_key_is_missing(spark):
    values = [
        '{"eventId":"good","EVENTID":"other","data":{"devices":[{"name":"a","Name":"b"}]}}',
        "{'EventId':'quoted','DATA':{'Devices':[{'NAME':'a','Name':'b'}]}}",
        '{"eventId":null,"EventId":"other","data":"{\\"devices\\":[{\\"name\\":\\"a\\"}]}"}',
        '{"eventId":{"NAME":1}}',
    ]
    records_df = make_records_df(spark, values).selectExpr(
        "0 AS record_partition", "number AS record_offset", "record_value"
    )
    repaired_df = decode(repair_records(records_df), keep=["record_offset"]).sort(
        "record_offset"
    )
    assert to_tuples(repaired_df.select("eventId", "data.devices.name")) == [
        ("good", ["a"]),
        ("quoted", ["b"]),
        (None, None),
        ('{"NAME":1}', None),
    ]
