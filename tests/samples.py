"""Synthetic test data, including deliberately corrupted values and files."""

import hashlib
import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2025, 3, 8)

_TEXT = pa.string()
_BYTES = pa.binary()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_DEVICE_TYPE = pa.struct({"device_id": _TEXT, "device_name": _TEXT, "age": pa.int32()})
TABLE_SCHEMAS = {
    "topic_records": {
        "record_offset": _LONG,
        "record_partition": _LONG,
        "topic": _TEXT,
        "record_key": _BYTES,
        "record_value": _BYTES,
        "record_timestamp": _TIME,
        "timestamp_type": pa.int32(),
    },
    "device_readings": {
        "reading_id": _LONG,
        "device_id": _LONG,
        "device_name": _TEXT,
        "age": pa.int32(),
        "reading_time": _TIME,
    },
    "landed_events": {
        "event_id": _TEXT,
        "event_offset": _TEXT,
        "event_publisher": _TEXT,
        "event_data": pa.struct({"devices": pa.list_(_DEVICE_TYPE)}),
        "event_time": _TEXT,
    },
    "landed_files": {
        "file_path": _TEXT,
        "modified_at": _TIME,
        "size_bytes": _LONG,
        "file_content": _BYTES,
    },
    "sink_commits": {
        "file_path": _TEXT,
        "batch_id": _LONG,
        "size_bytes": _LONG,
        "committed_at": _TIME,
    },
    "stored_objects": {
        "object_name": _TEXT,
        "container": _TEXT,
        "size_bytes": _LONG,
        "etag": _TEXT,
        "uploaded_at": _TIME,
    },
    "checkpoint_offsets": {
        "batch_id": _LONG,
        "topic": _TEXT,
        "record_partition": _LONG,
        "end_offset": _LONG,
        "planned_at": _TIME,
        "committed_at": _TIME,
    },
    "exported_objects": {
        "object_id": _LONG,
        "object_name": _TEXT,
        "uploaded_at": _TIME,
        "size_bytes": _LONG,
        "etag": _TEXT,
        "object_content": _BYTES,
    },
    "events": {
        "event_id": _LONG,
        "ts": _TIME,
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": pa.float64(),
        "props": _TEXT,
    },
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " a",
    "A",
    "a",
    'q"u\\o',
    "two\nlines\r",
    "정",
    "ｔ",
    "😀",
    "null",
    "{}",
]
EDGE_CASE_IDS = [
    None,
    "",
    "7",
    "07",
    "0",
    "-1",
    "sn-1",
    "1" * 18,
    "1" * 19,
    "7\n",
    "٧",
    "ｔ",
    "😀",
]
EDGE_CASE_AGES = [None, 0, -1, 7, 7, 2**31 - 1, -(2**31)]
EDGE_CASE_TIMES = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-08 24:00:00",
    "2025-03-08 10:00:60",
    "2025-03-08T10:00:00",
    "2025-03-08 10:00:00.250",
    "2025-03-08 10:00:00\n",
    " 2025-03-08 10:00:00",
    "0000-01-01 00:00:00",
    "0001-01-02 00:00:00.000001",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59.999999",
    "2025-03-09 02:30:00.120000",
    "9999-12-30 23:59:59.999999",
]
MALFORMED_VALUES = [
    b"",
    b" ",
    b"null",
    b"{}",
    b"7",
    b"plain text",
    b'[{"eventId":"e1"}]',
    b'{"eventId":"e1","data":{"devices":',
    b'{"eventId":"e1","data":{"devices"',
    b'{"eventId":"e1","data":{"x":tru},"eventTime":"t"}',
    b'\xef\xbb\xbf{"eventId":"e1"}',
    b'{"EVENTID":"e1"}',
    b' \t{"eventId":"e2"}{"eventId":"tail"}',
    b'{"eventId":"e3"}\r',
    b"{'eventId':'it \"is\"','data':{'devices':[{'deviceId':7,'age':7}]}}",
    b'{"eventId":"draft","eventId":"e4","x":1,"x":{"y.z":[[1.0],[],{"":-2e3,"n1":"\\":9"}]}}',
    b'{"eventId":"k\xffl\xe2\x82","eventOffset":1.5,"eventPublisher":{"a": [1, true]}}',
    b'{"eventId":true,"data":[],"big":123456789012345678901234567890}',
    b'{"eventId":"e5","data":{"devices":{"deviceId":1}},"eventTime":"2025-03-08 10:00:00"}',
]


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = TABLE_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_event_value(
    event_id: str | None,
    time: datetime | str | None = None,
    devices: Iterable = (),
    **fields,
) -> bytes:
    """Build a JSON-encoded record value. ``devices`` accepts device IDs or full device dicts."""
    elements = [
        entry if isinstance(entry, dict) else {"deviceId": entry} for entry in devices
    ]
    event = {
        "eventId": event_id,
        "eventTime": time and str(time),
        "data": {"devices": elements},
    }
    return json.dumps(event | fields).encode()


def record(
    offset: int,
    value: bytes | None,
    time: datetime = START,
    *,
    partition: int = 0,
    key: bytes | None = b"device",
    topic: str = "devices",
) -> tuple:
    return offset, partition, topic, key, value, time, 0


def landed_file(path: str, content: bytes, time: datetime = START) -> tuple:
    return path, time, len(content), content


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write a small dataset with many ties, nulls, boundary times, hot keys and corrupt bytes."""
    rng = random.Random(seed)
    files = _generate_files(rng)
    tables = {
        "topic_records": _generate_topic_records(rng),
        "device_readings": _generate_readings(rng),
        "landed_events": _generate_archive(rng),
        "landed_files": files,
        "sink_commits": _generate_commits(rng, files),
        "stored_objects": _generate_objects(rng, files),
        "checkpoint_offsets": _generate_offset_log(rng),
        "events": _generate_arbitrary_rows(rng),
    }
    exported = _generate_exported_data(rng, files, tables["landed_events"])
    return write_dataset(folder, **tables, exported_objects=exported)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.25 else default


def _random_boundary_time(rng: random.Random, time: datetime) -> datetime:
    """Return a timestamp at, or one microsecond from, a time threshold used by the jobs."""
    minutes = rng.choice([0, 0, 0, 0.5, 5, 10, 15, 120, 360, 1440, -1440])
    return time - timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1, -1]))


def _random_timestamp(rng: random.Random, first_day: datetime, days: int) -> datetime:
    hours = rng.randrange(days) * 24 + rng.choice([0, 0, 2, 7, 13, 22])
    return first_day + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 0, 1, -1, 120_000])
    )


def _generate_archived_event(rng: random.Random, time: datetime, devices: int) -> tuple:
    site = rng.randrange(devices)

    def generate_device() -> dict | None:
        device_id = (
            str(site + rng.randrange(2)) if site % 5 else rng.choice(EDGE_CASE_IDS)
        )
        fields = (
            device_id,
            _maybe_edge_case(rng, "a", EDGE_CASE_TEXTS),
            _maybe_edge_case(rng, 7, EDGE_CASE_AGES),
        )
        return None if rng.random() < 0.05 else dict(zip(_DEVICE_TYPE.names, fields))

    data = {"devices": [generate_device() for _ in range(rng.choice([1, 1, 1, 2, 4]))]}
    return (
        _maybe_edge_case(
            rng, f"e{rng.randrange(400)}", [None, "", "hot", "hot", "HOT", "hot "]
        ),
        _maybe_edge_case(rng, str(rng.randrange(97, 108)), EDGE_CASE_IDS),
        _maybe_edge_case(
            rng, f"gw{site // 4}", EDGE_CASE_TEXTS if site < 8 else [None]
        ),
        _maybe_edge_case(
            rng, data, [data, data, None, {"devices": None}, {"devices": []}]
        ),
        _maybe_edge_case(rng, str(_random_boundary_time(rng, time)), EDGE_CASE_TIMES),
    )


def _generate_record_value(rng: random.Random, time: datetime) -> bytes:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_VALUES)
    event_id, counter, publisher, data, event_time = _generate_archived_event(
        rng, time, devices=40
    )
    if data and data["devices"]:
        data = {
            "devices": [
                entry and _to_wire_entry(rng, entry) for entry in data["devices"]
            ]
        }
    event = {"eventId": event_id, "eventOffset": counter, "eventPublisher": publisher}
    event |= {
        "data": data,
        "eventTime": event_time,
        "firmware": rng.choice([None, "2.3", 2.5]),
    }
    return json.dumps(event, ensure_ascii=rng.random() < 0.5).encode()


def _to_wire_entry(rng: random.Random, entry: dict) -> dict:
    return {
        "deviceId": _maybe_edge_case(rng, entry["device_id"], [3]),
        "name": entry["device_name"],
        "age": _maybe_edge_case(
            rng, entry["age"], ["7", 7.5, 7.0, 3_000_000_000, True, [7], None]
        ),
        "battery": rng.choice([None, 80, "low"]),
    }


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    partitions = [("devices", 0)] * 3 + [
        ("devices", 1),
        ("devices", 2),
        ("devices", 40),
    ]
    partitions += [("Devices", 0), ("devices-staging", 1)]
    next_offset = dict.fromkeys(partitions, 0)
    rows = []
    for time in sorted(_random_timestamp(rng, START, 14) for _ in range(600)):
        topic, partition = topic_partition = rng.choice(partitions)
        next_offset[topic_partition] += _maybe_edge_case(rng, 1, [1, 2, 5, 2**18])
        is_duplicate = rows and rng.random() < 0.1
        value = (
            rng.choice(rows)[4] if is_duplicate else _generate_record_value(rng, time)
        )
        key = _maybe_edge_case(
            rng, b"device", [None, b"", b"\xff", b"\x7f", b"gw1", b"GW1", b"gw2"]
        )
        timestamp = _maybe_edge_case(rng, time, [time, time - timedelta(hours=30)])
        value = None if rng.random() < 0.05 else value
        offset = next_offset[topic_partition]
        rows.append(
            record(offset, value, timestamp, partition=partition, key=key, topic=topic)
        )
    rows.append(record(2**40, make_event_value("same"), partition=2))
    rng.shuffle(rows)
    last_day = START + timedelta(days=13, hours=23)
    tombstones = enumerate([b"gw1", b"gw2", b""], 2**39)
    return rows + [
        record(offset, None, last_day, partition=2, key=key)
        for offset, key in tombstones
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    hot_timestamps = [
        None,
        START,
        datetime(2025, 3, 9, 2, 30, 29, 999_999),
        datetime(2025, 3, 15),
    ]
    rows = [
        (
            reading_id,
            _maybe_edge_case(rng, rng.randrange(300), [None, 5, 5, -1, 2**63 - 1]),
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(EDGE_CASE_AGES),
            rng.choice([*hot_timestamps, _random_timestamp(rng, START, 14)]),
        )
        for reading_id in rng.sample(range(-10, 5000), 600)
    ]
    return rows + rows[:20] + rows[:1] * 200


def _generate_archive(rng: random.Random) -> list[tuple]:
    rows = [
        _generate_archived_event(
            rng, _random_timestamp(rng, datetime(2025, 2, 1), 29), 30
        )
        for _ in range(150)
    ]
    rows += [
        _generate_archived_event(
            rng, _random_timestamp(rng, datetime(2025, 2, 1), 29), 200
        )
        for _ in range(150)
    ]
    unchanged = ("same", None, None, {"devices": []}, None)
    return [*rows, *rows[:30], unchanged, unchanged, *[(None,) * 5] * 3]


def _generate_files(rng: random.Random) -> list[tuple]:
    paths = [f"part-{index}.json" for index in range(40)]
    paths += [f".part-{index}.json.crc" for index in range(0, 44, 2)]
    paths += [
        "_a.json",
        ".a.json",
        "사본 [1].json",
        "a%20+#.json",
        "a:b*.json",
        "A.JSON",
    ]
    paths += [
        "a.json.gz",
        "old/a.json",
        "old/.part-2.json.crc",
        "_temporary/0/a.json",
        "notes.txt",
    ]
    files = []
    for path in paths:
        time = _random_timestamp(rng, datetime(2025, 3, 1), 7)
        lines = [
            _generate_record_value(rng, time) for _ in range(rng.choice([0, 1, 3, 12]))
        ]
        content = b"\n".join(lines) + rng.choice([b"", b"\n", b"\n", b"\n\n"])
        is_duplicate = files and rng.random() < 0.3
        files.append(
            landed_file(
                path, rng.choice(files[:5])[3] if is_duplicate else content, time
            )
        )
    return files


def _generate_commits(rng: random.Random, files: list[tuple]) -> list[tuple]:
    rows = [
        (path, rng.randrange(50), size + (rng.random() < 0.1), time)
        for path, time, size, _ in [*files, landed_file("gone.json", b"{}")]
        if rng.random() < 0.7 or path == "gone.json"
    ]
    return rows + rows[:5] + rows[:1] * 20


def _generate_objects(rng: random.Random, files: list[tuple]) -> list[tuple]:
    return [
        (
            path,
            container,
            size + (rng.random() < 0.1),
            _maybe_edge_case(rng, hashlib.md5(content).hexdigest(), [None, "0" * 32]),
            time + (time - _random_boundary_time(rng, time)),
        )
        for path, time, size, content in [
            *files,
            landed_file("only-stored.json", b"{}"),
        ]
        for container in ("landing", "landing-backup")
        if rng.random() < 0.7
    ]


def _generate_exported_data(
    rng: random.Random, files: list[tuple], archive: list[tuple]
) -> list[tuple]:
    """Build objects from landed files and most archived events, with duplicates and corruption."""

    def serialize_event(event: tuple) -> bytes:
        names = ["eventId", "eventOffset", "eventPublisher", "data", "eventTime"]
        text = json.dumps(dict(zip(names, event)))
        return (
            text.replace('"device_id"', '"deviceId"')
            .replace('"device_name"', '"name"')
            .encode()
        )

    contents = [content for *_, content in files]
    contents += [
        b"\n".join(map(serialize_event, rng.sample(archive, 25))) for _ in range(40)
    ]
    return [
        (
            object_id,
            f"part-{object_id % 50}.json",
            START + timedelta(hours=rng.randrange(4)),
            len(content) + (rng.random() < 0.05),
            _maybe_edge_case(
                rng,
                etag := hashlib.md5(content).hexdigest(),
                [etag, etag, None, "0" * 32],
            ),
            None if rng.random() < 0.05 else content,
        )
        for object_id, content in zip(rng.sample(range(1000), len(contents)), contents)
    ]


def _generate_offset_log(rng: random.Random) -> list[tuple]:
    """Generate a log with stalled or regressing end offsets and missing partitions or commits."""
    rows = []
    for batch_id in (3, 4, 5, 7, 8, 9, 12):
        for topic, partition in [
            ("devices", 0),
            ("devices", 1),
            ("devices", 9),
            ("Devices", 0),
        ]:
            if rng.random() < 0.85 and (batch_id, topic) != (3, "Devices"):
                planned_at = START + timedelta(days=batch_id, seconds=partition)
                committed_at = planned_at + timedelta(seconds=rng.randrange(9))
                is_committed = batch_id < 12 and rng.random() < 0.9
                end_offset = (batch_id // 3 - rng.randrange(2)) * 2**18 + rng.choice(
                    [5, 5, 30]
                )
                times = planned_at, committed_at if is_committed else None
                rows.append((batch_id, topic, partition, end_offset, *times))
    return rows


def _generate_arbitrary_rows(rng: random.Random) -> list[tuple]:
    values = [None, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308]
    values += map(float, ("nan", "inf", "-inf"))
    times = [None, START, datetime(2025, 3, 9, 2, 30, 0, 1)]
    times += [datetime(1, 1, 2), datetime(1582, 10, 10)]
    choices = [
        [1, 2],
        times,
        [None, 5, -(2**63)],
        EDGE_CASE_TEXTS,
        values,
        ['{"k": 1}', *EDGE_CASE_TEXTS],
    ]
    return [tuple(map(rng.choice, choices)) for _ in range(100)]
