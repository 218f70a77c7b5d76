"""Tests for landing folder compaction, archive loads and merges, erasure and restore."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from eventferry.jobs.archive import Archive
from eventferry.jobs.compaction import compact
from eventferry.jobs.erasure import find_deleted_publishers, erase_from_files
from eventferry.jobs.restore import RestoredEvents
from eventferry.schemas import EVENT_COLUMNS
from eventferry.sources.dataset import Dataset
from eventferry.sources.files import list_folder, upload, with_content
from eventferry.sources.stores import FolderStore
from tests.samples import START, make_event_value, landed_file, record, table
from tests.support import (
    assert_same_rows,
    column,
    read_folder_bytes,
    get_shuffle_write_bytes,
    to_tuples,
)


@pytest.mark.parametrize("longest", [30, 499, 1500])
def test_compaction_preserves_lines_and_respects_size_limit(
    spark, tmp_path, many_chunks, longest
):
    rng = random.Random(longest)
    lines = []
    while sum(map(len, lines)) < 20_000:
        lines.append(rng.randbytes(rng.randint(1, longest)).replace(b"\n", b"\r"))
    sources = [landed_file(f"{n}.json", b"\n".join(lines[n::20])) for n in range(20)]
    for _ in range(2):
        compacted_df = compact(
            table(spark, "landed_files", sources), str(tmp_path), max_bytes=1000
        )
    contents = column(with_content(compacted_df), "file_content")
    assert Counter(b"".join(contents).split(b"\n")) == Counter([*lines, b""])
    assert all(content.endswith(b"\n") for content in contents)
    assert all(
        len(content) <= 1000 or content.count(b"\n") == 1 for content in contents
    )
    assert len(contents) <= 2 * sum(map(len, contents)) / 1000 + 1
    assert set(column(compacted_df, "file_date")) == {START.date()}


def test_compaction_fills_files_with_lines_just_under_half_the_size_limit(
    spark, tmp_path
):
    rng = random.Random(0)
    contents = [
        b"\n".join([b"x" * 498, *[b"y"] * rng.randint(150, 350)]) for _ in range(80)
    ]
    files_df = table(
        spark, "landed_files", map(landed_file, map(str, range(80)), contents)
    )
    sizes = column(compact(files_df, str(tmp_path), max_bytes=1000), "size_bytes")
    assert sum(sizes) == sum(map(len, contents)) + 80
    assert max(sizes) <= 1000 and len(sizes) <= 90


@pytest.mark.parametrize("longest", [12, 1500])
def test_compaction_of_on_disk_files_preserves_lines_and_respects_size_limit(
    spark, tmp_path, monkeypatch, longest
):
    monkeypatch.setattr("eventferry.sources.files.BLOCK_BYTES", 700)
    monkeypatch.setattr("eventferry.sources.files.CARRIED_BYTES", 25)
    rng, lines = random.Random(longest), []
    while sum(map(len, lines)) < 20_000:
        lines.append(rng.randbytes(rng.randint(1, longest)).replace(b"\n", b"\r"))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "left-out").write_bytes(b"{}\n")
    for n in range(3):
        (tmp_path / "landing" / str(n)).write_bytes(
            b"\n" * n + (b"\n" * (n + 1)).join(lines[n::3])
        )
    files_df = list_folder(spark, str(tmp_path / "landing"))
    selected_paths_df = spark.range(3).selectExpr("string(id) AS file_path")
    compacted_df = compact(
        files_df, str(tmp_path / "new"), only=selected_paths_df, max_bytes=1000
    )
    contents = column(with_content(compacted_df), "file_content")
    assert Counter(b"".join(contents).split(b"\n")) == Counter([*lines, b""])
    assert all(content.endswith(b"\n") for content in contents)
    assert all(
        len(content) <= 1000 or content.count(b"\n") == 1 for content in contents
    )
    assert len(contents) <= 2 * sum(map(len, contents)) / 1000 + 1


def test_compaction_of_large_on_disk_file_does_not_shuffle_lines(spark, tmp_path):
    rng = random.Random(0)
    lines = [rng.randbytes(100).hex().encode() for _ in range(20_000)]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "large").write_bytes(b"\n".join(lines))
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    compacted_df = compact(
        list_folder(spark, str(tmp_path / "landing")), str(tmp_path / "new")
    )
    assert (
        0
        < get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < sum(map(len, lines)) / 20
    )
    [content] = column(with_content(compacted_df), "file_content")
    assert sorted(content.splitlines()) == sorted(lines)


def test_retrying_interrupted_load_does_not_create_duplicates(
    spark, tmp_path, monkeypatch
):
    contents = {name: make_event_value(name, START) for name in ("a", "b", "late")}
    files_df = table(
        spark, "landed_files", [landed_file(*item) for item in contents.items()]
    )
    commit_rows = [(name, 0, len(content), START) for name, content in contents.items()]
    commits_df = table(spark, "sink_commits", commit_rows * 2)
    available_files_df = files_df.filter("file_path != 'late'")
    archive = Archive(spark, str(tmp_path))
    write_events = Archive._write_events

    def write_and_crash(events, path):
        write_events(events, path)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Archive, "_write_events", staticmethod(write_and_crash))
        archive.load(available_files_df, commits_df)
    assert archive.read().count() == 0

    assert [archive.load(available_files_df, commits_df) for _ in range(2)] == [1, None]
    assert to_tuples(archive.rejected().select("file_path", "status")) == [
        ("late", "missing")
    ]
    assert Archive(spark, str(tmp_path)).load(files_df, commits_df) == 2
    assert column(archive.read(), "event_id") == column(
        archive.loaded_files(), "file_path"
    )
    assert archive.rejected().count() == 0
    assert Path(archive.part_path(2), "event_date=2025-03-08").is_dir()


def test_merge_is_idempotent(spark, tmp_path, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    archive = Archive(spark, str(tmp_path))
    archive.initialize(dataset.table("landed_events"))
    pre_merge_df = archive.read().select(*EVENT_COLUMNS)
    first_merge_df, second_merge_df = (
        archive.merge(dataset.records()) for _ in range(2)
    )
    assert set(column(first_merge_df, "action")) == {"inserted", "updated", "unchanged"}
    assert set(column(second_merge_df, "action")) == {"unchanged"}
    assert archive.part_numbers() == [0, 1]
    assert_same_rows(pre_merge_df.toArrow(), dataset.table("landed_events").toArrow())


def test_loads_and_merges_share_one_table_and_preserve_unaffected_partitions(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))

    def load_file(name, **days):
        lines = (
            make_event_value(key, day and START.replace(day=day))
            for key, day in days.items()
        )
        file_row = landed_file(name, b"\n".join(lines))
        commits_df = table(spark, "sink_commits", [(name, 0, file_row[2], START)])
        archive.load(table(spark, "landed_files", [file_row]), commits_df)

    load_file("first", moved=8, neighbour=8, apart=9, dated=None)
    corrections = [
        make_event_value(key, START.replace(day=9)) for key in ("moved", "dated", "new")
    ]
    archive.merge(table(spark, "topic_records", map(record, range(3), corrections)))
    load_file("second", late=8)
    events_df = archive.read().selectExpr("event_id", "day(event_date)", "load_number")
    assert sorted(to_tuples(events_df)) == [
        ("apart", 9, 1),
        ("dated", 9, 2),
        ("late", 8, 3),
        ("moved", 9, 2),
        ("neighbour", 8, 2),
        ("new", 9, 2),
    ]
    assert column(archive.loaded_files(), "file_path") == ["first", "second"]
    assert [path.rpartition("=")[2] for path in archive.superseded()] == [
        "2025-03-08",
        "__HIVE_DEFAULT_PARTITION__",
    ]


def test_erasure_is_idempotent_and_does_not_rewrite_unaffected_files(spark, tmp_path):
    erased, retained = (
        make_event_value("e", START, eventPublisher=name) for name in ("gone", "stays")
    )
    folder = tmp_path / "landing"
    store = FolderStore(str(tmp_path))
    mixed_content = b"\n".join([erased, b"", b"\xff", retained, erased])
    contents = {"a.json": mixed_content, "b.json": retained, "c.txt": erased}
    files_df = table(
        spark, "landed_files", map(landed_file, contents, contents.values())
    )
    upload(files_df, store, "landing")
    original_mtime_ns = (folder / "b.json").stat().st_mtime_ns
    publishers_df = find_deleted_publishers(
        table(spark, "topic_records", [record(0, None, key=b"gone")])
    )
    results = [
        to_tuples(
            erase_from_files(
                list_folder(spark, str(folder)), publishers_df, store, "landing"
            )
        )
        for _ in range(2)
    ]
    assert results == [[("a.json", 2)], []]
    assert read_folder_bytes(folder) == contents | {
        "a.json": b"\n\xff\n" + retained + b"\n"
    }
    assert (folder / "b.json").stat().st_mtime_ns == original_mtime_ns


def test_restore_reports_invalid_objects_and_unreadable_lines(spark, tmp_path):
    content = b'{"eventId":"a"}\n\nbroken\n'
    etag = hashlib.md5(content).hexdigest()
    object_specs = [(24, etag, content), (25, etag, content), (24, "0", content)]
    object_specs += [(24, None, content), (24, etag, None)]
    uploads = [(n, "a", START, *spec) for n, spec in enumerate(object_specs)]
    objects_df = table(spark, "exported_objects", uploads)
    restored = RestoredEvents(spark, str(tmp_path))
    for _ in range(2):
        assert to_tuples(restored.rebuild(objects_df).select("event_id", "copies")) == [
            ("a", 1)
        ]
    assert sorted(to_tuples(restored.problems.read())) == [
        (0, "unreadable", 2),
        (1, "wrong_size", None),
        (2, "wrong_etag", None),
        (3, "no_etag", None),
        (4, "lost", None),
    ]
