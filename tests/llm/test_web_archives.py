"""Tests for the WARC source and sink. All records, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eventferry.llm import warc_format
from eventferry.llm.warc_source import WarcReader
from eventferry.llm.web_archives import index_pages, read_records, write_pages
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, LONG_WORD
from tests.support import to_multiset, column, to_tuples

THIRD_PARTY_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"X: 1\r\nX: 2\r\n 3\r\n"
    b"Content-Type: application/http\r\nContent-Length: 31\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
]


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return pages.select(
        "*", *(lit(0).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "digest"])
    )


def test_deduplicates_large_payloads(spark, tmp_path):
    large, small = "é" * 500, "é" * 499 + "e"
    html_by_id = {
        1: large,
        9: large,
        None: large,
        2: small,
        3: small,
        4: None,
        5: "",
        6: LONG_WORD * 30,
    }
    rows = [(page_id, None, html) for page_id, html in html_by_id.items()] + [
        (9, "a\r\n\r\nb", large)
    ]
    write_pages(make_pages_df(spark, rows), str(tmp_path))

    def make_expected_row(page_id):
        payload = (html_by_id[page_id] or "").encode()
        is_revisit = page_id in (1, None)
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        return (
            (*metadata, "revisit", 9) if is_revisit else (*metadata, "response", None)
        )

    assert to_multiset(index_pages(spark, str(tmp_path))) == {
        make_expected_row(page_id): 1 + (page_id == 9) for page_id in html_by_id
    }
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        warc_bytes.count(b"WARC/1.1\r\n") == len(rows)
        and warc_bytes.count(large.encode()) == 2
    )
    assert b"WARC-Target-URI: a%0D%0A%0D%0Ab\r\n" in warc_bytes


@pytest.mark.parametrize(
    "stored",
    [
        b"".join(THIRD_PARTY_WARC_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_WARC_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_WARC_RECORDS)),
    ],
    ids=["plain", "zipped whole", "zipped by record"],
)
def test_reads_third_party_archives(stored):
    payloads = list(
        map(warc_format.payload_of, warc_format.read_records(io.BytesIO(stored)))
    )
    assert payloads == [b"info", b"WARC/1.0\r\n\r\n"]
    headers = [
        record.headers for record in warc_format.read_records(io.BytesIO(stored))
    ]
    assert (headers[1]["warc-type"], headers[1]["x"]) == ("response", "1, 2 3")


@pytest.mark.parametrize(
    "stored",
    [
        b"plain text\r\n\r\n",
        THIRD_PARTY_WARC_RECORDS[0][:20],
        THIRD_PARTY_WARC_RECORDS[1][:-9],
        warc_format.encode_record({}, bytes(range(256)) * 9, 0)[:-99],
    ],
    ids=["no record", "cut header", "cut block", "cut member"],
)
def test_detects_corruption_without_reading_blocks(stored):
    with pytest.raises(warc_format.CorruptArchiveError):
        list(warc_format.read_records(io.BytesIO(stored)))


def test_skipped_blocks_are_not_decompressed(spark, tmp_path):
    block = random.Random(0).randbytes(50_000)
    corrupt_record = bytearray(
        warc_format.encode_record({"WARC-Type": "resource"}, block, 1)
    )
    corrupt_record[40_000] ^= 1
    valid_record = warc_format.encode_record({"WARC-Type": "metadata"}, b"wanted", 1)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    path = str(tmp_path / "a.warc.gz")
    filtered_df = read_records(spark, path, where="record_type != 'resource'")
    assert column(filtered_df, "payload") == [b"wanted"]
    assert to_tuples(read_records(spark, path, "content_length bigint")) == [
        (50_000,),
        (6,),
    ]
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_records(spark, path).collect()


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    rows = [
        (n or None, f"http://{'ab'[n % 2]}.example/", "x" * 1000 * (n % 3))
        for n in range(9)
    ]
    write_pages(make_pages_df(spark, rows), str(tmp_path))
    schema = "page_id int, record_type string, target_uri string, refers_to string, payload binary"
    records_df = read_records(spark, str(tmp_path), schema)
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    for condition in [
        "record_type = 'revisit' AND page_id > 2",
        "page_id NOT IN (1, 2) AND refers_to IS NULL",
        "NOT page_id <=> 4 AND target_uri LIKE 'http://a%' AND target_uri LIKE '%ex%'",
        "(page_id <= 3 OR page_id = 8) AND length(payload) > 0",
    ]:
        pushdown_df = read_records(spark, str(tmp_path), schema, condition)
        assert to_multiset(pushdown_df) == to_multiset(in_memory_df.filter(condition))
    assert records_df.filter("page_id = 1").count() == 1
    assert records_df.count() == len(rows)


def test_balances_partitions_by_size_and_skips_hidden_files(tmp_path):
    sizes = {"a.warc": 9, "b.warc.gz": 5, "c.warc": 4, ".d.warc.gz": 1, "e.txt": 1}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"\n" * size)
    reader = WarcReader(
        StructType(), {"path": f"file:{tmp_path}", "partition_bytes": "10"}
    )
    assert [partition.names for partition in reader.partitions()] == [
        ["a.warc"],
        ["b.warc.gz", "c.warc"],
    ]
