"""A PySpark Python data source for the ``warc`` format.

Columns map to WARC headers: ``target_uri`` to WARC-Target-URI, ``page_id`` to WARC-Page-ID.
The exceptions are ``record_type`` (WARC-Type), ``content_type``, ``content_length``, ``headers``
(a map of all headers), ``file`` (the record's source file) and ``payload``.

Predicates on header columns are pushed down and evaluated before a record's block is read. If the
schema omits ``payload``, all blocks are skipped.
"""

import heapq
import io
import math
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from gzip import BadGzipFile

import pyarrow as pa
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from eventferry.llm import warc_format
from eventferry.sources.stores import Root

SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, "
    "content_type string, content_length bigint, payload_digest string, refers_to string, "
    "headers map<string, string>, payload binary"
)
SUFFIXES = (".warc", ".warc.gz")
PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 1 << 20
_COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_PUSHABLE_FILTERS = (*_COMPARISONS, ds.EqualNullSafe, ds.In, ds.IsNull, ds.IsNotNull)


def header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    words = (
        w.upper() if w in ("id", "ip", "uri") else w.title() for w in column.split("_")
    )
    return _COLUMN_TO_HEADER.get(column, "-".join(["WARC", *words]))


class WarcDataSource(ds.DataSource):
    """Reads and writes WARC archives at the location given by the ``path`` option.

    Read options: ``partition_bytes`` and ``min_partitions``.
    Write options: ``file_bytes``, ``compression_level`` and ``media_type`` (for response records).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to: write in append mode")
        return WarcWriter(self.options)


@dataclass
class WarcFileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by one task."""

    folder: str
    names: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads one archive or all non-hidden archives under a folder. Corrupt files fail the job."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema = schema
        self.options = options
        self.filters: list[ds.Filter] = []
        self.header_types = {
            field.name: int if isinstance(field.dataType, IntegralType) else str
            for field in schema
            if field.name not in ("headers", "payload")
        }
        for name, value_type in self.header_types.items():
            if value_type is str and schema[name].dataType != StringType():
                raise TypeError(
                    f"{name} is read from a header, as a string or an integer"
                )

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [condition for condition in filters if self._can_test(condition)]
        return [condition for condition in filters if not self._can_test(condition)]

    def _can_test(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._can_test(condition.child)
        return (
            isinstance(condition, _PUSHABLE_FILTERS)
            and condition.attribute[0] in self.header_types
        )

    def partitions(self) -> list[WarcFileGroup]:
        """Balance whole files across partitions by size, largest first. Gzip is not splittable."""
        folder, sizes = _list_archives(self.options["path"])
        target_bytes = int(self.options.get("partition_bytes", PARTITION_BYTES))
        min_partitions = int(self.options.get("min_partitions", 1))
        target_partitions = max(
            math.ceil(sum(sizes.values()) / target_bytes), min_partitions
        )
        file_groups = [
            WarcFileGroup(folder, [])
            for _ in range(max(min(target_partitions, len(sizes)), 1))
        ]
        size_heap = [(0, index) for index in range(len(file_groups))]
        for name in sorted(sizes, key=lambda name: (-sizes[name], name)):
            group_bytes, index = size_heap[0]
            file_groups[index].names.append(name)
            heapq.heapreplace(size_heap, (group_bytes + sizes[name], index))
        return file_groups

    def read(self, partition: WarcFileGroup) -> Iterator[pa.RecordBatch]:
        root = Root.open(partition.folder)
        schema = to_arrow_schema(self.schema)
        rows, buffered_bytes = [], 0
        for name in partition.names:
            for row in self._rows(root, name):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, root: Root, name: str) -> Iterator[dict]:
        include_payload = "payload" in self.schema.names
        fields = [
            (c, header_name(c).lower(), value_type)
            for c, value_type in self.header_types.items()
        ]
        try:
            with io.BufferedReader(root.read(name), _BUFFER_BYTES) as source:
                for record in warc_format.read_records(source):
                    row = {
                        c: _cast_header_value(record.headers.get(field), value_type)
                        for c, field, value_type in fields
                    }
                    row |= {"file": name, "headers": record.headers}
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        if include_payload:
                            row["payload"] = warc_format.payload_of(record)
                        yield row
        except (
            warc_format.CorruptArchiveError,
            BadGzipFile,
            EOFError,
            zlib.error,
        ) as error:
            raise warc_format.CorruptArchiveError(f"{name}: {error}") from error


def _list_archives(path: str) -> tuple[str, dict[str, int]]:
    """Return the base folder and the sizes of the archives to read, keyed by relative path."""
    root = Root.open(path)
    file_info = root.file_system.get_file_info(root.path)
    if file_info.type == pa.fs.FileType.NotFound:
        raise FileNotFoundError(path)
    if file_info.is_file:
        return path.rpartition("/")[0], {file_info.base_name: file_info.size}
    return path, {
        name: size
        for name, _, size in root.files(recursive=True)
        if name.endswith(SUFFIXES)
        and not any(part[0] in "._" for part in name.split("/"))
    }


def _cast_header_value(value: str | None, value_type: type) -> str | int | None:
    """Cast a header value to ``value_type``. Missing values and invalid integers become null."""
    if value is None or value_type is str:
        return value
    return int(value) if value.removeprefix("-").isdecimal() else None


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down filter with SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes one record per row, omitting headers for null columns.

    Tasks write hidden staging files. On commit, only the files from task attempts that Spark
    accepted are renamed to their final names.
    """

    def __init__(self, options: Mapping[str, str]):
        self.folder = options["path"]
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self.level = int(options.get("compression_level", zlib.Z_BEST_SPEED))
        self.media_type = options.get("media_type", "application/octet-stream")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcFileGroup:
        root = Root.open(self.folder)
        file_group = WarcFileGroup(self.folder, [])
        root.file_system.create_dir(root.path)
        members = (member for batch in iterator for member in self._members(batch))
        for first_member in members:
            file_group.names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            staging_path = root.child(f".{file_group.names[-1]}")
            with root.file_system.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as out:
                bytes_written = out.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += out.write(member)
        return file_group

    def _members(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        excluded_columns = ("file", "headers", "payload", "content_length")
        header_names = {
            c: header_name(c) for c in batch.schema.names if c not in excluded_columns
        }
        for start in range(0, len(batch), 256):
            for row in batch[start : start + 256].to_pylist():
                headers = {
                    name: row[c]
                    for c, name in header_names.items()
                    if row[c] is not None
                }
                block = row.get("payload") or b""
                if row["record_type"] == "response":
                    headers["Content-Type"] = "application/http; msgtype=response"
                    block = warc_format.build_http_response(block, self.media_type)
                yield warc_format.encode_record(headers, block, self.level)

    def commit(self, messages: list[WarcFileGroup]) -> None:
        root = Root.open(self.folder)
        for file_group in messages:
            for name in file_group.names:
                root.file_system.move(root.child(f".{name}"), root.child(name))
