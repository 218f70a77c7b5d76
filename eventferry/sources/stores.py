"""Folders and object stores as a task sees them, through Arrow's file systems or HTTP."""

import io
import json
import os
import re
import shutil
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from itertools import batched, count
from typing import BinaryIO, Protocol, Self
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PutFn = Callable[[str, BinaryIO, int], None]
# A relative path, the microseconds of its last write, and its size, which a subfolder lacks.
ListingEntry = tuple[str, int, int | None]
# Gives a path the scheme and authority that the session would.
QualifyFn = Callable[[str], str]

TOKEN_HEADER = "X-Auth-Token"

_BUFFER_BYTES = 1 << 20
_LISTING_ROWS = 10_000
_READ_AHEAD_BYTES = 64 << 10
# Hadoop's scheme, then Arrow's name for the same file system.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Root:
    """A qualified folder, opened inside a task."""

    file_system: fs.FileSystem
    path: str

    @classmethod
    def open(cls, folder: str) -> "Root":
        """Open an address as Hadoop qualifies it, with nothing escaped."""
        scheme, _, rest = folder.partition(":")
        if scheme == "file":
            return cls(fs.LocalFileSystem(), "/" + rest.strip("/"))
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        return cls(*fs.FileSystem.from_uri(uri))

    def child(self, name: str) -> str:
        """The path of a file in the folder. A name that would lead out of it is refused."""
        return f"{self.path}/{_validate_name(name)}"

    def entries(self, subfolder: str = "") -> Iterator[ListingEntry]:
        """What lies directly in the folder or one of its subfolders; nothing if it is absent."""
        folder = self.child(subfolder) if subfolder else self.path
        if self.file_system.type_name == "local" and os.path.isdir(folder):
            found = _scan_mounted(folder)
        else:
            infos = self.file_system.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            found = (
                (i.path, i.mtime_ns or 0, i.size if i.is_file else None) for i in infos
            )
        for path, nanoseconds, size in found:
            yield path[len(self.path) + 1 :], nanoseconds // 1000, size

    def files(
        self, recursive: bool = False, subfolder: str = ""
    ) -> Iterator[ListingEntry]:
        """The files among the ``entries``. Subfolders are fetched one at a time."""
        for path, modified, size in self.entries(subfolder):
            if size is not None:
                yield path, modified, size
            elif recursive:
                yield from self.files(recursive, path)

    def status(self, name: str) -> tuple[int, int] | None:
        """Microseconds of a file's last write and its size; None if there is no such file."""
        info = self.file_system.get_file_info(self.child(name))
        return (info.mtime_ns // 1000, info.size) if info.is_file else None

    def read(self, name: str) -> pa.NativeFile:
        """Open a file for its stored bytes, whatever its suffix says about compression."""
        return self.file_system.open_input_file(self.child(name))

    def whole_lines(self, name: str, start: int, length: int) -> bytes:
        """The lines that begin in a range of bytes. Adjoining ranges give each line once."""
        return self._placed_lines(name, start, length)[1]

    def runs(
        self, name: str, start: int, length: int, limit: int
    ) -> Iterator[tuple[int, bytes]]:
        """``whole_lines`` in runs of at most ``limit`` bytes or one line, each with its start."""
        first, block = self._placed_lines(name, start, length)
        begin = 0
        while begin < len(block):
            fitting = block.rfind(b"\n", begin, begin + limit) + 1
            end = fitting or block.find(b"\n", begin) + 1 or len(block)
            yield first + begin, block[begin:end]
            begin = end

    def _placed_lines(self, name: str, start: int, length: int) -> tuple[int, bytes]:
        with self.read(name) as file:
            # Spares a small file the buffers, which take longer to set up than it takes to read.
            if not start and file.size() <= length:
                return 0, file.read()
            with io.BufferedReader(file, _READ_AHEAD_BYTES) as source:
                if start:
                    source.seek(start - 1)
                    source.readline()
                first = source.tell()
                block = source.read(max(start + length - first, 0))
                if block and not block.endswith(b"\n"):
                    block += source.readline()
                return first, block


def remove_empty_lines(content: bytes) -> bytes:
    """The non-empty pieces between LF bytes, joined by LF."""
    return re.sub(rb"\n\n+", b"\n", content).strip(b"\n")


def _scan_mounted(folder: str) -> Iterator[ListingEntry]:
    """Stream a mounted folder's entries, which Arrow would list into memory first."""
    with os.scandir(folder) as entries:
        for entry in entries:
            # Writers rename their temporary files at any time.
            with suppress(FileNotFoundError):
                if entry.is_file():
                    yield entry.path, entry.stat().st_mtime_ns, entry.stat().st_size
                elif entry.is_dir():
                    yield entry.path, 0, None


def to_record_batches(
    rows: Iterable[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """A listing of any length, a few thousand rows at a time."""
    for chunk in batched(rows, _LISTING_ROWS):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _validate_name(name: str) -> str:
    if name is None or {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} is not a path inside the folder")
    return name


class TokenRejectedError(PermissionError):
    """The store does not accept the token, for example because it has expired."""


class ObjectStore(Protocol):
    """Somewhere to put named bytes."""

    # Whether ``for_tasks`` brings a new token each time.
    renews_token: bool

    def for_tasks(self, qualify: QualifyFn) -> Self:
        """The store in the form that travels to the executors for one upload job."""

    def connect(self, container: str) -> AbstractContextManager[PutFn]:
        """Yield ``put(name, source, size)``, which stores one whole object or raises."""


@dataclass(frozen=True)
class FolderStore:
    """A store whose containers are the subfolders of a mounted, HDFS, S3 or GCS folder."""

    address: str
    renews_token = False

    def __post_init__(self) -> None:
        if not self.address:
            raise ValueError("a store needs an address")

    def for_tasks(self, qualify: QualifyFn) -> Self:
        """The store under an address that means the same on every machine."""
        return replace(self, address=qualify(self.address))

    @contextmanager
    def connect(self, container: str) -> Iterator[PutFn]:
        """Yield a ``put`` whose objects appear whole or not at all."""
        root = Root.open(self.address)
        file_system = root.file_system
        # A bucket shows an object only once it is complete; a file system needs a rename.
        renames = file_system.type_name in ("local", "hdfs")
        # A folder is locked while a file is made in it, so writers that share one take turns.
        staging = root.child(f".uploads/{uuid.uuid4().hex}")
        made, numbers = set(), count()

        def put(name: str, source: BinaryIO, size: int) -> None:
            target = written = root.child(f"{container}/{_validate_name(name)}")
            if renames:
                written = f"{staging}/{next(numbers)}"
                for folder in {staging, target.rpartition("/")[0]} - made:
                    file_system.create_dir(folder)
                    made.add(folder)
            with file_system.open_output_stream(written, compression=None) as sink:
                shutil.copyfileobj(source, sink, max(1, min(size, _BUFFER_BYTES)))
            if renames:
                file_system.move(written, target)

        try:
            yield put
        finally:
            if staging in made:
                file_system.delete_dir(staging)


@dataclass(frozen=True)
class PasswordLogin:
    """An account at an OpenStack Identity v2 service, which trades a password for a token."""

    address: str
    tenant: str
    user: str
    password: str = field(repr=False)

    def token(self, timeout_seconds: float) -> str:
        """A new token. A refused login raises ``urllib.error.HTTPError``."""
        account = {"username": self.user, "password": self.password}
        body = json.dumps(
            {"auth": {"tenantId": self.tenant, "passwordCredentials": account}}
        )
        url = f"{self.address.rstrip('/')}/tokens"
        headers = {"Content-Type": "application/json"}
        with urlopen(
            Request(url, body.encode(), headers), timeout=timeout_seconds
        ) as reply:
            return json.load(reply)["access"]["token"]["id"]


@dataclass(frozen=True)
class HttpStore:
    """A store that takes ``PUT address/container/name``, such as OpenStack Swift.

    Credentials are either fixed ``headers`` or a ``login``. Each upload job logs in anew, and
    again whenever its token expires. The executors get the token but never the password.
    """

    address: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    login: PasswordLogin | None = None
    timeout_seconds: float = 120.0
    attempts: int = 4
    backoff_seconds: float = 0.5

    def __post_init__(self) -> None:
        if urlsplit(self.address).scheme not in ("http", "https"):
            raise ValueError(f"{self.address!r} is not an HTTP address")
        if self.attempts < 1:
            raise ValueError("an upload needs at least one attempt")

    @property
    def renews_token(self) -> bool:
        """Whether the store can log in again."""
        return self.login is not None

    def for_tasks(self, qualify: QualifyFn) -> Self:
        """The store with a token that the job's tasks share."""
        return self.logged_in()

    def logged_in(self) -> Self:
        """The store with a fresh token in place of its ``login``."""
        if self.login is None:
            return self
        token = self.login.token(self.timeout_seconds)
        return replace(self, headers={**self.headers, TOKEN_HEADER: token}, login=None)

    def open_connection(self) -> HTTPConnection:
        """A connection that reopens itself after it was closed."""
        url = urlsplit(self.address)
        kind = HTTPSConnection if url.scheme == "https" else HTTPConnection
        return kind(url.netloc, timeout=self.timeout_seconds, blocksize=_BUFFER_BYTES)

    @contextmanager
    def connect(self, container: str) -> Iterator[PutFn]:
        """Yield a ``put`` that sends its objects over one connection."""

        def put(name: str, source: BinaryIO, size: int) -> None:
            path = f"{self._path_of(container)}/{quote(_validate_name(name))}"
            self._request(connection, "PUT", path, source, size)

        with closing(self.open_connection()) as connection:
            yield put

    def objects(self, container: str) -> Iterator[tuple[str, str, int, str, datetime]]:
        """Name, container, size, etag and upload time of each object, fetched page by page."""

        def page_after(name: str) -> list[dict]:
            path = f"{self._path_of(container)}?{urlencode({'format': 'json', 'marker': name})}"
            return json.loads(
                self._request(connection, "GET", path, io.BytesIO(), 0) or b"[]"
            )

        with closing(self.open_connection()) as connection:
            page = page_after("")
            while page:
                for entry in page:
                    uploaded_at = datetime.fromisoformat(entry["last_modified"])
                    yield entry["name"], container, entry["bytes"], entry.get(
                        "hash"
                    ), uploaded_at
                page = page_after(page[-1]["name"])

    def _path_of(self, container: str) -> str:
        return f"{urlsplit(self.address).path.rstrip('/')}/{quote(container)}"

    def _request(
        self,
        connection: HTTPConnection,
        method: str,
        path: str,
        body: BinaryIO,
        size: int,
    ) -> bytes:
        """Return the reply's body, trying again after a broken connection or a busy server."""
        headers = {**self.headers, "Content-Length": str(size)}
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
                body.seek(0)
            try:
                connection.request(method, path, body, headers)
                response = connection.getresponse()
                reply = response.read()
            except (OSError, HTTPException) as error:
                connection.close()
                problem = repr(error)
                continue
            if 200 <= response.status < 300:
                return reply
            problem = f"HTTP {response.status} {response.reason}"
            if response.status == HTTPStatus.UNAUTHORIZED:
                raise TokenRejectedError(f"{method} {path} failed: {problem}")
            if response.status < 500 and response.status not in (408, 429):
                break
        raise OSError(f"{method} {path} failed: {problem}")
