"""List, read and upload files on the executors, representing folders as DataFrames.

Spark's ``binaryFile`` source skips empty files and names that start with ``.`` or ``_``, and no
built-in sink writes each row to its own named file, so this module does both in Arrow batches.

A *files table* has a ``file_path`` and either inline bytes (``file_content``) or the ``folder`` to
read them from. Such external files are streamed, so they need not fit in memory.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from io import BytesIO
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from eventferry.functions.files import line_bytes, split_lines
from eventferry.operators.joins import sparse_lookup_join
from eventferry.operators.parallelism import get_shuffle_partitions, spread
from eventferry.schemas import LISTED_FILE_SCHEMA, STORED_OBJECT_SCHEMA
from eventferry.sources import folders
from eventferry.sources.stores import (
    FolderStore,
    HttpStore,
    ObjectStore,
    TokenRejectedError,
    Root,
    remove_empty_lines,
    to_record_batches,
)

logger = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]
# A files table or a folder path.
FileSource = DataFrame | str

BLOCK_BYTES = 8 << 20
# Below this size, content is cheaper to inline in the row than to re-read from its file.
CARRIED_BYTES = 64 << 10
# Small uploads are latency-bound, so each task runs several concurrently.
UPLOADS_PER_TASK = 8

_LOCATION_COLUMNS = ("folder", "file_path")
_DIGESTS = {"md5": md5, "sha256": lambda content: sha2(content, 256)}


def list_folder(
    spark: SparkSession,
    folder: str,
    *,
    recursive: bool | Column = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Return a files table of ``folder``. Each action recomputes the listing.

    A single folder can only be listed serially; its subfolders are listed by separate tasks.
    ``recursive`` may be a predicate on ``file_path`` that selects the subfolders to traverse. If
    the paths are known from a commit log, ``select_files_by_path`` avoids the listing.
    """
    if not missing_ok and not folders.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    folder = folders.qualify_path(spark, folder)
    entries = _create_listing_df(
        spark, lambda: Root.open(folder).entries(), LISTED_FILE_SCHEMA
    )

    def expand_subfolders(batches: Batches) -> Batches:
        root = Root.open(folder)
        for batch in batches:
            yield batch
            subfolders = (
                batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
            )
            nested_files = (
                file for name in subfolders for file in root.files(True, name)
            )
            yield from to_record_batches(nested_files, pa.struct(batch.schema))

    is_file = col("size_bytes").isNotNull()
    if recursive is not False:
        entries = _shared_out(entries.where(is_file | recursive)).mapInArrow(
            expand_subfolders, LISTED_FILE_SCHEMA
        )
    return entries.where(is_file).withColumn("folder", lit(folder))


def list_container(
    spark: SparkSession, store: FolderStore, container: str
) -> DataFrame:
    """Return a files table of the objects in a folder store's container."""
    return list_folder(
        spark, f"{store.address}/{container}", recursive=True, missing_ok=True
    )


def list_objects(
    spark: SparkSession, store: FolderStore | HttpStore, container: str
) -> DataFrame:
    """List a container. A folder store has no ETags, so its objects are read to compute them."""
    if isinstance(store, HttpStore):
        client = store.logged_in()
        return _create_listing_df(
            spark, lambda: client.objects(container), STORED_OBJECT_SCHEMA
        )
    return digests(
        list_container(spark, store, container), "md5", ["modified_at"]
    ).select(
        col("file_path").alias("object_name"),
        lit(container).alias("container"),
        "size_bytes",
        col("md5").alias("etag"),
        col("modified_at").alias("uploaded_at"),
    )


def filter_by_paths(df: DataFrame, paths: DataFrame | None) -> DataFrame:
    """Return the rows whose ``file_path`` is in ``paths``, or all rows if ``paths`` is None.

    ``paths`` is measured and broadcast if it is small. Otherwise the matching rows are shuffled, so
    reduce them to the data needed from each file first.
    """
    if paths is None:
        return df
    paths = paths.select("file_path")
    return sparse_lookup_join(
        df, paths, ["file_path"], "left_semi", sample=paths.limit(0)
    )


def select_files_by_path(
    source: FileSource, paths: DataFrame, subfolder: Column | None = None
) -> DataFrame:
    """Return the files of ``source`` whose ``file_path`` is in ``paths``, which must be distinct.

    If ``source`` is a folder path, ``subfolder`` can derive each file's subfolder from ``paths``.
    """
    if isinstance(source, DataFrame):
        return filter_by_paths(source, paths)
    folder = lit(folders.qualify_path(paths.sparkSession, source))
    parent_folder = folder if subfolder is None else concat_ws("/", folder, subfolder)
    status_type = pa.struct(
        {"modified_at": pa.timestamp("us"), "size_bytes": pa.int64()}
    )
    return (
        _shared_out(paths.select("file_path", parent_folder.alias("folder")))
        .withColumn("status", _map_files(Root.status, status_type))
        .where(col("status").isNotNull())
        .select("file_path", "status.*", "folder")
    )


def has_content(files: DataFrame) -> bool:
    """Return whether the files table has inline content rather than referencing external files."""
    return "file_content" in files.columns


def with_content(files: DataFrame) -> DataFrame:
    """Return the files table with each file's bytes in ``file_content``, without decompressing."""
    if has_content(files):
        return spread(files)

    def read_file(root: Root, file: dict) -> bytes:
        with root.read(file["file_path"]) as source:
            return source.read()

    return _with_file_data(
        _shared_out(files), read_file, pa.field("file_content", pa.binary())
    )


def read_folder(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Read the path and content of each file in ``folder``, including hidden and empty files."""
    return with_content(list_folder(spark, folder, recursive=recursive))


def actual_size(files: DataFrame) -> Column:
    """Return a column with each file's size in bytes, without reading external files."""
    if has_content(files):
        return octet_length("file_content").cast("bigint")
    return col("size_bytes")


def digests(files: DataFrame, algorithm: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``file_path``, the actual ``size_bytes`` and a lowercase hex ``md5`` or ``sha256``."""

    def hash_file(root: Root, name: str) -> str:
        with root.read(name) as source:
            return hashlib.file_digest(source, algorithm).hexdigest()

    digest = _DIGESTS[algorithm]("file_content")
    if not has_content(files):
        files = _shared_out(files)
        digest = _map_files(hash_file, pa.string())
    size = actual_size(files).alias("size_bytes")
    return files.select("file_path", size, digest.alias(algorithm), *keep)


def read_lines(files: DataFrame, keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """Return one row per non-empty ``line``, as bytes, with ``line_place`` increasing per file.

    Large external files are read in blocks by multiple tasks.
    """
    if has_content(files):
        return read_numbered_lines(files, keep).withColumnRenamed(
            "line_number", "line_place"
        )
    return _read_block_lines(
        _split_into_blocks(files, keep).withColumn("first_place", col("block_start")),
        keep,
    )


def read_numbered_lines(
    files: DataFrame, keep: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Read lines like ``read_lines``, but with a 1-based ``line_number``.

    External files that span multiple blocks are read twice; the first pass counts lines per block.
    """
    if has_content(files):
        exploded_lines = posexplode(split_lines(col("file_content"))).alias(
            "index", "piece"
        )
        line_number = (col("index").cast("bigint") + 1).alias("line_number")
        line = line_bytes(col("piece")).alias("line")
        return (
            spread(files).select(*keep, exploded_lines).select(*keep, line_number, line)
        )
    non_final_blocks = _split_into_blocks(files, ()).where(
        col("block_start") + BLOCK_BYTES <= col("size_bytes")
    )
    line_counts = _read_blocks(non_final_blocks).select(
        "file_path", "block_start", F.size("lines").alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    next_block = (col("block_start") + BLOCK_BYTES).alias("block_start")
    line_offsets = line_counts.withColumn("earlier", running_total).select(
        "file_path", next_block, "earlier"
    )
    blocks = _split_into_blocks(files, keep).join(
        line_offsets, ["file_path", "block_start"], "left"
    )
    lines = _read_block_lines(
        blocks.withColumn("first_place", zeroifnull("earlier") + 1), keep
    )
    return lines.withColumnRenamed("line_place", "line_number")


def split_line_runs(
    files: DataFrame, max_bytes: int, keep: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Split external files into runs of whole lines, each at most ``max_bytes`` or a single line.

    ``line_place`` increases within a file, and ``size`` is the byte length of the non-empty lines,
    including one LF each. ``run`` holds their location for ``concat_line_runs``, so runs can be
    regrouped without shuffling their content. Small runs are stored inline instead.
    """
    block_bytes = BLOCK_BYTES
    inline_threshold = CARRIED_BYTES
    run_fields = StructType.fromDDL(
        "line_place bigint, size bigint, "
        "run struct<lines: binary, folder: string, name: string, start: bigint, length: bigint>"
    )
    schema = StructType([*files.select(*keep).schema, *run_fields])
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_runs(root: Root, block: dict) -> Iterator[tuple]:
        folder, name = block["folder"], block["file_path"]
        for start, content in root.runs(
            name, block["block_start"], block_bytes, max_bytes
        ):
            if lines := remove_empty_lines(content):
                location = {
                    "folder": folder,
                    "name": name,
                    "start": start,
                    "length": len(content),
                }
                run = {"lines": lines} if len(lines) < inline_threshold else location
                yield *(block[column] for column in keep), start, len(lines) + 1, run

    def split_blocks(batches: Batches) -> Batches:
        open_root = cache(Root.open)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for block in batch.to_pylist():
                buffer += iter_runs(open_root(block["folder"]), block)
                buffered_bytes += block["size_bytes"]
                if buffered_bytes >= block_bytes:
                    yield from to_record_batches(buffer, row_type)
                    buffer, buffered_bytes = [], 0
            yield from to_record_batches(buffer, row_type)

    blocks = _shared_out(
        _split_into_blocks(files, keep), col("block_start") / block_bytes
    )
    return blocks.mapInArrow(split_blocks, schema)


def concat_line_runs(df: DataFrame) -> DataFrame:
    """Replace the ``runs`` column with ``file_content``: the runs' lines joined by LF."""
    passthrough_fields = df.drop("runs").schema

    def fetch_content(batches: Batches) -> Batches:
        open_root = cache(Root.open)

        def read_run(
            lines: bytes | None, folder: str | None, **location: object
        ) -> bytes:
            return lines or remove_empty_lines(
                open_root(folder).whole_lines(**location)
            )

        for batch in batches:
            for index, runs in enumerate(batch["runs"]):
                content = pa.array(
                    [b"\n".join(read_run(**run) for run in runs.as_py())]
                )
                row = batch.slice(index, 1).drop_columns("runs")
                yield row.append_column("file_content", content)

    return df.mapInArrow(
        fetch_content,
        StructType([*passthrough_fields, StructField("file_content", BinaryType())]),
    )


def upload(files: DataFrame, store: ObjectStore, container: str) -> int:
    """Upload each file to its ``file_path``, overwriting existing objects, and return the count.

    A failed upload fails the job. Task retries are idempotent. If a token expires and the store
    can re-authenticate, the remaining files are uploaded with a new token.
    """
    if store is None or not container:
        raise ValueError("an upload needs a store and a container")
    if store.renews_token:
        with folders.scratch_scope(files.sparkSession):
            total_sent = _upload_with_token_refresh(files, store, container)
    else:
        total_sent = sum(
            row.sent for row in _attempt_upload(files, store, container).collect()
        )
    logger.info("uploaded %d files to container %s", total_sent, container)
    return total_sent


def _upload_with_token_refresh(
    files: DataFrame, store: ObjectStore, container: str
) -> int:
    total_sent, pending_files = 0, files
    while True:
        results = folders.materialize(
            _attempt_upload(pending_files, store, container), "unsent"
        )
        sent_count, unsent_count = results.agg(
            zeroifnull(F.sum("sent")), count("file_path")
        ).first()
        total_sent += sent_count
        if not unsent_count:
            return total_sent
        if not sent_count:
            raise TokenRejectedError(
                f"the store refuses a new token; {unsent_count} files are not sent"
            )
        pending_files = filter_by_paths(files, results)


def _attempt_upload(files: DataFrame, store: ObjectStore, container: str) -> DataFrame:
    """Upload with one token. Return a ``sent`` count row per task and a row per unsent file."""
    spark = files.sparkSession
    renews_token = store.renews_token
    store = store.for_tasks(lambda path: folders.qualify_path(spark, path))

    def upload_chunk(chunk: list[dict]) -> list[str]:
        open_root = cache(Root.open)
        with store.connect(container) as put:
            for index, file in enumerate(chunk):
                name, content = file["file_path"], file.get("file_content")
                try:
                    if content is not None:
                        put(name, BytesIO(content), len(content))
                    else:
                        with open_root(file["folder"]).read(name) as source:
                            put(name, source, source.size())
                except TokenRejectedError:
                    if not renews_token:
                        raise
                    return [unsent_file["file_path"] for unsent_file in chunk[index:]]
        return []

    def upload_partition(batches: Batches) -> Batches:
        sent_count = 0
        row_type = pa.struct({"sent": pa.int64(), "file_path": pa.string()})
        with ThreadPoolExecutor(UPLOADS_PER_TASK) as pool:
            for rows in map(pa.RecordBatch.to_pylist, batches):
                chunks = (
                    rows[offset::UPLOADS_PER_TASK] for offset in range(UPLOADS_PER_TASK)
                )
                unsent_paths = list(
                    chain.from_iterable(pool.map(upload_chunk, filter(None, chunks)))
                )
                sent_count += len(rows) - len(unsent_paths)
                yield from to_record_batches(
                    ((0, name) for name in unsent_paths), row_type
                )
        yield from to_record_batches([(sent_count, None)], row_type)

    if has_content(files):
        files_to_upload = spread(files).select("file_path", "file_content")
    else:
        files_to_upload = _shared_out(files.select(*_LOCATION_COLUMNS))
    return files_to_upload.mapInArrow(upload_partition, "sent bigint, file_path string")


def _create_listing_df(
    spark: SparkSession, list_entries: Callable[[], Iterable[tuple]], schema: str
) -> DataFrame:
    """Build a DataFrame from ``list_entries``, streaming its rows in batches on one executor."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def generate_batches(seed_batches: Batches) -> Batches:
        for _ in seed_batches:
            yield from to_record_batches(list_entries(), row_type)

    # An RDD-backed seed has no size statistics. With ``range(1)``, Spark would estimate the
    # listing and everything derived from it at a few bytes, and broadcast it.
    seed = spark.createDataFrame(spark.sparkContext.parallelize([(0,)], 1), "seed int")
    return seed.mapInArrow(generate_batches, schema)


def _shared_out(files: DataFrame, block_index: Column | int = 0) -> DataFrame:
    """Repartition by path hash, assigning a file's consecutive blocks to consecutive partitions.

    Adaptive query execution would size partitions by the paths, which do not reflect the workload.
    """
    num_partitions = get_shuffle_partitions(files.sparkSession)
    partition_id = pmod(F.hash("file_path"), lit(num_partitions)) + block_index
    return files.repartitionById(num_partitions, partition_id.cast("int"))


def _split_into_blocks(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per block of each external file, with its ``block_start`` offset."""
    block_starts = explode(sequence(lit(0), "size_bytes", lit(BLOCK_BYTES)))
    file_metadata = files.select(
        *dict.fromkeys([*keep, *_LOCATION_COLUMNS, "size_bytes"])
    )
    return file_metadata.withColumn("block_start", block_starts)


def _read_blocks(blocks: DataFrame) -> DataFrame:
    """Add a ``lines`` array with the non-empty lines that start in each block."""
    block_bytes = BLOCK_BYTES

    def read_block(root: Root, block: dict) -> bytes:
        return root.whole_lines(block["file_path"], block["block_start"], block_bytes)

    # Split in Python, because Spark would have to convert every line to a string and back.
    def split_content(content: bytes) -> list[bytes]:
        return list(filter(None, content.split(b"\n")))

    lines_field = pa.field("lines", pa.list_(pa.binary()))
    return _with_file_data(
        _shared_out(blocks, col("block_start") / block_bytes),
        read_block,
        lines_field,
        split_content,
    )


def _read_block_lines(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    exploded_lines = posexplode("lines").alias("index", "line")
    position = (col("first_place") + col("index")).alias("line_place")
    return (
        _read_blocks(blocks)
        .select(*keep, "first_place", exploded_lines)
        .select(*keep, position, "line")
    )


def _map_files(read: Callable[[Root, str], object], result_type: pa.DataType) -> Column:
    """Return a column that applies ``read`` to each external file. Results should be small."""

    @arrow_udf(from_arrow_type(result_type, prefer_timestamp_ntz=True))
    def read_files(folder_paths: pa.Array, file_paths: pa.Array) -> pa.Array:
        roots = map(cache(Root.open), folder_paths.to_pylist())
        return pa.array(map(read, roots, file_paths.to_pylist()), result_type)

    # Nondeterministic so Catalyst neither repeats the read nor moves it ahead of ``_shared_out``.
    return read_files.asNondeterministic()(*_LOCATION_COLUMNS)


def _with_file_data(
    files: DataFrame,
    read: Callable[[Root, dict], bytes],
    field: pa.Field,
    convert: Callable[[bytes], object] = bytes,
) -> DataFrame:
    """Replace ``folder`` with a ``field`` filled by ``read``, in small batches to limit memory."""

    def fetch_content(batches: Batches) -> Batches:
        open_root = cache(Root.open)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, file in enumerate(batch.to_pylist(), 1):
                buffer.append(read(open_root(file["folder"]), file))
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= BLOCK_BYTES or end == batch.num_rows:
                    values = pa.array(list(map(convert, buffer)), field.type)
                    yield batch[end - len(buffer) : end].append_column(field, values)
                    buffer, buffered_bytes = [], 0

    schema = StructType(
        [*files.schema, StructField(field.name, from_arrow_type(field.type))]
    )
    return files.mapInArrow(fetch_content, schema).drop("folder")
