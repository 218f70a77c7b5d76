"""Output tables that tolerate retries and reruns, stored as folders of numbered, immutable parts.

Each part is committed by an atomic rename, so readers never see partial writes and rewriting a
part is a no-op. Nothing is deleted; ``superseded`` lists the parts that are safe to clean up.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventferry.sources import folders


class PartitionedTable:
    """A table stored as one ``<label>=<number>`` subfolder per write."""

    label = "batch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        if not path:
            raise ValueError("a table needs a path")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self.options = dict(options or {})

    def part_path(self, part_number: int) -> str:
        """Return the path of a part, whether or not it exists yet."""
        return f"{self.path}/{self.label}={part_number}"

    def has_part(self, part_number: int) -> bool:
        """Return whether the part has been committed."""
        return folders.exists(self.spark, self.part_path(part_number))

    def part_numbers(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        prefix = f"{self.label}="
        names = folders.child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def last_part(self) -> int:
        """Return the highest part number, or -1 if there are no parts."""
        return max(self.part_numbers(), default=-1)

    def read_parts(self, part_numbers: Iterable[int]) -> DataFrame:
        """Read the given parts as stored, without merging."""
        return self._load([self.part_path(number) for number in part_numbers])

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, self.file_format, self.schema)

    def _store(self, df: DataFrame, path: str) -> None:
        with folders.staged(self.spark, path) as staging_path:
            writer = df.write.format(self.file_format).options(**self.options)
            writer.save(staging_path, partitionBy=self.partition_by or None)


class AppendTable(PartitionedTable):
    """An exactly-once ``foreachBatch`` sink: each micro-batch adds one part."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, unless a previous attempt already committed it."""
        if not self.has_part(batch_id):
            self._store(df, self.part_path(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_parts(self.part_numbers())


class SnapshotTable(PartitionedTable):
    """A table that is fully refreshed on each run. Readers see the latest committed version."""

    label = "version"

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path."""
        path = self.part_path(self.last_part() + 1)
        self._store(df, path)
        return path

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read that version back."""
        return self.spark.read.load(self.write(df), self.file_format, df.schema)

    def current_path(self) -> str:
        """Return the path of the latest version, a plain folder of files that any tool can read."""
        versions = self.part_numbers()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no version yet")
        return self.part_path(versions[-1])

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._load([self.current_path()])

    def superseded(self) -> list[str]:
        """Return the paths of all versions except the latest."""
        return [self.part_path(version) for version in self.part_numbers()[:-1]]


class UpsertTable(PartitionedTable):
    """A merge-on-read table that supports micro-batch upserts without a full rewrite each time.

    ``merge`` reduces rows of the table's schema to one per key. It must be associative and
    commutative, like sum, min, max or interval union. Every 2nd batch is compacted with the
    previous one, every 4th with the previous three, and so on. After ``n`` batches, both the
    rewrites per row and the parts merged per read are at most ``log2(n) + 1``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.merge = merge
        self._initial_path = f"{self.path}/initial"

    def initialize(self, df: DataFrame) -> None:
        """Write the table's initial rows, unless it is already initialized."""
        if not folders.exists(self.spark, self._initial_path):
            self._store(self.merge(df), self._initial_path)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Batch IDs must be consecutive from 0, as Spark's are."""
        if self.has_part(batch_id):
            return
        parts_to_compact = _parts_covering_batches(
            _first_batch_id_in_part(batch_id), batch_id - 1
        )
        part_dfs = [self.read_parts([number]) for number in parts_to_compact]
        merged_df = self.merge(reduce(DataFrame.unionByName, part_dfs, df))
        self._store(merged_df, self.part_path(batch_id))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table up to and including batch ``as_of``, which defaults to the latest."""
        last_batch_id = self.last_part() if as_of is None else as_of
        paths = [
            self.part_path(number)
            for number in _parts_covering_batches(0, last_batch_id)
        ]
        if folders.exists(self.spark, self._initial_path):
            paths.append(self._initial_path)
        df = self._load(paths)
        return self.merge(df) if len(paths) > 1 else df

    def superseded(self) -> list[str]:
        """Return the paths of parts not needed by readers or by a retry of the latest batch."""
        part_numbers = self.part_numbers()
        active_parts = {
            part
            for batch_id in part_numbers[-2:]
            for part in _parts_covering_batches(0, batch_id)
        }
        return [
            self.part_path(number)
            for number in part_numbers
            if number not in active_parts
        ]


def _first_batch_id_in_part(part_number: int) -> int:
    """Return the first batch ID in a part. The last batch ID is the part number itself.

    For example, part 5 holds batches 4-5, part 6 only batch 6, and part 7 batches 0-7.
    """
    return part_number & (part_number + 1)


def _parts_covering_batches(first_batch_id: int, last_batch_id: int) -> Iterator[int]:
    """Yield the parts that cover each batch in the inclusive range exactly once, newest first."""
    part_number = last_batch_id
    while part_number >= first_batch_id:
        yield part_number
        part_number = _first_batch_id_in_part(part_number) - 1
