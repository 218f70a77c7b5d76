"""Process text columns in Arrow batches of a few megabytes without splitting any text."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from eventferry.llm.shipping import ship_package
from eventferry.operators.parallelism import spread

Batches = Iterable[pa.RecordBatch]

ID_COLUMNS = ("doc_id",)
# Array operations use tens of bytes per byte of text, so this limits a Python worker's memory.
SLICE_BYTES = 2 << 20
# The JVM and the worker each hold several copies of a batch, which can reach 64 MiB by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def pack_columns(
    docs: DataFrame, text: str, keep: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Select ``text`` and ``extra_cols``, nesting ``keep`` in a ``row`` struct to avoid name clashes."""
    return spread(docs).select(
        struct(*map(named, keep)).alias("row"),
        sanitize_text(text).alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_columns(df: DataFrame, *outputs: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and append ``outputs``, which replace columns of the same name."""
    output_names = {name.lower() for name in df.select(*outputs).columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *outputs
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this package shipped to executors, setting the batch size if unset."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)

    @wraps(func)
    def run_with_shared_allocator(batches: Batches) -> Batches:
        with _shared_allocator():
            yield from func(batches)

    return df.mapInArrow(run_with_shared_allocator, schema)


@contextmanager
def _shared_allocator() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory on exit.

    With separate allocators, neither could reuse memory freed by the other, and a worker would
    retain the sum of their peak usage across all its tasks.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``slice_bytes`` bytes of ``text``. Longer texts are not split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
        )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Any]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` computes from it, as declared in ``output_ddl``."""
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)
    text_type = to_arrow_type(df.schema["text"].dataType)

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, slice_bytes):
            values = func(batch["text"].cast(text_type))
            result = batch.drop_columns("text")
            for field in arrow_schema:
                result = result.append_column(
                    field, pa.array(values[field.name], field.type)
                )
            yield result

    return map_batches(
        df, process_batches, StructType([*df.drop("text").schema, *output_schema])
    )
