"""Synthetic test data. All addresses, numbers and credentials are fake."""

import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "x",
    "two  Words",
    " two words\n",
    "It's 42°C in İstanbul   　\n\n  ΟΔΟΣ é ́ <|endoftext|>",
    "정 😀😀 \u0085 \x1f \x00 end   ",
    "same line\nsame line\n\n \nsame line\r\n \na b c d e a b c d e f",
]
LONG_WORD = "a1" * 100_000

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row id key Score spans size kept length word page label _salt a.b".split()
)


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    syllables = "an be co di en fa gu ha in jo ka le mi no pu ra se ti".split()
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip(" ,.\n") + "."


@cache
def _generate_long_text() -> str:
    return generate_prose(random.Random(0), 400_000)


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank and multibyte texts, plus texts longer than a batch slice."""
    return [*EDGE_CASE_TEXTS, LONG_WORD, _generate_long_text()]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs from 0 and extra columns to expose name collisions."""
    return make_df_with_extra_columns(spark, enumerate(texts))


def make_df_with_extra_columns(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (
        lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return spark.createDataFrame(table).repartition(2).select("*", *extra_columns)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def write_corpus(folder: Path, texts: list[str | None]) -> str:
    """Write a Parquet corpus that uses the texts as both documents and pages, with null labels."""
    ids = pa.array(range(len(texts)), pa.int64())
    content = pa.array(texts, pa.string())
    null_strings, null_ints = (
        pa.nulls(len(texts), dtype) for dtype in (pa.string(), pa.int32())
    )
    metadata = {
        "lang": null_strings,
        "source": null_strings,
        "n_chars": null_ints.cast(pa.int64()),
    }
    tables = {
        "documents": {"doc_id": ids, "text": content, **metadata},
        "labels": {"doc_id": ids, "quality": null_ints, "toxic": null_ints},
        "pages": {"page_id": ids, "url": null_strings, "html": content},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
