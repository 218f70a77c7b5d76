"""Size-limited, deterministic samples of labelled documents for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from eventferry.llm.batches import named, pack_columns


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    *,
    id_column: str,
    text: str
) -> DataFrame:
    """Return ``text``, ``label`` and ``draw`` (the id's hash) for the ids with the lowest hashes.

    Labels other than 0 and 1 are dropped, and an id with conflicting labels gets 1. Only the
    ``max_rows`` sampled ids are broadcast, so the join does not shuffle any text. Duplicate rows
    in ``docs`` are preserved in the sample.
    """
    id_labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("double").alias("label")
    )
    valid_labels = id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    hashed_labels = valid_labels.groupBy("id").agg(
        F.max("label").alias("label"), xxhash64("id").alias("draw")
    )
    sampled_labels = hashed_labels.orderBy("draw").limit(max_rows)
    packed = pack_columns(docs, text, [id_column], id=named(id_column))
    return packed.join(broadcast(sampled_labels), "id").select("text", "label", "draw")
