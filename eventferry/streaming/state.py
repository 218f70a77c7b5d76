"""Stateful operators for streaming jobs. All require the update output mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct


def aggregate_updated_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each micro-batch's keys with their running ``aggregates`` and an ``is_new`` flag.

    A key is new if all its rows have the same batch timestamp. Spark checkpoints that timestamp,
    so a retried batch produces the same result.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def deduplicate_by_first_arrival(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Emit each key once, in its first micro-batch, keeping the row that sorts first by ``fields``.

    ``dropDuplicates`` would keep an arbitrary row and shuffle every row of a hot key to one task.
    Partial aggregation combines those rows before the shuffle.
    """
    updated_keys_df = aggregate_updated_keys(
        df, keys, F.min(struct(*fields)).alias("least")
    )
    return updated_keys_df.filter("is_new").select(*keys, "least.*")
