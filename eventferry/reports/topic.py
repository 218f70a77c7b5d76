"""Topic health reports: offset gaps, partition skew, latest values and schema drift."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, inline, lit, struct, when
from pyspark.sql.types import ArrayType, DataType, StructType

from eventferry.functions.fields import to_hex, value_size_bytes
from eventferry.operators.json_shapes import json_shape, shape_fields
from eventferry.operators.ordering import with_preceding_extreme
from eventferry.schemas import ARRIVAL_ORDER_COLUMNS, EVENT_SCHEMA, PARTITION_COLUMNS


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between each partition's records, which indicate data loss."""
    with_previous = with_preceding_extreme(
        records.select(*PARTITION_COLUMNS, "record_offset", "record_timestamp"),
        "before",
        F.max,
        struct("record_offset", "record_timestamp"),
        keys=PARTITION_COLUMNS,
        position=col("record_offset"),
    )
    return with_previous.selectExpr(
        *PARTITION_COLUMNS,
        "before.record_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - before.record_offset - 1 AS missing_count",
        "before.record_timestamp AS before_timestamp",
        "record_timestamp AS after_timestamp",
    ).filter("missing_count > 0")


def partition_skew(records: DataFrame) -> DataFrame:
    """Report each partition's load relative to the topic mean, and its most frequent key."""
    per_key = records.groupBy(*PARTITION_COLUMNS, "record_key").agg(
        count("*").alias("records"), F.sum(value_size_bytes()).alias("value_bytes")
    )
    has_key = col("record_key").isNotNull()
    top_key = F.min(
        when(has_key, struct((-col("records")).alias("negated"), "record_key"))
    )
    per_partition = per_key.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("records").alias("record_count"),
        F.sum("value_bytes").alias("value_bytes"),
        count("record_key").alias("distinct_keys"),
        F.sum(when(has_key, 0).otherwise(col("records"))).alias("keyless_records"),
        to_hex(top_key["record_key"]).alias("top_key_hex"),
        coalesce(-top_key["negated"], lit(0)).alias("top_key_records"),
    )
    topic_mean = avg("record_count").over(Window.partitionBy("topic"))
    return per_partition.withColumn("load_ratio", col("record_count") / topic_mean)


def latest_by_key(records: DataFrame) -> DataFrame:
    """Return the latest record and ``superseded`` count per key, dropping tombstoned keys.

    The result is equivalent to a compacted topic and can be used to bootstrap a new consumer.
    """
    keyed_records = records.filter(col("record_key").isNotNull())
    latest_records = keyed_records.groupBy("topic", "record_key").agg(
        F.max(struct(*ARRIVAL_ORDER_COLUMNS, "timestamp_type", "record_value")).alias(
            "latest"
        ),
        (count("*") - 1).alias("superseded"),
    )
    active_records = latest_records.filter(col("latest.record_value").isNotNull())
    return active_records.select("topic", "record_key", "latest.*", "superseded")


def field_census(records: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Profile the JSON paths and types in parseable values, flagging the paths in ``schema``."""
    shape = json_shape(col("record_value").cast("string"))
    per_shape = records.groupBy(shape.alias("shape")).agg(
        count("*").alias("record_count"),
        F.min("record_timestamp").alias("first_seen"),
        F.max("record_timestamp").alias("last_seen"),
    )
    return (
        per_shape.select(inline(shape_fields(col("shape"))), "*")
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "in_schema", col("field_path").isin(list(_iter_field_paths(schema)))
        )
    )


def _iter_field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield every field path in a schema, in the format used by ``field_census``."""
    if path:
        yield path
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_field_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_field_paths(data_type.elementType, f"{path}[]")
