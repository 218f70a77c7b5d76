"""Write pages to WARC archives, deduplicating large payloads, and read them back."""

from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    spark_partition_id,
    when,
)

from eventferry.llm.batches import named
from eventferry.llm.shipping import ship_package
from eventferry.llm.warc_source import SCHEMA, WarcDataSource
from eventferry.operators.joins import lookup_join, sparse_lookup_join
from eventferry.operators.parallelism import spread
from eventferry.sources import folders

MIN_REVISIT_BYTES = 1000
# WARC 1.1 profile for a revisit record whose payload is identical to the referenced record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_registration_lock = Lock()


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source in the session and enable predicate pushdown."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves formats through the calling thread's active session, if there is one.
    type(spark)._get_j_spark_session_class(spark._jvm).setActiveSession(
        spark._jsparkSession
    )
    with _registration_lock:
        spark.dataSource.register(WarcDataSource)


def read_records(
    spark: SparkSession, path: str, schema: str = SCHEMA, where: Column | str = "true"
) -> DataFrame:
    """Read the records matching ``where`` from one archive or all archives under a directory.

    See ``warc_source`` for the columns. Omit ``payload`` from the schema unless it is needed.
    ``where`` is pushed down; filters applied to the result are not.
    """
    register(spark)
    cores = spark.sparkContext.defaultParallelism
    reader = spark.read.format("warc").schema(schema).option("min_partitions", cores)
    records = reader.load(folders.qualify_path(spark, path)).filter(where)
    # Spark 4.1 applies the predicates last pushed into a Python source to every scan of it. This
    # nondeterministic filter blocks further pushdown, so all scans use the same predicates.
    return records.filter(spark_partition_id() >= 0)


def write_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Append one WARC record per row to the archives in the directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits of it. Rows tied for that id and pages with
    smaller payloads are all responses. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and null ids rank lowest. Deduplication shuffles the digests and, at most,
    the duplicate payloads.
    """
    spark = pages.sparkSession
    payload = coalesce(named(html).cast("binary"), lit(b""))
    hashed_pages = spread(pages).select(
        named(id_column).alias("page_id"),
        coalesce(make_valid_utf8(named(url)), lit("about:blank")).alias("target_uri"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    by_digest = hashed_pages.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    digest_stats = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    originals = folders.materialize(
        digest_stats.filter("pages > 1").drop("pages"), "originals"
    )

    original_id = col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = sparse_lookup_join(hashed_pages, originals, ["digest"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id"), warc_date).alias("record_id"),
        lit(warc_date).alias("date"),
        "target_uri",
        "page_id",
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id(original_id, warc_date)).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    register(spark)
    writer = records.write.format("warc").option(
        "media_type", "text/html; charset=utf-8"
    )
    writer.mode("append").save(folders.qualify_path(spark, path))


def _record_id(page_id: Column, warc_date: str) -> Column:
    """Build a record id that revisits can recompute and that is stable across task retries."""
    hex_digest = md5(concat_ws(" ", page_id.cast("string"), "digest", lit(warc_date)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Build an index with one row per archived page, using only the archives.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are computed from the stored payload. A revisit
    inherits them from its response, whose page id is in ``refers_to``; all three are null if that
    response is missing from the archives.
    """
    schema = "page_id bigint, record_type string, record_id string, payload binary"
    responses = read_records(spark, path, schema, "record_type = 'response'").select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
    )
    responses = folders.materialize(responses, "responses")
    schema = "page_id bigint, record_type string, refers_to string"
    revisits = read_records(spark, path, schema, "record_type = 'revisit'")
    revisits = folders.materialize(
        revisits.withColumnRenamed("refers_to", "record_id"), "revisits"
    )

    referenced = lookup_join(
        responses, revisits.select("record_id").distinct(), ["record_id"]
    )
    originals = (
        referenced.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup_join(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")
