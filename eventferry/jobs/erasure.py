"""Propagate deletions from the topic to the archive and the landed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from eventferry.functions.files import line_bytes, split_lines_keep_ends
from eventferry.jobs.archive import Archive, date_name
from eventferry.operators.decode import parse_events
from eventferry.operators.joins import sparse_lookup_join
from eventferry.schemas import ARRIVAL_ORDER_COLUMNS
from eventferry.sources.files import upload, with_content
from eventferry.sources.folders import materialize
from eventferry.sources.stores import ObjectStore


def find_deleted_publishers(records: DataFrame) -> DataFrame:
    """Return the keys whose latest record is a tombstone, as ``event_publisher``."""
    is_deleted = max_by(isnull("record_value"), struct(*ARRIVAL_ORDER_COLUMNS)).alias(
        "is_deleted"
    )
    keys = (
        records.filter("record_key IS NOT NULL").groupBy("record_key").agg(is_deleted)
    )
    publishers = keys.filter("is_deleted").selectExpr(
        "string(record_key) AS event_publisher"
    )
    return materialize(publishers, "deleted-publishers")


def erase_from_archive(archive: Archive, publishers: DataFrame) -> DataFrame:
    """Rewrite affected dates without the publishers' events; return the ``erased`` count per date.

    Readers stop seeing the rows immediately, but the data stays on disk until the paths in
    ``Archive.superseded`` are deleted.
    """
    matched_events = sparse_lookup_join(
        archive.read(), publishers, ["event_publisher"], "left_semi"
    )
    counts = matched_events.groupBy(date_name().alias("date_name")).agg(
        count("*").alias("erased")
    )
    counts = materialize(counts, "erased-dates")
    if dates := [row.date_name for row in counts.collect()]:
        archive.rewrite(dates, without=publishers)
    return counts


def erase_from_files(
    files: DataFrame, publishers: DataFrame, store: ObjectStore, container: str
) -> DataFrame:
    """Rewrite the ``.json`` files that contain the publishers' events, removing those lines.

    Files are uploaded under their original paths to ``container``, which may be the source folder
    or its export. All other bytes are preserved, and unaffected files are not written. Returns
    each changed ``file_path`` with its count of ``erased`` lines.
    """
    files = files.filter(col("file_path").endswith(".json"))
    indexed_lines = posexplode(split_lines_keep_ends(col("file_content"))).alias(
        "place", "piece"
    )
    lines = with_content(files).select("file_path", indexed_lines)
    lines = lines.withColumn("line", line_bytes(col("piece")))
    events = parse_events(
        lines, ["event_publisher"], ["file_path", "place"], value="line"
    )
    events = materialize(
        events.filter("event_publisher IS NOT NULL"), "line-publishers"
    )
    matched_events = sparse_lookup_join(
        events, publishers, ["event_publisher"], "left_semi"
    )
    line_indices = sort_array(collect_list("place")).alias("places")
    matches_by_file = materialize(
        matched_events.groupBy("file_path").agg(line_indices), "erased"
    )

    affected_files = with_content(
        sparse_lookup_join(files, matches_by_file, ["file_path"])
    )
    remaining_lines = _split_at_indices(
        split_lines_keep_ends(col("file_content")), col("places")
    )
    content = line_bytes(array_join(remaining_lines, ""))
    upload(affected_files.withColumn("file_content", content), store, container)
    return matches_by_file.select(
        "file_path", size("places").cast("bigint").alias("erased")
    )


def _split_at_indices(items: Column, indices: Column) -> Column:
    """Return the array without the elements at the given ascending, zero-based indices."""
    lower_bounds = array_prepend(indices, -1)
    upper_bounds = array_append(indices, size(items))

    def concat_slices(array: Column) -> Column:
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda lo, hi: F.slice(array, lo + 2, hi - lo - 1),
            )
        )

    # Bind the array to a lambda variable so it is evaluated once rather than once per slice.
    return transform(F.array(items), concat_slices)[0]
