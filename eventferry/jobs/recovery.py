"""Recovery jobs for a consumer that stopped, skipped its backlog or lost its checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventferry.jobs.ingest import JSON_OPTIONS, land_json, start_ingest
from eventferry.operators.decode import decode
from eventferry.operators.joins import lookup_join, sample_for_skew
from eventferry.schemas import POSITION_COLUMNS
from eventferry.sources import folders
from eventferry.sources.landing import read_landed_ids
from eventferry.sources.offsets import committed_offsets, starting_offsets
from eventferry.sources.tables import SnapshotTable
from eventferry.sources.topics import EARLIEST, Topic
from eventferry.streaming.control import DEFAULT_INTERVAL


def start_takeover(
    topic: Topic,
    offset_log: DataFrame,
    landing_path: str,
    checkpoint_path: str,
    *,
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Ingest from another consumer's last committed offsets, replaying its uncommitted batch.

    Output lines include the record's topic position, so any overlap with the other consumer's
    output can be detected.
    """
    records_df = topic.stream(
        offset_log.sparkSession, checkpoint_path, committed_offsets(offset_log)
    )
    return start_ingest(
        records_df,
        landing_path,
        checkpoint_path,
        keep=POSITION_COLUMNS,
        trigger=trigger,
    )


def backfill_skipped(topic: Topic, offset_log: DataFrame, folder: str) -> DataFrame:
    """Backfill the records before a consumer's starting offsets and return the written rows.

    The offset range is bounded, so this is a batch job. A rerun replaces the previous backfill.
    """
    spark = offset_log.sparkSession
    skipped_df = topic.read(spark, before=starting_offsets(offset_log))
    backfill_table = SnapshotTable(
        spark, folder, file_format="json", options=JSON_OPTIONS
    )
    return backfill_table.replace(decode(skipped_df, keep=POSITION_COLUMNS))


def start_recovery(
    topic: Topic,
    landed_files: DataFrame,
    landing_path: str,
    checkpoint_path: str,
    *,
    only: DataFrame | None = None,
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Replay the topic from the earliest offsets, skipping event IDs already in ``landed_files``.

    Use this to recover from a ``LostCheckpointError``: pass the old folder's committed files, a
    new landing folder and a new checkpoint. The known IDs are persisted once, alongside the
    checkpoint, so micro-batches do not re-parse the old folder. Once this job has caught up, a
    regular ingest can reuse its folder and checkpoint. ``only`` optionally restricts which files
    the known IDs are read from.
    """
    spark = landed_files.sparkSession
    known_ids_path = folders.get_checkpoint_path(checkpoint_path, "known-ids")
    if not folders.exists(spark, known_ids_path):
        with folders.staged(spark, known_ids_path) as staging_path:
            read_landed_ids(landed_files, only).distinct().write.parquet(staging_path)
    known_ids_df = (
        spark.read.schema("event_id string").parquet(known_ids_path).toDF("eventId")
    )
    events_df = decode(topic.stream(spark, checkpoint_path, EARLIEST))
    sample_df = decode(sample_for_skew(topic.read(spark)))
    new_events_df = lookup_join(
        events_df, known_ids_df, ["eventId"], "left_anti", sample=sample_df
    )
    return land_json(new_events_df, landing_path, checkpoint_path, trigger=trigger)
