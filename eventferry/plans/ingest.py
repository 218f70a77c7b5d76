"""Plans that run the ingest jobs on the captured topic, including restart and recovery cases."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    posexplode,
    row_number,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructField

from eventferry.functions.fields import entry_count, has_id
from eventferry.functions.json_text import decode_utf8
from eventferry.functions.times import format_interval
from eventferry.jobs import ingest, recovery, redrive
from eventferry.operators.decode import HEADER_COLUMNS, entries, event_columns
from eventferry.operators.parallelism import estimate_task_count
from eventferry.plans.workspace import Workspace, select_line_headers
from eventferry.schemas import POSITION_COLUMNS, POSITIONED_EVENT_SCHEMA, event_schema
from eventferry.sources.commit_log import (
    COMMIT_LOG,
    get_latest_committed_batch_id,
    build_log_files,
)
from eventferry.sources.dataset import Dataset
from eventferry.sources.feeds import deliver, stream_feed
from eventferry.sources.files import upload
from eventferry.sources.landing import read_landed_batches
from eventferry.sources.stores import FolderStore
from eventferry.sources.topics import LATEST, FolderTopic
from eventferry.streaming.control import (
    AVAILABLE_NOW,
    LostCheckpointError,
    wait_until_caught_up,
    finish,
)
from eventferry.streaming.progress import ProgressRecorder
from eventferry.streaming.replay import (
    split_into_equal_intervals,
    split_log_at,
    replay_live,
    replay_with_restarts,
    split_at_times,
)

EXTENDED_EVENT_SCHEMA = event_schema(
    extra_fields=[StructField("firmware", StringType())],
    extra_device_fields=[StructField("battery", IntegerType())],
)


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the device topic as nested JSON Lines and return one row per landed device entry."""
    workspace = Workspace(spark, "ingest")
    finish(workspace.start_ingest(topic=Dataset(spark, data_dir).topic()))
    events = workspace.landed().select(event_columns())
    return entries(events, [*HEADER_COLUMNS, entry_count().alias("entry_count")])


def sink_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines written by the ingest job, exactly as downstream readers see them."""
    workspace = Workspace(spark, "sink")
    finish(workspace.start_ingest(topic=Dataset(spark, data_dir).topic()))
    return spark.read.text(workspace.landing, lineSep="\n").toDF("line")


def source_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture raw records from all topics and return them with keys and values as strings."""
    workspace = Workspace(spark, "capture")
    records = workspace.records(Dataset(spark, data_dir).topic(None))
    finish(
        ingest.start_capture(
            records, workspace.landing, workspace.checkpoint, trigger=AVAILABLE_NOW
        )
    )
    return spark.read.load(workspace.landing, "parquet", ingest.CAPTURED_RECORD).select(
        "topic",
        *POSITION_COLUMNS,
        "record_timestamp",
        "timestamp_type",
        decode_utf8(col("record_key")).alias("key_text"),
        decode_utf8(col("record_value")).alias("value_text"),
        octet_length("record_value").cast("bigint").alias("value_bytes"),
    )


def ingest_device_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the device topic into a flat, typed table of device rows."""
    workspace = Workspace(spark, "device-table")
    records = workspace.records(Dataset(spark, data_dir).topic())
    finish(
        ingest.start_device_table(
            records, workspace.landing, workspace.checkpoint, trigger=AVAILABLE_NOW
        )
    )
    return spark.read.load(workspace.landing, "parquet", ingest.DEVICE_ROW)


def _run_validating_ingest(
    workspace: Workspace, data: Dataset
) -> ingest.ValidatingIngest:
    job = ingest.ValidatingIngest(
        workspace.spark, workspace.path("valid"), workspace.path("quarantine")
    )
    finish(
        job.start(workspace.records(data.topic()), workspace.checkpoint, AVAILABLE_NOW)
    )
    return job


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation and return the union of the valid and quarantined records."""
    job = _run_validating_ingest(
        Workspace(spark, "quarantine"), Dataset(spark, data_dir)
    )
    valid_records = job.landed.read().select(
        *POSITION_COLUMNS,
        lit(ingest.VALID).alias("verdict"),
        col("eventId").alias("event_id"),
    )
    size = octet_length("record_value").cast("bigint").alias("quarantined_bytes")
    quarantined_records = job.quarantine.read().select(
        *POSITION_COLUMNS, "verdict", "event_id", size
    )
    return valid_records.unionByName(quarantined_records, allowMissingColumns=True)


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic, redrive quarantined records and return the recovered device entries."""
    workspace = Workspace(spark, "redrive")
    quarantine = _run_validating_ingest(workspace, Dataset(spark, data_dir)).quarantine
    records = stream_feed(spark, quarantine.path, quarantine.schema)
    checkpoint = workspace.path("redrive-checkpoint")
    finish(
        redrive.start_redrive(
            records, workspace.landing, checkpoint, trigger=AVAILABLE_NOW
        )
    )
    events = workspace.landed(POSITIONED_EVENT_SCHEMA).select(
        *POSITION_COLUMNS, *event_columns()
    )
    return entries(events, [*POSITION_COLUMNS, *HEADER_COLUMNS])


def job_ingest_from_latest(
    spark: SparkSession, data_dir: str, *, first_start: str = "2025-03-10"
) -> DataFrame:
    """Start from the latest offsets, stop, and restart after the remaining records arrive."""
    workspace = Workspace(spark, "from-latest")
    chunks = split_log_at(Dataset(spark, data_dir).stored_records(), first_start)
    replay_with_restarts(
        chunks,
        workspace.topic.path,
        lambda trigger: workspace.start_ingest(trigger, start=LATEST),
    )
    return select_line_headers(workspace.landed())


def stream_start_latest(
    spark: SparkSession, data_dir: str, *, first_start: str = "2025-03-10"
) -> DataFrame:
    """Stream from the latest offsets in one run and return landed offset ranges by partition."""
    workspace = Workspace(spark, "start-latest")
    backlog, new_records = split_log_at(
        Dataset(spark, data_dir).stored_records(), first_start
    )
    backlog.deliver(workspace.topic.path)
    replay_live(
        [new_records],
        workspace.topic.path,
        lambda trigger: workspace.start_ingest(
            trigger, start=LATEST, keep=POSITION_COLUMNS
        ),
    )
    return _get_landed_offset_ranges(workspace.landed(POSITIONED_EVENT_SCHEMA))


def _get_landed_offset_ranges(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys, "record_partition").agg(
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        count("*").alias("line_count"),
    )


def job_ingest_restart(
    spark: SparkSession, data_dir: str, *, stop_at: str = "2025-03-14"
) -> DataFrame:
    """Run the ingest job three times on one checkpoint and tag each line with its run number.

    The last run has no new records to process.
    """
    workspace = Workspace(spark, "restart")
    run_number = lit(1)
    for chunk in split_log_at(Dataset(spark, data_dir).stored_records(), stop_at):
        replay_with_restarts([chunk], workspace.topic.path, workspace.start_ingest)
        run_number += (
            col("batch_id") > get_latest_committed_batch_id(spark, workspace.landing)
        ).cast("int")
    finish(workspace.start_ingest())
    lines = read_landed_batches(spark, workspace.landing).withColumn(
        "run_number", run_number
    )
    return select_line_headers(lines, ["run_number"])


def stream_checkpoint_resume(
    spark: SparkSession, data_dir: str, *, stop_at: str = "2025-03-14"
) -> DataFrame:
    """Return each partition's landed offset ranges before and after a restart.

    Resuming from the checkpoint leaves no gaps or overlaps.
    """
    workspace = Workspace(spark, "resume")
    chunks = split_log_at(Dataset(spark, data_dir).stored_records(), stop_at)
    replay_with_restarts(
        chunks,
        workspace.topic.path,
        lambda trigger: workspace.start_ingest(trigger, keep=POSITION_COLUMNS),
    )
    return _get_landed_offset_ranges(
        read_landed_batches(spark, workspace.landing, POSITIONED_EVENT_SCHEMA),
        "batch_id",
    )


def stream_append_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed lines per event ID after two micro-batches.

    In append mode, a resent event adds a new line and never updates an existing one.
    """
    workspace = Workspace(spark, "append")
    chunks = split_into_equal_intervals(
        Dataset(spark, data_dir).stored_records(), "record_timestamp"
    )
    replay_live(chunks, workspace.topic.path, workspace.start_ingest)
    grouped_by_id = workspace.landed().groupBy(col("eventId").alias("event_id"))
    return grouped_by_id.agg(count("*").alias("line_count"))


def stream_trigger_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[str] = ("2025-03-12", "2025-03-17"),
    interval: str = "100 milliseconds",
) -> DataFrame:
    """Replay records in chunks to a running ingest query and return counts per micro-batch."""
    workspace = Workspace(spark, "interval")
    chunks = split_at_times(
        Dataset(spark, data_dir).stored_records(), "record_timestamp", cuts
    )
    replay_live(chunks, workspace.topic.path, workspace.start_ingest, interval)
    batch_counts = (
        read_landed_batches(spark, workspace.landing)
        .groupBy("batch_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct(when(has_id("eventId"), col("eventId"))).alias(
                "distinct_ids"
            ),
        )
    )
    # Only one row per chunk remains, so an unpartitioned window is safe.
    batch_number = row_number().over(Window.orderBy("batch_id"))
    return batch_counts.select(
        batch_number.alias("batch_number"), "line_count", "distinct_ids"
    )


def stream_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 4,
    interval: timedelta = timedelta(milliseconds=250),
) -> DataFrame:
    """Ingest the whole topic with a rate limit and return progress metrics per micro-batch."""
    workspace = Workspace(spark, "progress")
    records = Dataset(spark, data_dir).stored_records()
    files_per_batch = estimate_task_count(records)
    deliver(
        records.repartition(batches * files_per_batch, *POSITION_COLUMNS),
        workspace.topic.path,
    )
    topic = FolderTopic(
        workspace.topic.path, options={"maxFilesPerTrigger": str(files_per_batch)}
    )
    recorder = ProgressRecorder(
        spark, topic, workspace.checkpoint, workspace.path("metrics"), interval
    )
    observed = recorder.observe(workspace.records(topic))
    trigger = format_interval(interval)
    with recorder.recording():
        query = ingest.start_ingest(
            observed, workspace.landing, workspace.checkpoint, trigger=trigger
        )
        try:
            wait_until_caught_up(query)
        finally:
            query.stop()
    return recorder.read()


def ingest_schema_upgrade(
    spark: SparkSession, data_dir: str, *, upgrade_at: str = "2025-03-16"
) -> DataFrame:
    """Restart the ingest job with an extended schema and read its old and new files together."""
    workspace = Workspace(spark, "upgrade")
    before_upgrade, after_upgrade = split_log_at(
        Dataset(spark, data_dir).stored_records(), upgrade_at
    )
    before_upgrade.deliver(workspace.topic.path)
    finish(workspace.start_ingest())
    after_upgrade.deliver(workspace.topic.path)
    finish(workspace.start_ingest(schema=EXTENDED_EVENT_SCHEMA))
    exploded_devices = posexplode("data.devices").alias("entry_index", "entry")
    device_entries = workspace.landed(EXTENDED_EVENT_SCHEMA).select(
        "eventId", "firmware", exploded_devices
    )
    return device_entries.filter(col("entry.deviceId").isNotNull()).selectExpr(
        "eventId AS event_id",
        "firmware",
        "entry_index",
        "entry.deviceId AS device_id",
        "entry.age",
        "entry.battery",
    )


def ingest_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion from the stopped consumer's last committed offsets."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "takeover")
    offset_log = data.table("checkpoint_offsets")
    finish(
        recovery.start_takeover(
            data.topic(),
            offset_log,
            workspace.landing,
            workspace.checkpoint,
            trigger=AVAILABLE_NOW,
        )
    )
    return select_line_headers(
        workspace.landed(POSITIONED_EVENT_SCHEMA), POSITION_COLUMNS
    )


def ingest_backfill_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the records that the consumer skipped by starting from the latest offsets."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "backfill")
    lines = recovery.backfill_skipped(
        data.topic(), data.table("checkpoint_offsets"), workspace.landing
    )
    return select_line_headers(lines, POSITION_COLUMNS)


def ingest_after_lost_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion for the captured landing folder after its checkpoint is lost.

    If the folder has any commits, a normal start raises ``LostCheckpointError`` and the missing
    events are written to a new landing folder instead.
    """
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "recovery")
    commits = data.table("sink_commits")
    old_workspace = Workspace(spark, "lost")
    # Startup only checks the latest batch in the commit log, so restoring that batch is enough.
    latest_commits = commits.filter(
        col("batch_id") == lit(commits.agg(F.max("batch_id")).first()[0])
    )
    upload(
        build_log_files(latest_commits), FolderStore(old_workspace.landing), COMMIT_LOG
    )
    try:
        finish(old_workspace.start_ingest(topic=data.topic()))
        return select_line_headers(old_workspace.landed())
    except LostCheckpointError:
        files = data.table("landed_files")
        committed_names = data.committed_names()
        query = recovery.start_recovery(
            data.topic(),
            files,
            workspace.landing,
            workspace.checkpoint,
            only=committed_names,
            trigger=AVAILABLE_NOW,
        )
    finish(query)
    return select_line_headers(workspace.landed())
