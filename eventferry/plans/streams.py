"""Plans that replay the captured topic through the streaming jobs that maintain derived tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventferry.plans.workspace import Workspace, select_line_headers
from eventferry.schemas import POSITION_COLUMNS
from eventferry.sources.dataset import Dataset
from eventferry.streaming.alerts import ExportDeadlineMonitor, InactivityAlerts
from eventferry.streaming.control import AVAILABLE_NOW, finish
from eventferry.streaming.dedup import DeduplicatingIngest
from eventferry.streaming.devices import (
    DeviceStates,
    HeavyHitterDetector,
    NewDeviceDetector,
)
from eventferry.streaming.replay import split_into_equal_intervals, replay_with_restarts
from eventferry.streaming.windows import ActiveDevices, DeviceSessions, WindowCounts


def _replay_topic(
    data: Dataset,
    workspace: Workspace,
    start: Callable[[DataFrame, str, str], StreamingQuery],
) -> None:
    """Replay the device topic through a job, restarting the job halfway through the time range."""
    replay_with_restarts(
        split_into_equal_intervals(data.stored_records(), "record_timestamp"),
        workspace.topic.path,
        lambda trigger: start(workspace.records(), workspace.checkpoint, trigger),
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events, deduplicating by event ID even across a restart."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "dedup")
    job = DeduplicatingIngest(spark, workspace.landing)
    _replay_topic(data, workspace, job.start)
    return select_line_headers(job.read(), POSITION_COLUMNS)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per publisher in five-minute event-time windows."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "windows")
    job = WindowCounts(spark, workspace.path("counts"), workspace.path("set-aside"))
    _replay_topic(data, workspace, job.start)
    return job.read()


def stream_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active device counts over one-hour windows that slide every 15 minutes."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "active")
    job = ActiveDevices(spark, workspace.path("active"))
    _replay_topic(data, workspace, job.start)
    return job.read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's sightings using a five-minute inactivity gap."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "sessions")
    job = DeviceSessions(spark, workspace.path("sessions"))
    _replay_topic(data, workspace, job.start)
    return job.read()


def stream_device_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each device's latest state from the archive, then upsert from the topic."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "states")
    job = DeviceStates(spark, workspace.path("states"))
    job.initialize(data.table("landed_events"))
    _replay_topic(data, workspace, job.start)
    return job.read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and resolved alerts for publishers that were inactive for over 24 hours."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "silence")
    job = InactivityAlerts(spark, workspace.path("silence"))
    _replay_topic(data, workspace, job.start)
    return job.read()


def stream_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each device that is not in the archive."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "newcomers")
    job = NewDeviceDetector(spark, workspace.path("newcomers"))
    job.initialize(data.table("landed_events"))
    _replay_topic(data, workspace, job.start)
    return job.read()


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: devices with at least 0.5% of the topic's sightings."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "heavy")
    job = HeavyHitterDetector(spark, workspace.path("heavy"))
    finish(
        job.start(workspace.records(data.topic()), workspace.checkpoint, AVAILABLE_NOW)
    )
    return job.read()


def stream_export_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each committed file was uploaded within six hours of its commit."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "deadline")
    job = ExportDeadlineMonitor(spark, workspace.path("deadlines"))
    commits = data.stream("sink_commits")
    objects = data.stream("stored_objects")
    finish(job.start(commits, objects, workspace.checkpoint, AVAILABLE_NOW))
    return job.read()
