"""CLI commands that run a query and either display the result or write it as Parquet."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventferry.cli import options
from eventferry.cli.jobs import STREAMING_JOBS
from eventferry.cli.options import AddOptions, Command, option
from eventferry.jobs.archive import read_archive
from eventferry.jobs.restore import DEFAULT_RETENTION, expired_dates
from eventferry.plans.catalog import PLANS
from eventferry.reports import (
    archive,
    consumer,
    delivery,
    devices,
    landing,
    store,
    topic,
    traffic,
)
from eventferry.sources.commit_log import (
    committed_files,
    list_landing_files,
    read_commit_log,
)
from eventferry.streaming.alerts import ExportDeadlineMonitor

REPORTABLE_JOBS = {**STREAMING_JOBS, "export-deadline": ExportDeadlineMonitor}


@dataclass(frozen=True)
class ReportInput:
    """A report argument, defined by its CLI options and a function that reads its value."""

    add_options: AddOptions
    read: Callable[[SparkSession, Namespace], object]


RECORDS = ReportInput(
    options.add_topic, lambda spark, args: options.topic(args).read(spark)
)
OFFSET_LOG = ReportInput(options.add_offset_log, options.offset_log)
FILES = ReportInput(
    options.add_landing, lambda spark, args: list_landing_files(spark, args.landing)
)
COMMITS = ReportInput(
    options.add_landing, lambda spark, args: read_commit_log(spark, args.landing)
)
COMMITTED_FILES = ReportInput(
    options.add_landing, lambda spark, args: committed_files(spark, args.landing)
)
OBJECTS = ReportInput(options.add_objects, options.objects)
CONTAINER = ReportInput(options.add_objects, lambda _, args: args.container)
BACKED_UP_OBJECTS = ReportInput(
    options.add_backed_up_objects, options.backed_up_objects
)
SOURCE_CONTAINER = ReportInput(
    options.add_backed_up_objects, lambda _, args: args.container
)
BACKUP_CONTAINER = ReportInput(
    options.add_backed_up_objects, lambda _, args: args.backup_container
)
ARCHIVE = ReportInput(
    options.add_archive, lambda spark, args: read_archive(spark, args.archive)
)
EXPORTED = ReportInput(
    options.add_exported, lambda spark, args: spark.read.parquet(args.exported)
)
TODAY = ReportInput(
    option(
        "--today",
        type=date.fromisoformat,
        metavar="DATE",
        help="default: the current date",
    ),
    lambda _, args: args.today or date.today(),
)
RETENTION = ReportInput(
    option(
        "--days", type=int, default=DEFAULT_RETENTION.days, help="default: %(default)s"
    ),
    lambda _, args: timedelta(days=args.days),
)
WEEK_START = ReportInput(
    option("--week-from", type=date.fromisoformat, required=True, metavar="DATE"),
    lambda _, args: args.week_from,
)


def _build_query_command(
    name: str,
    description: str,
    query_fn: Callable[[SparkSession, Namespace], DataFrame],
    *option_groups: AddOptions,
) -> Command:
    def run(spark: SparkSession, args: Namespace) -> None:
        result_df = query_fn(spark, args)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)

    output = option(
        "--output", metavar="PATH", help="new Parquet folder; default: show some rows"
    )
    return Command(name, description, [*option_groups, output], run)


def _report(
    name: str, report_fn: Callable[..., DataFrame], *inputs: ReportInput
) -> Command:
    def build_report(spark: SparkSession, args: Namespace) -> DataFrame:
        return report_fn(*(spec.read(spark, args) for spec in inputs))

    return _build_query_command(
        name, report_fn.__doc__, build_report, *(spec.add_options for spec in inputs)
    )


REPORTS = [
    _report("offset-gaps", topic.offset_gaps, RECORDS),
    _report("partition-skew", topic.partition_skew, RECORDS),
    _report("latest-by-key", topic.latest_by_key, RECORDS),
    _report("field-census", topic.field_census, RECORDS),
    _report("forecast", traffic.forecast, RECORDS),
    _report("anomalies", traffic.anomalies, RECORDS),
    _report("delays", delivery.daily_delays, RECORDS),
    _report("estimated-delays", delivery.estimated_delays, RECORDS),
    _report("disorder", delivery.disorder, RECORDS),
    _report("duplicates", delivery.duplicates, RECORDS),
    _report("clock-drift", delivery.clock_drift, RECORDS),
    _report("lag", consumer.lag, RECORDS, OFFSET_LOG),
    _report("batch-stats", consumer.batch_stats, RECORDS, OFFSET_LOG),
    _report("landed-lines", landing.landed_lines, COMMITTED_FILES),
    _report("file-index", landing.file_index, COMMITTED_FILES),
    _report("commit-audit", landing.commit_audit, FILES, COMMITS),
    _report("event-copies", landing.event_copies, RECORDS, COMMITTED_FILES, ARCHIVE),
    _report("removable-files", store.removable_files, FILES, OBJECTS, CONTAINER),
    _report("export-backlog", store.export_backlog, FILES, OBJECTS, CONTAINER),
    _report("freshness", store.freshness, COMMITTED_FILES, COMMITS, OBJECTS, CONTAINER),
    _report(
        "backup-audit",
        store.backup_audit,
        BACKED_UP_OBJECTS,
        SOURCE_CONTAINER,
        BACKUP_CONTAINER,
    ),
    _report(
        "restore-plan",
        store.restore_plan,
        FILES,
        COMMITS,
        BACKED_UP_OBJECTS,
        SOURCE_CONTAINER,
        BACKUP_CONTAINER,
    ),
    _report("retention", expired_dates, ARCHIVE, EXPORTED, TODAY, RETENTION),
    _report("field-quality", archive.field_quality, ARCHIVE),
    _report("activity", archive.activity_rollup, ARCHIVE),
    _report("producer-runs", archive.producer_runs, ARCHIVE),
    _report("device-history", devices.history, ARCHIVE),
    _report("sites", devices.sites, ARCHIVE),
    _report("activity-clusters", devices.activity_clusters, ARCHIVE),
    _report("dropout-risk", devices.dropout_risk, ARCHIVE, WEEK_START),
    _build_query_command(
        "distinct-devices",
        "Estimated distinct devices per date, and in the week that ends on it.",
        lambda spark, args: devices.estimate_distinct_devices(
            devices.build_daily_sketches(ARCHIVE.read(spark, args))
        ),
        ARCHIVE.add_options,
    ),
    _build_query_command(
        "tracked",
        "The current rows of a table that a streaming job keeps.",
        lambda spark, args: REPORTABLE_JOBS[args.what](spark, args.table).read(),
        option("what", choices=REPORTABLE_JOBS),
        options.path("--table", "the job's output folder"),
    ),
]

PLAN = _build_query_command(
    "plan",
    "Rehearse a job, or run a report, over a folder of captured tables.",
    lambda spark, args: PLANS[args.name](spark, args.data_dir),
    option("name", choices=sorted(PLANS), metavar="NAME", help="one of: %(choices)s"),
    option(
        "data_dir", metavar="PATH", help="the folder with one <table>.parquet per table"
    ),
)
