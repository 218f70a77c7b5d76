"""Shared CLI option groups, and helpers that build sources and sinks from parsed arguments."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventferry.functions.envelope import DEFAULT_PUBLISHER, FIRST_COUNTER
from eventferry.functions.times import format_interval
from eventferry.jobs.export import DEFAULT_CONTAINER
from eventferry.jobs.flows import PipelineRoute
from eventferry.jobs.publish import Producer
from eventferry.reports.store import BACKUP_CONTAINER
from eventferry.sources.commit_log import committed_files, list_landing_files
from eventferry.sources.files import list_objects
from eventferry.sources.offsets import read_offset_log
from eventferry.sources.stores import (
    TOKEN_HEADER,
    FolderStore,
    HttpStore,
    PasswordLogin,
)
from eventferry.sources.topics import (
    DEVICE_TOPIC,
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from eventferry.streaming.control import AVAILABLE_NOW

AddOptions = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    name: str
    description: str
    option_groups: Sequence[AddOptions]
    run: CommandHandler


def option(*names: str, **kwargs: object) -> AddOptions:
    """Return a single-option group that forwards its arguments to ``add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def path(name: str, help_text: str) -> AddOptions:
    """Return a single-option group for a required path."""
    return option(name, required=True, metavar="PATH", help=help_text)


add_archive = path("--archive", "Parquet table of archived events")
add_checkpoint = path("--checkpoint", "durable folder for the stream's progress")
add_exported = path("--exported", "Parquet table of exported objects with their bytes")
add_landing = path("--landing", "the landing folder")
add_output = path("--output", "where the job writes")
add_container = option(
    "--container", default=DEFAULT_CONTAINER, help="default: %(default)s"
)


def add_topic(parser: ArgumentParser) -> None:
    backend = parser.add_mutually_exclusive_group(required=True)
    backend.add_argument("--brokers", help="Kafka bootstrap servers")
    backend.add_argument(
        "--record-folder", metavar="PATH", help="Parquet records instead of Kafka"
    )
    parser.add_argument("--topic", default=DEVICE_TOPIC, help="default: %(default)s")
    parser.add_argument(
        "--partitions", type=int, help="the topic's count; for a folder, 1"
    )
    parser.add_argument(
        "--topic-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed to Spark's Kafka or file source; may be repeated",
    )


def topic(args: Namespace) -> Topic:
    topic_options = dict(pair.split("=", 1) for pair in args.topic_option)
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, args.partitions, topic_options)
    return FolderTopic(
        args.record_folder, args.topic, args.partitions or 1, topic_options
    )


def add_trigger(parser: ArgumentParser) -> None:
    add_checkpoint(parser)
    parser.add_argument(
        "--interval", type=float, default=30, metavar="SECONDS", help="default: 30"
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )


def trigger(args: Namespace) -> str:
    return (
        AVAILABLE_NOW
        if args.once
        else format_interval(timedelta(seconds=args.interval))
    )


def add_consumer(parser: ArgumentParser) -> None:
    add_topic(parser)
    add_trigger(parser)
    parser.add_argument(
        "--start",
        choices=[LATEST, EARLIEST],
        default=LATEST,
        help="where a new checkpoint begins; default: %(default)s",
    )


def records(spark: SparkSession, args: Namespace) -> DataFrame:
    return topic(args).stream(spark, args.checkpoint, args.start)


def add_producer(parser: ArgumentParser) -> None:
    path("--table", "Parquet table of device readings")(parser)
    add_topic(parser)
    parser.add_argument("--key", default=DEFAULT_PUBLISHER, help="default: %(default)s")
    parser.add_argument(
        "--publisher", default=DEFAULT_PUBLISHER, help="default: %(default)s"
    )
    parser.add_argument(
        "--first-counter", type=int, default=FIRST_COUNTER, help="default: %(default)s"
    )


def build_producer(args: Namespace) -> Producer:
    return Producer(args.publisher, args.key, args.first_counter)


def add_keyed_table(parser: ArgumentParser) -> None:
    path("--table", "any Parquet table")(parser)
    add_topic(parser)
    parser.add_argument("--key-column", required=True)
    parser.add_argument(
        "--order-by",
        nargs="*",
        default=[],
        metavar="COLUMN",
        help="the order within a key",
    )


def add_store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="an HTTP(S) address, or a folder"
    )
    add_container(parser)
    # Read credentials from files to keep secrets out of the process list.
    credentials = parser.add_mutually_exclusive_group()
    credentials.add_argument(
        "--token-file", type=Path, help="holds the token of an HTTP store"
    )
    credentials.add_argument(
        "--login-file",
        type=Path,
        help="JSON with the address, tenant, user and password to log in",
    )


def store(args: Namespace) -> FolderStore | HttpStore:
    if not args.store.startswith(("http://", "https://")):
        return FolderStore(args.store)
    if args.login_file:
        return HttpStore(
            args.store, login=PasswordLogin(**json.loads(args.login_file.read_text()))
        )
    headers = (
        {TOKEN_HEADER: args.token_file.read_text().strip()} if args.token_file else {}
    )
    return HttpStore(args.store, headers)


def route(args: Namespace) -> PipelineRoute:
    return PipelineRoute(
        topic(args), args.landing, args.checkpoint, store(args), args.container
    )


def add_objects(parser: ArgumentParser) -> None:
    add_store(parser)
    parser.add_argument(
        "--listing",
        metavar="PATH",
        help="Parquet table of the objects; default: ask the store",
    )


def objects(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.listing:
        return spark.read.parquet(args.listing)
    return list_objects(spark, store(args), args.container)


def add_backed_up_objects(parser: ArgumentParser) -> None:
    add_objects(parser)
    parser.add_argument(
        "--backup-container", default=BACKUP_CONTAINER, help="default: %(default)s"
    )


def backed_up_objects(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.listing:
        return objects(spark, args)
    return objects(spark, args).union(
        list_objects(spark, store(args), args.backup_container)
    )


def add_files(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", metavar="PATH", help="every file in this folder")
    source.add_argument(
        "--committed", metavar="PATH", help="the committed files in this folder"
    )
    source.add_argument(
        "--file-table", metavar="PATH", help="Parquet table of paths and bytes"
    )


def files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.file_table:
        return spark.read.parquet(args.file_table)
    if args.committed:
        return committed_files(spark, args.committed)
    return list_landing_files(spark, args.landing)


def add_offset_log(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--consumer", metavar="PATH", help="checkpoint of a stream from Kafka"
    )
    source.add_argument(
        "--offset-log", metavar="PATH", help="Parquet table of logged offsets"
    )


def offset_log(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.offset_log:
        return spark.read.parquet(args.offset_log)
    return read_offset_log(spark, args.consumer)
