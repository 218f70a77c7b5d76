"""Command-line interface with one subcommand per job and report. Exits non-zero on failure."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Iterable, Sequence

from eventferry.cli.jobs import JOBS
from eventferry.cli.options import Command
from eventferry.cli.reports import PLAN, REPORTS
from eventferry.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser, which stores the selected command's handler in ``run``."""
    parser = ArgumentParser(
        prog="eventferry", description="Move and monitor device events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_commands(subparsers, [*JOBS, PLAN])
    report = subparsers.add_parser(
        "report", help="Report on a topic, landing folder or archive."
    )
    _add_commands(report.add_subparsers(required=True, metavar="REPORT"), REPORTS)
    return parser


def _add_commands(subparsers, commands: Iterable[Command]) -> None:
    for command in commands:
        description = inspect.cleandoc(command.description).replace("``", "")
        summary = description.partition("\n")[0]
        parser = subparsers.add_parser(
            command.name, help=summary, description=description
        )
        parser.set_defaults(run=command.run)
        for add_options in dict.fromkeys(command.option_groups):
            add_options(parser)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventferry").setLevel(logging.INFO)
    args.run(build_session(), args)
