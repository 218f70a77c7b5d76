"""Run one operator on a dataset directory: ``python -m eventferry.llm NAME DATA_DIR OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from eventferry.llm.plans import PLANS
from eventferry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to the process arguments."""
    parser = ArgumentParser(
        prog="python -m eventferry.llm", description="Prepare training data."
    )
    subcommands = parser.add_subparsers(required=True, metavar="NAME")
    for plan in PLANS:
        command = subcommands.add_parser(
            plan.__name__, help=plan.__doc__.replace("%", "%%")
        )
        command.add_argument(
            "data_dir", help="the folder with one <table>.parquet per table"
        )
        command.add_argument("output", help="new Parquet folder")
        command.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
