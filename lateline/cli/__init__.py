"""Command-line interface. Exits with 0 on success, 1 when a check or a job fails, and 2 on a usage error."""

import argparse
import logging
from collections.abc import Sequence

from lateline.cli import analysis, stages, upkeep
from lateline.cli.options import SESSION_OPTIONS, Context
from lateline.session import get_or_create_session

# Maps each command name to its handler and options.
COMMANDS = {
    handler.__name__.replace("_", "-"): (handler, options)
    for module in (stages, upkeep, analysis)
    for handler, options in module.COMMANDS.items()
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler, using the handler's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="lateline", description="Public-transport delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in (options | SESSION_OPTIONS).items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. A handler returns False to signal data quality errors."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lateline").setLevel(logging.INFO)
    spark = get_or_create_session(f"lateline {options.command}", dict(options.conf))
    return 1 if options.run(Context(spark, options)) is False else 0
