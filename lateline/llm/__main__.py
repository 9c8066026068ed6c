"""``python -m lateline.llm JOB CORPUS OUTPUT``: run one operator on a corpus directory and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from lateline.llm import queries
from lateline.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m lateline.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "corpus", help="the folder with documents.parquet and the other tables"
            )
            subparser.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = get_or_create_session(f"lateline {options.query.__name__}")
    options.query(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
