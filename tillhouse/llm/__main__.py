"""Run a corpus query on a source directory: ``python -m tillhouse.llm QUERY --source FOLDER``."""

import argparse
import inspect

from tillhouse.llm import queries
from tillhouse.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and function is not queries.read_table
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, function in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
