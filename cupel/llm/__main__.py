"""Apply one corpus operator to a source folder."""

import argparse
from collections.abc import Sequence
from inspect import getdoc, getmembers, isfunction

from cupel.llm import queries
from cupel.session import build_session

QUERIES = {
    name: function
    for name, function in getmembers(queries, isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cupel.llm", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master, such as local[8]; omit with spark-submit"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=getdoc(query))
        subparser.add_argument(
            "--source", required=True, help="the folder of raw tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else a few rows print"
        )
    args = parser.parse_args(argv)

    result_df = QUERIES[args.query](build_session(args.master), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
