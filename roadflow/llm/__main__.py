"""Run a predefined query on a corpus folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadflow.llm import queries
from roadflow.plans.catalogue import get_module_queries
from roadflow.session import build_session
from roadflow.sources.parquet import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("roadflow.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_queries(queries).items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--data", required=True, help="corpus folder")
        command.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"roadflow {args.query.__name__}"
    )
    write_parquet(args.query(spark, args.data), args.save)


if __name__ == "__main__":
    main()
