"""Argument parsing and command dispatch. Exits with code 1 on invalid input or a failed check."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from roadflow.cli import archive, loading, models, queries, results, streams
from roadflow.cli.options import OPTIONS
from roadflow.session import build_session

log = logging.getLogger("roadflow")

_COMMAND_GROUPS = (loading, results, archive, streams, models, queries)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "roadflow", description="Spark jobs for road-sensor readings."
    )
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for group in _COMMAND_GROUPS:
        for handler, options in group.command.options.items():
            subparser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
                formatter_class=argparse.ArgumentDefaultsHelpFormatter,
            )
            subparser.set_defaults(run=handler)
            for option in options:
                name, kwargs = (
                    (option, OPTIONS[option]) if isinstance(option, str) else option
                )
                subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    app_name = f"roadflow {args.run.__name__}"
    spark = SparkSession.getActiveSession() or build_session(app_name, args.web_ui)
    try:
        args.run(spark, args)
    except (AnalysisException, FileExistsError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0
