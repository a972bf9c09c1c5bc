"""Commands for listing and running the built-in queries."""

import inspect

from pyspark.sql import SparkSession

from roadflow.cli.options import Arguments, CommandGroup, save_or_show
from roadflow.plans.catalogue import discover_queries

command = CommandGroup()


@command()
def list_queries(spark: SparkSession, args: Arguments) -> None:
    """Print the name and description of each built-in query."""
    for name, query_func in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_func)}")


@command(
    ("name", {"help": "one of the names that list-queries prints"}), "--data", "--save"
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query against a dataset directory."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(f"There is no query named {args.name}")
    save_or_show(queries[args.name](spark, args.data), args)
