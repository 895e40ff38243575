"""Run one of the corpus queries on a folder of tables and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstone.llm import queries
from tillstone.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    ):
        command = commands.add_parser(name, help=inspect.getdoc(query))
        command.add_argument(
            "--tables",
            required=True,
            help="folder that holds the input tables as NAME.parquet",
        )
        command.add_argument(
            "--output",
            required=True,
            help="new folder to write the result to, as Parquet",
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
