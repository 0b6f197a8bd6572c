"""Run a text query from the command line: ``python -m scoutline.llm QUERY DATA_DIR OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scoutline.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="scoutline.llm",
        description="Apply a text operator to the tables of a data folder.",
    )
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet and, where needed, labels and benchmark",
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](
        SparkSession.builder.getOrCreate(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
