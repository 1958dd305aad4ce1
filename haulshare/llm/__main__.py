"""CLI that writes the result of one corpus query: ``python -m haulshare.llm NAME CORPUS_FOLDER OUTPUT_FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from haulshare.llm import queries
from haulshare.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: func
        for name, func in functions
        if list(inspect.signature(func).parameters) == ["spark", "folder"]
    }
    parser = argparse.ArgumentParser(
        "haulshare.llm", description="Run one operator over a whole corpus."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "output", help="where to write the result; it must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.name](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
