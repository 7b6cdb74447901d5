"""Run a predefined query: ``python -m cardshelf.llm QUERY --data-dir FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from cardshelf.llm.queries import QUERIES
from cardshelf.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write its full result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="cardshelf.llm", description="Apply one operator to a whole table."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        build_session(args.master), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
