"""Run a predefined corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tickbars.llm.queries import QUERIES
from tickbars.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="tickbars.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries))
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and embeddings.parquet",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries[args.query](build_session(args.query), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
