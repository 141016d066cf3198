"""Apply one corpus operator to a data directory: python -m nadirflow.llm NAME DATA OUT."""

import argparse
import inspect

from nadirflow.llm import queries
from nadirflow.session import build_session


def main() -> None:
    """Run the named query and write its result as Parquet to a new directory."""
    parser = argparse.ArgumentParser(prog="nadirflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data", help="the folder of the input tables")
            subparser.add_argument("target", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    with build_session(f"nadirflow {args.query.__name__}") as spark:
        args.query(spark, args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
