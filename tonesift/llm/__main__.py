"""Apply one corpus operator, with its production settings, to a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from tonesift.llm import queries
from tonesift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tonesift.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]:
            command = commands.add_parser(
                name, help=inspect.getdoc(query).replace("%", "%%")
            )
            command.add_argument(
                "tables",
                help="folder that holds documents.parquet and the other tables",
            )
            command.add_argument("output", help="new Parquet folder for the result")
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
