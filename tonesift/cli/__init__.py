"""Command-line interface. Run ``tonesift <command> --help`` for each command's usage."""

import argparse
import logging
from collections.abc import Sequence

from tonesift.cli import batch, collecting, streams, training
from tonesift.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonesift", description="Collect, clean and classify user comments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (collecting, streams, batch, training):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tonesift").setLevel(logging.INFO)
    spark = build_session()
    args.job(spark, args)
    if getattr(args, "follow", False):
        spark.streams.awaitAnyTermination()
