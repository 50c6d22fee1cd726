"""Append-only directories of Parquet parts, each committed atomically and exactly once.

Marker files in a hidden index point to the latest part and to the part for each label, so appends and
lookups take a constant number of file operations. A marker is written before its part is committed, and
is valid only once that part exists.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tonesift.sources import filesystem, tables

_NAME = r"(\d{10})-(.+)"


class Part(NamedTuple):
    """A sequentially numbered subdirectory whose label serves as an idempotency key."""

    number: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.label}"


def latest_part(spark: SparkSession, folder: str) -> Part | None:
    """Return the last committed part. Falls back to a directory listing only during a write or after a failed one."""
    if part := _read_part_marker(spark, folder, "latest"):
        return part
    return max(
        filter(None, map(_parse_part_name, filesystem.list_names(spark, folder))),
        default=None,
    )


def find_part_by_label(spark: SparkSession, folder: str, label: str) -> Part | None:
    return _read_part_marker(spark, folder, f"label-{label}")


@contextmanager
def adding(spark: SparkSession, folder: str, label: str) -> Iterator[tuple[Part, str]]:
    """Yield the next part and a staging path to write it to, then commit on exit.

    If ``label`` is already committed, yield its existing part and discard the staged data.
    """
    part = existing = find_part_by_label(spark, folder, label)
    if existing is None:
        latest = latest_part(spark, folder)
        part = Part(latest.number + 1 if latest else 1, label)
    with filesystem.drafting(spark, folder, part.name) as staging_path:
        yield part, staging_path
        for marker in () if existing else ("latest", f"label-{label}"):
            filesystem.write_bytes(
                spark, f"{folder}/_index/{marker}", part.name.encode(), overwrite=True
            )


def write_once(df: DataFrame, folder: str, name: str) -> None:
    """Idempotently write ``df`` as Parquet to ``folder/name``.

    ``df`` is evaluated even if the output exists, because a stateful stream must execute a replayed batch to
    rebuild its state.
    """
    with filesystem.drafting(df.sparkSession, folder, name) as staging_path:
        df.write.parquet(staging_path)


def read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows committed to ``folder``, or return an empty DataFrame if there are none."""
    if not filesystem.exists(spark, folder):
        return tables.create_small_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def _read_part_marker(spark: SparkSession, folder: str, note: str) -> Part | None:
    part = _parse_part_name(
        filesystem.read_text(spark, f"{folder}/_index/{note}") or ""
    )
    return part if part and filesystem.exists(spark, f"{folder}/{part.name}") else None


def _parse_part_name(name: str) -> Part | None:
    match = re.fullmatch(_NAME, name)
    return match and Part(int(match[1]), match[2])
