"""File pruning for reading a topic's pending messages.

Parquet's min/max statistics are not enough, because they combine the offsets of all topic partitions in a file.
"""

from collections.abc import Container, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tonesift.sources.topics import FolderTopic, Topic

_FILE_NAME_COLUMN = "_metadata.file_name"
_MIN_OFFSET_SENTINEL = -(2**63)


class _OffsetRange(NamedTuple):
    """The offset range of one topic partition within one file."""

    file_name: str
    partition: int
    first_offset: int
    last_offset: int


class Backlog:
    """A view of the records in ``topic`` as of the last ``refresh``. Only a ``FolderTopic`` supports file pruning.

    Other topics are always read in full. As with any file stream, files must be immutable once written.
    """

    def __init__(self, spark: SparkSession, topic: Topic):
        self._spark, self._topic = spark, topic
        self._records: DataFrame | None = None
        self._files: set[str] = set()
        self._spans: list[_OffsetRange] = []

    def refresh(self, cursors: Mapping[int, int]) -> bool:
        """Index the offset ranges of new files and evict those already consumed according to ``cursors``.

        Returns False only if the topic has files and none of them is new.
        """
        self._records = self._topic.read(self._spark)
        files = (
            set(self._records.inputFiles())
            if isinstance(self._topic, FolderTopic)
            else set()
        )
        new_files, self._files = files - self._files, files
        if new_files:
            offset = coalesce("msg_offset", lit(_MIN_OFFSET_SENTINEL))
            by_file = self._in_files(
                uri.rpartition("/")[2] for uri in new_files
            ).groupBy(_FILE_NAME_COLUMN, "msg_partition")
            self._spans += map(
                _OffsetRange._make, by_file.agg(F.min(offset), F.max(offset)).collect()
            )
        self._spans = [
            span
            for span in self._spans
            if (cursor := cursors.get(span.partition)) is None
            or span.last_offset > cursor
        ]
        return bool(new_files) or not files

    def outside(self, excluded_partitions: Container[int]) -> DataFrame:
        """Return all records from files with pending messages for any partition not in ``excluded_partitions``."""
        return self._in_files(
            span.file_name
            for span in self._spans
            if span.partition not in excluded_partitions
        )

    def up_to(self, last_offsets: Mapping[int, int]) -> DataFrame:
        """Return all records from files with pending messages for the given partitions, up to their last offsets."""
        return self._in_files(
            span.file_name
            for span in self._spans
            if (last_offset := last_offsets.get(span.partition)) is not None
            and span.first_offset <= last_offset
        )

    def _in_files(self, names: Iterable[str]) -> DataFrame:
        """Filter records by file name. Spark uses this predicate to prune files before opening any."""
        return (
            self._records.filter(col(_FILE_NAME_COLUMN).isin(sorted(set(names))))
            if self._files
            else self._records
        )
