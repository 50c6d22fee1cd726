"""A persistent outbox that tracks sent rows, so rerunning a job sends only new ones."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tonesift.sources import filesystem, parts, scratch


def send_new(
    df: DataFrame,
    keys: Sequence[str],
    outbox_path: str,
    send: Callable[[DataFrame, str], None],
) -> int:
    """Call ``send`` with the rows whose ``keys`` are not yet in the outbox, along with a delivery ID.

    Rows are written to the outbox before they are sent. If a run fails in between, the next one retries
    with the same delivery ID, which ``FolderTopic`` uses to deduplicate. Returns the number of new rows.
    """
    spark, schema = df.sparkSession, df.schema.toDDL()

    def send_if_pending(part: parts.Part | None) -> None:
        if part and not filesystem.exists(
            spark, sent_marker := f"{outbox_path}/{part.name}/_sent"
        ):
            send(
                parts.read_parts(spark, f"{outbox_path}/{part.name}", schema),
                part.label,
            )
            filesystem.write_bytes(spark, sent_marker, b"")

    send_if_pending(parts.latest_part(spark, outbox_path))
    with scratch.workspace(spark, "outbox") as materialize:
        new_df = materialize(
            df.join(
                parts.read_parts(spark, outbox_path, schema), list(keys), "left_anti"
            )
        )
        if n_new := new_df.count():
            with parts.adding(spark, outbox_path, uuid.uuid4().hex) as (
                part,
                staging_path,
            ):
                new_df.write.parquet(staging_path)
            send_if_pending(part)
    return n_new
