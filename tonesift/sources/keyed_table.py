"""A merge-on-read Parquet table that supports upserts by primary key."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import first, lit, max_by, struct

from tonesift.operators.groups import latest_per_key
from tonesift.sources import filesystem, parts, tables

_CHANGE = "change-"
_SNAPSHOT = "snapshot-"
_MANIFEST = "_layers.json"

# Compaction stops at a layer that is at least this many times the combined size of all newer layers.
_SIZE_RATIO = 2


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path`` with primary key ``keys``.

    Each upsert appends a layer: a numbered directory containing only the changed rows and a manifest of the
    active layers. An interrupted upsert therefore leaves the table unchanged. Reads return the latest row
    per key, ordered by the ``newest_by`` columns with ties broken by write order.

    When there are more than ``fold_after`` layers, the newest are compacted into one. An older layer is rewritten
    only once the changes are large relative to it, so cost scales with change volume rather than table size.
    Directories not listed in the latest manifest are never read again, and their files may be expired.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    fold_after: int = 32

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df`` before the layers are merged."""
        return self._merged(list(self._layers()), keys_df)

    def attach(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col`` to ``df`` by evaluating ``value`` on each key's current row; null if there is no match.

        ``df`` must have one row per key. Versions are resolved after a single join against all layers,
        so ``df`` is read once and each side is shuffled once.
        """
        layer_dfs = [self._merged([layer]) for layer in self._layers()] or [
            self._merged([])
        ]
        versioned_dfs = (
            layer_df.select(
                *self.keys,
                value.alias(output_col),
                struct(*self.newest_by, lit(i)).alias("_version"),
            )
            for i, layer_df in enumerate(layer_dfs)
        )
        joined_df = df.join(
            reduce(DataFrame.unionByName, versioned_dfs), list(self.keys), "left"
        )
        if len(layer_dfs) > 1:
            left_aggs = (
                first(column).alias(column)
                for column in df.columns
                if column not in self.keys
            )
            joined_df = joined_df.groupBy(*self.keys).agg(
                *left_aggs, max_by(output_col, "_version").alias(output_col)
            )
        return joined_df.select(*df.columns, output_col)

    def size_in_bytes(self) -> int:
        """Return the total on-disk size of the active layers."""
        return sum(self._layers().values())

    def has_applied(self, change_id: str) -> bool:
        return (
            parts.find_part_by_label(self.spark, self.path, _CHANGE + change_id)
            is not None
        )

    def upsert(self, changes_df: DataFrame, change_id: str | None = None) -> None:
        """Upsert ``changes_df``, which must have one row per key. Idempotent for a given ``change_id``."""
        self._add(changes_df, _CHANGE + (change_id or uuid.uuid4().hex), self._layers())
        layers = self._layers()
        if len(layers) > self.fold_after:
            to_compact = dict([layers.popitem()])
            while layers and (
                len(to_compact) < 2
                or layers[max(layers)] < _SIZE_RATIO * sum(to_compact.values())
            ):
                to_compact.update([layers.popitem()])
            self._add(
                self._merged(sorted(to_compact)), _SNAPSHOT + uuid.uuid4().hex, layers
            )

    def _merged(
        self, layer_names: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not layer_names:
            return tables.create_small_df(self.spark, self.schema)
        layer_dfs = (
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name in layer_names
        )
        df = reduce(
            DataFrame.unionByName,
            (layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layer_dfs)),
        )
        if keys_df is not None:
            df = df.join(keys_df, list(self.keys), "left_semi")
        if len(layer_names) > 1:
            df = latest_per_key(df, self.keys, [*self.newest_by, "_layer"])
        return df.drop("_layer")

    def _add(self, df: DataFrame, label: str, base_layers: Mapping[str, int]) -> None:
        with parts.adding(self.spark, self.path, label) as (part, staging_path):
            df.write.parquet(staging_path)
            manifest = {
                **base_layers,
                part.name: filesystem.size_in_bytes(self.spark, staging_path),
            }
            filesystem.write_bytes(
                self.spark, f"{staging_path}/{_MANIFEST}", json.dumps(manifest).encode()
            )

    def _layers(self) -> dict[str, int]:
        """Map each active layer's name to its size in bytes, oldest first."""
        latest = parts.latest_part(self.spark, self.path)
        return (
            json.loads(
                filesystem.read_text(
                    self.spark, f"{self.path}/{latest.name}/{_MANIFEST}"
                )
            )
            if latest
            else {}
        )
