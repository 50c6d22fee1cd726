"""Load a user-supplied transformer from a folder containing its network and tokenizer files.

The files are distributed to each executor once through SparkFiles and loaded once per Python
worker. Only the file names are serialized with tasks, so task size does not limit model size.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tonesift.functions.tokens import NUM_SPECIAL_TOKENS, INPUT_WIDTH
from tonesift.models.base import ModelError, NetworkTokenizer, TextModel
from tonesift.models.networks import NETWORK_LAYOUTS, Network, open_network
from tonesift.models.tokenizer_files import TOKENIZER_LAYOUTS, open_tokenizer
from tonesift.sources import filesystem, scratch


@dataclass(frozen=True)
class ShippedFiles:
    """A reference to files distributed to every executor."""

    prefix: str
    names: tuple[str, ...]

    @classmethod
    def ship(
        cls, spark: SparkSession, folder: str, layouts: Sequence[tuple[str, ...]]
    ) -> "ShippedFiles":
        """Distribute the files of the first layout in ``layouts`` that is fully present in ``folder``."""
        available_names = set(filesystem.list_names(spark, folder))
        names = next(
            (layout for layout in layouts if available_names.issuperset(layout)), None
        )
        if names is None:
            raise ModelError(
                f"{folder} must hold {' or '.join(' with '.join(layout) for layout in layouts)}"
            )
        # Spark identifies files by name only, so stage copies with a unique prefix to avoid collisions.
        prefix = uuid.uuid4().hex
        staging_dir = scratch.work_folder(spark, "model-files")
        for name in names:
            filesystem.copy_file(
                spark, f"{folder}/{name}", f"{staging_dir}/{prefix}-{name}"
            )
            spark.sparkContext.addFile(
                filesystem.qualified_uri(spark, f"{staging_dir}/{prefix}-{name}")
            )
        return cls(prefix, names)

    def local_paths(self) -> Mapping[str, str]:
        return {name: SparkFiles.get(f"{self.prefix}-{name}") for name in self.names}


@dataclass(frozen=True)
class TransformerModel(TextModel):
    """Runs inference in batches of ``batch_size`` similar-length texts, padding each batch to its longest text."""

    name: str
    tokenizer_files: ShippedFiles
    network_files: ShippedFiles
    width: int = INPUT_WIDTH
    batch_size: int = 64

    @property
    def tokenizer(self) -> NetworkTokenizer:
        return shipped_tokenizer(self.tokenizer_files)

    def logits(self, tokens: pa.ListArray) -> np.ndarray:
        network = _load_network_on_executor(self.network_files)
        length_order = np.argsort(tokens.value_lengths())
        batches = np.split(
            length_order, range(self.batch_size, len(tokens), self.batch_size)
        )
        logits = [
            network.logits(*pad_batch(tokens.take(indices), self.tokenizer, self.width))
            for indices in batches
        ]
        return np.concatenate(logits)[np.argsort(length_order)]


def load_transformer(
    spark: SparkSession, folder: str, width: int = INPUT_WIDTH, batch_size: int = 64
) -> TransformerModel:
    """Load the model in ``folder``, named after the folder. Fail fast if its files are missing or invalid."""
    model = TransformerModel(
        name=folder.rstrip("/").rpartition("/")[2],
        tokenizer_files=ShippedFiles.ship(spark, folder, TOKENIZER_LAYOUTS),
        network_files=ShippedFiles.ship(spark, folder, NETWORK_LAYOUTS),
        width=width,
        batch_size=batch_size,
    )
    model.check()
    return model


def pad_batch(
    tokens: pa.ListArray, tokenizer: NetworkTokenizer, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's padded input IDs and attention mask, truncated to at most ``width`` tokens."""
    truncated = pc.list_slice(tokens, 0, width - NUM_SPECIAL_TOKENS)
    lengths = truncated.value_lengths().to_numpy()[:, None]
    position = np.arange(lengths.max() + NUM_SPECIAL_TOKENS)
    input_ids = np.where(
        position == lengths + 1, tokenizer.end_id, tokenizer.pad_id
    ).astype(np.int64)
    input_ids[:, 0] = tokenizer.start_id
    input_ids[(position >= 1) & (position <= lengths)] = truncated.flatten().to_numpy()
    return input_ids, (position <= lengths + 1).astype(np.int64)


@lru_cache(maxsize=4)
def shipped_tokenizer(files: ShippedFiles) -> NetworkTokenizer:
    return open_tokenizer(files.local_paths())


@lru_cache(maxsize=4)
def _load_network_on_executor(files: ShippedFiles) -> Network:
    return open_network(files.local_paths())
