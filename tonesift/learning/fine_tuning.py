"""Distributed full fine-tuning of a transformer using parameter averaging.

In each step, every task trains a model replica on its partition of the examples, and Spark averages the
replicas' weights and optimizer state. A step is an ordinary job over materialized input, so losing an
executor only reruns its tasks. The tests use a linear network; this has not been run with PyTorch.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tonesift.functions.text import has_text
from tonesift.functions.tokens import INPUT_WIDTH
from tonesift.models.base import ModelError
from tonesift.models.networks import TORCH_LAYOUT, TorchNetwork, TrainableNetwork
from tonesift.models.tokenizer_files import TOKENIZER_LAYOUTS
from tonesift.models.transformer import ShippedFiles, pad_batch, shipped_tokenizer
from tonesift.session import ship_package
from tonesift.sources import filesystem, scratch, tables

log = logging.getLogger(__name__)

# Model size is capped because the weights and both Adam moments are broadcast and collected in every step.
MAX_WEIGHT_BYTES = 2**30

_WEIGHTS_PER_ROW = 8_192
_COPY_SCHEMA = "start bigint, n_examples bigint, loss double, weights array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and parallelism settings.

    ``n_copies`` replicas are trained regardless of cluster size, and averaged after about
    ``examples_per_task`` examples each.
    """

    n_epochs: int = 3
    learning_rate: float = 2e-5
    batch_size: int = 32
    examples_per_task: int = 4_096
    n_copies: int = 8
    width: int = INPUT_WIDTH
    seed: int = 0


@dataclass(frozen=True)
class Framework:
    """The file layout of a pretrained network and the function that loads it for training."""

    layout: tuple[str, ...] = TORCH_LAYOUT
    open: Callable[[Mapping[str, str]], TrainableNetwork] = TorchNetwork


def fine_tune(
    examples: DataFrame,
    pretrained: str,
    output: str,
    config: TrainingConfig = TrainingConfig(),
    framework: Framework = Framework(),
) -> list[float]:
    """Fine-tune the model in the folder ``pretrained`` on the examples' ``comment`` and ``label``.

    Writes the network and tokenizer to the new folder ``output``, ready for ``load_transformer``, and
    returns the mean training loss of each step.
    """
    spark = examples.sparkSession
    ship_package(spark)
    trainer = _Trainer(
        ShippedFiles.ship(spark, pretrained, TOKENIZER_LAYOUTS),
        ShippedFiles.ship(spark, pretrained, [framework.layout]),
        framework,
        config,
    )
    network = framework.open(trainer.network_files.local_paths())
    weights = network.weights().astype(np.float32)
    if weights.nbytes > MAX_WEIGHT_BYTES:
        raise ModelError(
            f"{weights.nbytes} bytes of weights are too many to average in every step"
        )

    state, losses = _Adam.first_state(weights), []
    for step_df in _iter_training_steps(
        examples.filter(has_text(col("comment"))).select("comment", "label"), config
    ):
        state, loss = trainer.step(step_df, state)
        losses.append(loss)
        log.info("Step %d has training loss %.4f", len(losses), loss)

    for name, content in network.export(state[: len(weights)]).items():
        filesystem.write_bytes(spark, f"{output}/{name}", content)
    for name in trainer.tokenizer_files.names:
        filesystem.copy_file(spark, f"{pretrained}/{name}", f"{output}/{name}")
    return losses


def _iter_training_steps(
    examples: DataFrame, config: TrainingConfig
) -> Iterator[DataFrame]:
    """Yield each step's examples, with one partition per replica. Every example appears once per epoch."""
    spark = examples.sparkSession
    n_tasks = config.n_copies
    indexed_df = scratch.materialize(
        examples.withColumn("example_id", monotonically_increasing_id()), "examples"
    )
    n_steps = math.ceil(indexed_df.count() / (n_tasks * config.examples_per_task))
    bucketed_df = indexed_df.withColumn(
        "step_no", pmod(xxhash64(lit(config.seed), "example_id"), lit(n_steps))
    )
    if n_steps > 1:
        folder = scratch.work_folder(spark, "steps")
        bucketed_df = tables.replace_partitions(
            bucketed_df.hint("rebalance", "step_no"), folder, "step_no"
        )
    for epoch in range(config.n_epochs):
        shuffle_key = xxhash64(lit(config.seed), lit(epoch), "example_id")
        for step in range(n_steps):
            yield bucketed_df.filter(col("step_no") == step).repartition(
                n_tasks, shuffle_key
            ).sortWithinPartitions(shuffle_key)


@dataclass(frozen=True)
class _Trainer:
    tokenizer_files: ShippedFiles
    network_files: ShippedFiles
    framework: Framework
    schedule: TrainingConfig

    def step(self, step_df: DataFrame, state: np.ndarray) -> tuple[np.ndarray, float]:
        """Train one replica per partition from ``state`` and return the averaged state and mean loss."""
        broadcast_state = step_df.sparkSession.sparkContext.broadcast(state)
        replicas = step_df.mapInArrow(
            lambda batches: self._train_copy(broadcast_state.value, batches),
            _COPY_SCHEMA,
        )
        # Average each weight chunk separately, so no task has to hold every replica in full.
        averaged = (
            replicas.groupBy("start")
            .applyInArrow(_average_replica_weights, _COPY_SCHEMA)
            .toArrow()
            .sort_by("start")
        )
        broadcast_state.destroy()
        if averaged.num_rows == 0:
            return state, math.nan
        return (
            averaged["weights"].combine_chunks().flatten().to_numpy(),
            averaged["loss"][0].as_py(),
        )

    def _train_copy(
        self, state: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = shipped_tokenizer(self.tokenizer_files)
        network = _load_network(self.network_files, self.framework)
        adam = _Adam(state, self.schedule.learning_rate)
        n_examples = 0
        total_loss = 0.0
        for batch in batches:
            tokens = tokenizer.encode(batch["comment"])
            labels = batch["label"].to_numpy().astype(np.int64)
            for offset in range(0, len(batch), self.schedule.batch_size):
                minibatch = slice(offset, offset + self.schedule.batch_size)
                inputs = pad_batch(tokens[minibatch], tokenizer, self.schedule.width)
                loss, gradient = network.gradient(
                    adam.weights, *inputs, labels[minibatch]
                )
                adam.update(gradient)
                total_loss += loss * len(labels[minibatch])
            n_examples += len(batch)
        for start in range(0, len(state) if n_examples else 0, _WEIGHTS_PER_ROW):
            yield _make_weight_chunk(
                start,
                n_examples,
                total_loss / n_examples,
                adam.state[start : start + _WEIGHTS_PER_ROW],
            )


class _Adam:
    """The Adam optimizer (Kingma and Ba, 2015), with the recommended decay rates.

    The state is one flat vector: the weights, the first and second moment estimates, and the two
    bias-correction factors. All of these can be averaged across replicas.
    """

    def __init__(self, state: np.ndarray, learning_rate: float):
        self.state = state.copy()
        self.learning_rate = learning_rate
        (self.weights, self.mean, self.square), self.filled = (
            self.state[:-2].reshape(3, -1),
            self.state[-2:],
        )

    @staticmethod
    def first_state(weights: np.ndarray) -> np.ndarray:
        return np.pad(weights, (0, 2 * len(weights) + 2))

    def update(self, gradient: np.ndarray) -> None:
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        self.filled += [0.1, 0.001] * (1 - self.filled)
        self.weights -= (
            self.learning_rate
            * self.mean
            / self.filled[0]
            / (np.sqrt(self.square / self.filled[1]) + 1e-8)
        )


@lru_cache(maxsize=1)
def _load_network(files: ShippedFiles, framework: Framework) -> TrainableNetwork:
    return framework.open(files.local_paths())


def _average_replica_weights(copies: pa.Table) -> pa.Table:
    """Average one weight chunk across replicas, weighted by each replica's example count."""
    example_counts = copies["n_examples"].to_numpy()
    weights = np.average(
        np.stack(copies["weights"].to_numpy()), axis=0, weights=example_counts
    )
    loss = np.average(copies["loss"].to_numpy(), weights=example_counts)
    return pa.table(
        _make_weight_chunk(
            copies["start"][0].as_py(), example_counts.sum(), loss, weights
        )
    )


def _make_weight_chunk(
    start: int, n_examples: int, loss: float, weights: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "start": [start],
            "n_examples": [n_examples],
            "loss": [float(loss)],
            "weights": [weights.astype(np.float32)],
        }
    )
