"""Load and save model releases. A release is four tables holding a tokenizer and the classifiers that share it."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonesift.models.base import ModelError
from tonesift.models.pooled import Layer, PooledModel
from tonesift.models.subwords import SubwordTokenizer
from tonesift.sources import filesystem, tables

DEFAULT_MODEL = "v1"
TOKENIZER_TABLES = ("subword_vocab", "subword_merges")
NETWORK_TABLES = ("model_embeddings", "model_heads")

# Releases are broadcast, so they must not exceed this size either on disk or in memory.
MAX_RELEASE_BYTES = 256 * 2**20


def load_tokenizer(spark: SparkSession, folder: str) -> SubwordTokenizer:
    """Load the tokenizer from the release in ``folder``."""
    return _tokenizer(_load_tables(spark, folder, TOKENIZER_TABLES))


def load_models(spark: SparkSession, folder: str) -> dict[str, PooledModel]:
    """Load and validate all models from the release in ``folder``, keyed by name and ordered oldest first."""
    release = _load_tables(spark, folder, TOKENIZER_TABLES + NETWORK_TABLES)
    tokenizer = _tokenizer(release)
    heads = release["model_heads"].sort_by("live_from").to_pylist()
    if not heads:
        raise ModelError(f"the release in {folder} holds no model")
    return {
        head["model_name"]: _build_model(head, release["model_embeddings"], tokenizer)
        for head in heads
    }


def load_model(
    spark: SparkSession, folder: str, name: str = DEFAULT_MODEL
) -> PooledModel:
    """Load the named model from the release in ``folder``."""
    models = load_models(spark, folder)
    if name not in models:
        raise ModelError(
            f"the release in {folder} holds {', '.join(models)} but not {name}"
        )
    return models[name]


def save_model(spark: SparkSession, model: PooledModel, folder: str) -> None:
    """Write ``model`` to a new ``folder`` as a standalone release that ``load_model`` can read."""
    vocabulary = model.tokenizer.vocabulary
    merge_ranks = model.tokenizer.merge_ranks
    release = {
        "subword_vocab": {
            "token_id": list(vocabulary.values()),
            "piece": list(vocabulary),
        },
        "subword_merges": {
            "merge_rank": list(merge_ranks.values()),
            "left_piece": [left for left, _ in merge_ranks],
            "right_piece": [right for _, right in merge_ranks],
        },
        "model_embeddings": {
            "token_id": model.token_ids,
            "model_name": [model.name] * len(model.token_ids),
            "embedding": model.embeddings.tolist(),
        },
        "model_heads": {
            "model_name": [model.name],
            "live_from": [model.live_from],
            "dense_weights": [model.dense.weights.tolist()],
            "dense_bias": [model.dense.bias.tolist()],
            "out_weights": [model.output.weights.tolist()],
            "out_bias": [model.output.bias.tolist()],
        },
    }
    for name, columns in release.items():
        df = spark.createDataFrame(pa.table(columns), tables.SCHEMAS[name])
        df.coalesce(1).write.parquet(tables.table_path(folder, name))


def _load_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, pa.Table]:
    """Load the named tables in one Spark job, checking that they exist and are small enough to broadcast."""
    paths = {name: tables.table_path(folder, name) for name in names}
    missing = [path for path in paths.values() if not filesystem.exists(spark, path)]
    if missing:
        raise ModelError(f"model tables are missing: {', '.join(missing)}")
    _check_broadcast_size(
        folder, sum(filesystem.size_in_bytes(spark, path) for path in paths.values())
    )
    table_dfs = [
        tables.read_table(spark, paths[name], name).withColumn("table", lit(name))
        for name in names
    ]
    combined_df: DataFrame = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_dfs
    )
    arrow_table = combined_df.toArrow()
    _check_broadcast_size(folder, arrow_table.nbytes)
    return {
        name: arrow_table.filter(pc.equal(arrow_table["table"], name)) for name in names
    }


def _check_broadcast_size(folder: str, n_bytes: int) -> None:
    if n_bytes > MAX_RELEASE_BYTES:
        raise ModelError(
            f"the release in {folder} takes {n_bytes} bytes, too many to broadcast; "
            "export it as files and score with tonesift.models.transformer instead"
        )


def _tokenizer(release: dict[str, pa.Table]) -> SubwordTokenizer:
    vocab = release["subword_vocab"]
    merges = release["subword_merges"]
    pairs = zip(merges["left_piece"].to_pylist(), merges["right_piece"].to_pylist())
    return SubwordTokenizer(
        dict(zip(vocab["piece"].to_pylist(), vocab["token_id"].to_pylist())),
        dict(zip(pairs, merges["merge_rank"].to_pylist())),
    )


def _build_model(
    head: dict, embeddings: pa.Table, tokenizer: SubwordTokenizer
) -> PooledModel:
    name = head["model_name"]
    model_embeddings = embeddings.filter(pc.equal(embeddings["model_name"], name))

    def parse_weights(param_name: str, values, n_dims: int) -> np.ndarray:
        try:
            array = np.array(list(values), dtype=np.float64, order="F")
        except (TypeError, ValueError) as error:
            raise ModelError(
                f"{param_name} of model {name} is not a full array of numbers"
            ) from error
        if array.ndim != n_dims or not np.isfinite(array).all():
            raise ModelError(
                f"{param_name} of model {name} is empty or holds a number that is not finite"
            )
        return array

    def build_layer(prefix: str) -> Layer:
        weights_key = f"{prefix}_weights"
        bias_key = f"{prefix}_bias"
        return Layer(
            parse_weights(weights_key, head[weights_key], 2),
            parse_weights(bias_key, head[bias_key], 1),
        )

    return PooledModel(
        name=name,
        live_from=head["live_from"],
        tokenizer=tokenizer,
        token_ids=model_embeddings["token_id"].to_numpy(),
        embeddings=parse_weights(
            "embedding", model_embeddings["embedding"].to_numpy(), 2
        ),
        dense=build_layer("dense"),
        output=build_layer("out"),
    )
