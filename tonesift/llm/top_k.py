"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile that
computes a local top-k per query. The partial results are merged by tree aggregation with bounded fan-in.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tonesift.llm.batches import prepare_workers
from tonesift.sources.scratch import materialize

# Target number of vector components on each side of a tile, and maximum number of partial results per merge.
TILE_COMPONENTS, FAN_IN = 2**20, 32

_MAX_SCORES_PER_BATCH = 2**20
_NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1
_HIT_TYPE = pa.struct({"loss": pa.int64(), "vec_id": pa.int64()})


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantized to floor(scale * x),
    and the score is the exact integer inner product, clamped to the long range. Shorter vectors are
    zero-padded. Candidates with the query's own id are excluded, and ties are broken by ascending id.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Candidates are not
    deduplicated. Queries are deduplicated by id, keeping the lexicographically largest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    prepare_workers(spark)
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding")),
        "queries",
    )
    candidates = _filter_valid_vectors(candidates)
    n_blocks = _num_partitions(queries)
    n_shards = max(
        _num_partitions(candidates),
        math.ceil(spark.sparkContext.defaultParallelism / n_blocks),
    )

    query_tiles = queries.select(
        "*",
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_shards).alias("shard"),
    )
    candidate_tiles = candidates.select(
        "*",
        _explode_partition_ids(n_blocks).alias("block"),
        _hash_partition_id(n_shards).alias("shard"),
    )
    # Tiles are compute-heavy for their size, so adaptive query execution must not coalesce their partitions.
    n_tasks = min(n_blocks * n_shards, 16 * spark.sparkContext.defaultParallelism)
    tile_keys = ["block", "shard"]
    query_tiles, candidate_tiles = (
        df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (query_tiles, candidate_tiles)
    )
    partial_results = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda block, shard: _tile_top_k(block, shard, k, scale),
        "query_id long, branch long, hits array<struct<loss: long, vec_id: long>>",
    )
    while n_shards > 1:
        merge_groups = partial_results.groupBy(
            "query_id", floor(col("branch") / FAN_IN).alias("branch")
        )
        partial_results = merge_groups.agg(
            F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
        )
        n_shards = math.ceil(n_shards / FAN_IN)
    hits = partial_results.select("query_id", posexplode("hits").alias("place", "hit"))
    rank = col("place") + 1
    score = -col("hit.loss")
    return hits.select(
        "query_id", rank.alias("rank"), "hit.vec_id", score.alias("score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return vectors.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"), "embedding"
    )


def _num_partitions(vectors: DataFrame) -> int:
    n_rows, n_dims = vectors.agg(count("*"), F.max(size("embedding"))).first()
    return max(1, min(n_rows, math.ceil(n_rows * (n_dims or 1) / TILE_COMPONENTS)))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))


def _tile_top_k(block: pa.Table, shard: pa.Table, k: int, scale: int) -> pa.Table:
    """Return the top ``k`` candidates in ``shard`` for each query in ``block``, unranked and with negated scores."""
    block = block[: len(block) if len(shard) else 0]
    shard = shard.sort_by("vec_id")
    hit_chunks = []
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    k = min(k, len(shard))
    query_matrix = _quantize(block, scale)
    candidate_matrix = _quantize(shard, scale)
    n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    batch_size = _MAX_SCORES_PER_BATCH // (len(candidate_ids) + 1) + 1
    for start in range(0, len(block), batch_size):
        scores = _exact_inner_products(
            query_matrix[start : start + batch_size, :n_dims],
            candidate_matrix[:, :n_dims],
        )
        scores[query_ids[start : start + batch_size, None] == candidate_ids] = _NO_SCORE
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        above = scores > kth_score
        tied = (scores == kth_score) & (kth_score != _NO_SCORE)
        selected = above | (
            tied
            & (
                np.cumsum(tied, axis=1, dtype=np.int32)
                <= k - above.sum(axis=1, keepdims=True)
            )
        )
        hits = pa.StructArray.from_arrays(
            [-scores[selected], candidate_ids[selected.nonzero()[1]]], type=_HIT_TYPE
        )
        hit_chunks.append(
            pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(selected.sum(axis=1))].astype(np.int32), hits
            )
        )
    return pa.table(
        {
            "query_id": query_ids,
            "branch": block["shard"],
            "hits": pa.chunked_array(hit_chunks, pa.list_(_HIT_TYPE)),
        }
    )


def _quantize(vectors: pa.Table, scale: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors["embedding"]
    ).to_numpy()
    return np.nan_to_num(np.floor(matrix * scale))


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the long range.

    Doubles are exact while partial sums stay below 2**53. Larger rows fall back to Python integers.
    """
    limit = math.sqrt(2**52 / max(left.shape[1], 1))
    large_left, large_right = (
        np.abs(matrix).max(axis=1, initial=0) > limit for matrix in (left, right)
    )
    if not (large_left.any() or large_right.any()):
        return (left @ right.T).astype(np.int64)
    scores = ((left * ~large_left[:, None]) @ (right * ~large_right[:, None]).T).astype(
        np.int64
    )
    left, right = (np.frompyfunc(int, 1, 1)(matrix) for matrix in (left, right))
    scores[large_left] = np.clip(left[large_left] @ right.T, -_MAX_SCORE, _MAX_SCORE)
    scores[:, large_right] = np.clip(
        left @ right[large_right].T, -_MAX_SCORE, _MAX_SCORE
    )
    return scores
