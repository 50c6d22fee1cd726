"""K-means clustering of comment vectors.

With random initialization, k-means needs dozens of passes over the table and several restarts to
avoid a poor local optimum. Instead, one pass pre-aggregates all rows into cells (micro-clusters), and
the restarts run on those. The best result then needs only a few more passes over the full table.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, arrow_udf, lit, xxhash64

from tonesift.learning.batch_sums import as_matrix, sum_over_batches
from tonesift.sources.scratch import materialize_with_metrics
from tonesift.sources.tables import create_small_df

log = logging.getLogger(__name__)

MEANS_SCHEMA = "cluster_no int, n_members bigint, mean array<double>"

_CELLS_PER_CLUSTER = 64
_STEPS_PER_START = 30


@dataclass(frozen=True)
class _ClusterAssignment:
    """Statistics from assigning each row to the nearest of the ``centres``. Empty clusters are dropped."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    moved_share: float


def cluster(
    df: DataFrame,
    k: int = 8,
    n_init: int = 20,
    tolerance: float = 0.03,
    max_passes: int = 50,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``df`` by ``vector`` into ``k`` non-empty clusters, or one per distinct vector if there are fewer.

    Returns the rows with ``vector`` replaced by ``cluster_no`` and the ``distance`` to the cluster
    mean, and a DataFrame of those means. On convergence, the fraction of rows that are closer to
    another cluster's mean is at most ``tolerance``.
    """
    spark = df.sparkSession
    df, (n_distinct,) = materialize_with_metrics(
        df, "vectors", approx_count_distinct(xxhash64("vector"))
    )
    if n_distinct == 0:
        placeholder_cols = {"cluster_no": lit(0), "distance": lit(0.0)}
        return df.withColumns(placeholder_cols).drop("vector"), create_small_df(
            spark, MEANS_SCHEMA
        )

    vectors = df.select("vector")
    rng = np.random.default_rng(seed)
    cells = _assign_to_centres(
        vectors, _sample_centres(vectors, k * _CELLS_PER_CLUSTER / n_distinct, seed)
    )
    k = min(k, len(cells.centres))
    candidates = [_cluster_cells(cells, k, rng) for _ in range(n_init)]
    clusters = _assign_to_centres(
        vectors,
        min(
            candidates,
            key=lambda centres: cells.sizes
            @ _min_squared_distances(cells.means, centres),
        ),
    )
    for _ in range(max_passes):
        if len(clusters.centres) < k:
            farthest_centre = cells.centres[
                _min_squared_distances(cells.centres, clusters.centres).argmax()
            ]
            clusters = _assign_to_centres(
                vectors, np.vstack([clusters.centres, farthest_centre])
            )
            continue
        updated = _assign_to_centres(vectors, clusters.means, earlier=clusters.centres)
        if updated.moved_share <= tolerance:
            break
        clusters = updated
    else:
        log.warning("The clusters did not settle in %d passes", max_passes)

    mean_rows = list(zip(range(k), clusters.sizes.tolist(), clusters.means.tolist()))
    return _with_cluster_assignments(df, clusters), create_small_df(
        spark, MEANS_SCHEMA, mean_rows
    )


def _sample_centres(vectors: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Sample about ``fraction`` of the distinct vectors. Sampling is hash-based, so duplicates count once."""
    normalized_hash = F.abs(xxhash64(lit(seed), "vector") / 2.0**63)
    sampled = (
        vectors.filter(normalized_hash <= fraction)
        .distinct()
        .toArrow()["vector"]
        .combine_chunks()
    )
    return np.unique(as_matrix(sampled).round(12), axis=0)


def _assign_to_centres(
    vectors: DataFrame, centres: np.ndarray, earlier: np.ndarray | None = None
) -> _ClusterAssignment:
    """Assign all rows in one pass. A row counts as moved if its cluster index differs under the ``earlier`` centres."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["vector"])
        nearest = _nearest_centres(points, centres)
        moved = nearest != (
            nearest if earlier is None else _nearest_centres(points, earlier)
        )
        return _sum_by_group(
            nearest, [np.ones(len(points)), moved, *points.T], len(centres)
        )

    totals = sum_over_batches(
        vectors, aggregate_batch, (len(centres), 2 + centres.shape[1])
    )
    non_empty = totals[:, 0] > 0
    sizes, moved, sums = np.split(totals[non_empty], [1, 2], axis=1)
    return _ClusterAssignment(
        centres[non_empty],
        sizes.ravel().astype(int),
        sums / sizes,
        moved.sum() / sizes.sum(),
    )


def _cluster_cells(
    cells: _ClusterAssignment, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ once on the cell means, weighted by cell size, and return the centres."""
    centres = cells.means[:0]
    sampling_weights = cells.sizes
    for _ in range(k):
        centres = np.vstack(
            [
                centres,
                rng.choice(cells.means, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = cells.sizes * _min_squared_distances(cells.means, centres)
    for _ in range(_STEPS_PER_START):
        totals = _sum_by_group(
            _nearest_centres(cells.means, centres),
            [cells.sizes, *cells.means.T * cells.sizes],
            k,
        )
        totals = totals[totals[:, 0] > 0]
        centres = totals[:, 1:] / totals[:, :1]
    return centres


def _with_cluster_assignments(df: DataFrame, clusters: _ClusterAssignment) -> DataFrame:
    @arrow_udf("cluster_no int, distance double")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        nearest = _nearest_centres(points, clusters.centres).astype(np.int32)
        distances = np.linalg.norm(points - clusters.means[nearest], axis=1)
        return pa.StructArray.from_arrays(
            [nearest, distances], ["cluster_no", "distance"]
        )

    return (
        df.withColumn("vector", assign_cluster("vector"))
        .select("*", "vector.*")
        .drop("vector")
    )


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. Using the first centre as the origin preserves precision."""
    points = points - centres[0]
    centres = centres - centres[0]
    scores = points @ centres.T
    scores -= (centres**2).sum(axis=1) / 2
    return scores.argmax(axis=1)


def _min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres[_nearest_centres(points, centres)]) ** 2).sum(axis=1)


def _sum_by_group(
    group_ids: np.ndarray, columns: list[np.ndarray], n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in columns]
    )
