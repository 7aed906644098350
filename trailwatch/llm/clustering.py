"""K-means clustering of embeddings, for example to balance a corpus by topic.

Runs Lloyd's algorithm on integer-quantized vectors, so the result is deterministic regardless of
partitioning or task retries. The vectors are materialized once with their distances to a few fixed
pivots; each iteration scans that table and prunes candidate centroids using Ptolemy's inequality
(see ``pivots``). Vectors are never shuffled: each task emits one partial sum per cluster, so skewed
cluster sizes add no cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType

from trailwatch.llm.pivots import NearestCentroids, Pivots
from trailwatch.llm.texts import ship_package
from trailwatch.sources.scratch import materialize

# The centroids are broadcast to every task, so cap their total size at 64 MiB.
MAX_CENTROID_COMPONENTS = 1 << 23
# Squared distances between vectors up to this norm fit in 63 bits.
MAX_QUANTIZED_NORM = 1.5e9
_MAX_MATRIX_ENTRIES = 1 << 21


@dataclass(frozen=True)
class ClusteringResult:
    """The output of ``cluster_vectors``.

    ``members`` has one row per vector: ``vec_id``, ``cluster``, the squared ``distance`` in
    quantized space, and ``measured``, the number of centroid distances computed. ``clusters`` has
    one row per centroid: ``cluster``, the quantized ``centroid``, ``size`` and ``inertia``, the
    exact sum of its members' squared distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    *,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    pivots: int = 16,
    pivot_pairs: int = 16,
) -> ClusteringResult:
    """Cluster rows of ``vec_id`` and ``embedding`` into ``k`` clusters.

    Each component ``x`` is quantized to ``floor(scale * x)``. The initial centroids, which also
    serve as pivots, are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration sets a centroid to the floor of its members' mean, or leaves it unchanged if its
    cluster is empty. A final pass assigns the vectors to clusters.

    Embeddings that are null, have the wrong dimension, or contain a null or non-finite component
    are dropped. Duplicate rows each count, and rows with a null id are chosen last as initial
    centroids. Ties go to the lower cluster id. With fewer than ``k`` vectors there is one centroid
    per vector, and with none both tables are empty. Other columns are ignored. A vector whose norm
    is too large for exact distances raises an error; use a smaller ``scale`` in that case.
    """
    if min(k, dimensions, scale, pivots) < 1 or min(rounds, pivot_pairs) < 0:
        raise ValueError(
            "rounds and pivot_pairs must be at least 0, and the others at least 1"
        )
    if k * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"{k} centroids of {dimensions} components are too many to broadcast"
        )
    ship_package(vectors.sparkSession)
    quantized_df = _quantize_vectors(vectors, dimensions, scale)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seeds = (
        quantized_df.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).toArrow()
    )
    centroids = _to_matrix(seeds["vector"].combine_chunks(), dimensions)

    pivot_index = Pivots(
        centroids[:pivots] if len(centroids) else np.zeros((1, dimensions)), pivot_pairs
    )
    indexed_df = materialize(
        _with_pivot_distances(quantized_df, pivot_index, dimensions)
    )
    for _ in range(rounds):
        previous = centroids
        centroids = _update_centroids(indexed_df, pivot_index, centroids)
        if np.array_equal(previous, centroids):
            break
    members_df = materialize(_assign_clusters(indexed_df, pivot_index, centroids))
    return ClusteringResult(members_df, _summarize_clusters(members_df, centroids))


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: (F.abs(x) < float("inf")).eqNullSafe(True))
    # Clamp to avoid integer overflow. A clamped vector still fails the later norm check.
    limit = lit(2 * MAX_QUANTIZED_NORM)
    quantized = transform(
        embedding, lambda x: floor(greatest(least(x * scale, limit), -limit))
    )
    valid_df = vectors.filter((size(embedding) == dimensions) & is_finite)
    return valid_df.select("vec_id", quantized.alias("vector"))


def _with_pivot_distances(
    quantized_df: DataFrame, pivots: Pivots, dimensions: int
) -> DataFrame:
    @arrow_udf("array<double>")
    def compute_pivot_distances(column: pa.Array) -> pa.Array:
        vectors = _to_matrix(column, dimensions)
        if (np.linalg.norm(vectors, axis=1) > MAX_QUANTIZED_NORM).any():
            raise OverflowError(
                "a vector is too long for exact distances; use a smaller scale"
            )
        return _to_list_array(pivots.distances(vectors))

    return quantized_df.withColumn("to_pivots", compute_pivot_distances("vector"))


def _assign_batches(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroids]]:
    """Yield a partition's ids, vectors and nearest centroids, in chunks to bound memory use."""
    chunk_size = max(1, _MAX_MATRIX_ENTRIES // max(centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors = _to_matrix(chunk["vector"], centroids.shape[1])
            pivot_distances = (
                chunk["to_pivots"].flatten().to_numpy().reshape(len(chunk), -1)
            )
            yield chunk["vec_id"], vectors, pivots.nearest(
                vectors, pivot_distances, centroids
            )


def _update_centroids(
    indexed_df: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, vectors, nearest in _assign_batches(batches, pivots, centroids):
            np.add.at(sums, nearest.cluster, vectors)
            sizes += np.bincount(nearest.cluster, minlength=len(centroids))
        nonempty = np.flatnonzero(sizes)
        yield pa.record_batch(
            [nonempty, sizes[nonempty], _to_list_array(sums[nonempty])],
            ["cluster", "size", "sums"],
        )

    means = (
        indexed_df.mapInArrow(
            compute_partial_sums, "cluster long, size long, sums array<long>"
        )
        .select("cluster", "size", posexplode("sums").alias("axis", "total"))
        .groupBy("cluster", "axis")
        .agg(
            F.sum(col("total").cast("decimal(28)")).alias("total"),
            F.sum("size").alias("size"),
        )
        .selectExpr("cluster", "axis", "(total - pmod(total, size)) div size AS mean")
        .toArrow()
    )
    updated = centroids.copy()
    updated[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated


def _assign_clusters(
    indexed_df: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> DataFrame:
    schema = StructType([indexed_df.schema["vec_id"]])
    schema = (
        schema.add("cluster", "integer")
        .add("distance", "long")
        .add("measured", "integer")
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest in _assign_batches(batches, pivots, centroids):
            yield pa.record_batch([ids, *nearest], schema.names)

    return indexed_df.mapInArrow(assign_partition, schema)


def _summarize_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroid_table = pa.table(
        {"cluster": cluster_ids, "centroid": _to_list_array(centroids)}
    )
    stats_df = members_df.groupBy("cluster").agg(
        count("*").alias("size"),
        F.sum(col("distance").cast("decimal(28)")).alias("inertia"),
    )
    clusters_df = members_df.sparkSession.createDataFrame(centroid_table).join(
        stats_df, "cluster", "left"
    )
    return materialize(clusters_df.fillna(0, ["size", "inertia"]))


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
