"""Tests that k-means with pivot pruning produces the same clusters as plain Lloyd's algorithm."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import write_data_dir, read_table_rows
from tests.results import values
from trailwatch.llm import clustering, queries
from trailwatch.llm.pivots import Pivots, squared_distances

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
RESULT_COLUMNS = (
    "vec_id",
    "cluster",
    "distance",
    "cluster_inertia",
    "inertia",
    "centroid_sha256",
)


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_kmeans(vectors: list[tuple], k=16, dimensions=64) -> Counter:
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in vectors
        if len(vector or ()) == dimensions
        and None not in vector
        and np.isfinite(vector).all()
    ]
    shuffled = sorted(
        quantized, key=lambda row: (row[0] is None, sha256_hex(f"1:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    for _ in range(3):
        labels = [find_nearest_centroid(vector)[1] for _, vector in quantized]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(axis) // len(members) for axis in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized
    ]
    inertia = Counter()
    for _, distance, cluster_id in assignments:
        inertia[cluster_id] += distance
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    return Counter(
        (i, n, d, inertia[n], inertia.total(), digests[n]) for i, d, n in assignments
    )


def make_embeddings_table(vectors: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in vectors], SCHEMA
    )


def run_clustering(spark, data_dir) -> Counter:
    return Counter(
        values(queries.embedding_clusters(spark, str(data_dir)), *RESULT_COLUMNS)
    )


def test_sample_embedding_clusters_match_reference_kmeans(spark, test_data):
    data_dir = test_data / "sf0.01"
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    assert run_clustering(spark, data_dir) == reference_kmeans(vectors) != Counter()


@pytest.mark.parametrize("usable", [0, 3, 150])
def test_handles_invalid_rows_ties_and_many_duplicates(spark, tmp_path, usable):
    grid_points = np.random.default_rng(1).integers(-1, 2, (usable, 64)) / 64
    grid_points[::3] = 0
    vectors = list(enumerate(grid_points.tolist()))
    vectors += [*vectors[:2], *((None, vector) for _, vector in vectors[1:2])]
    invalid_vectors = [None, [], [1.0] * 63, [1.0] * 65]
    invalid_vectors += [
        [0.5] * 63 + [last] for last in (None, math.nan, math.inf, -math.inf)
    ]
    vectors += enumerate(invalid_vectors, 1000)
    data_dir = write_data_dir(tmp_path, [], embeddings=make_embeddings_table(vectors))
    assert run_clustering(spark, data_dir) == reference_kmeans(vectors)


def test_separated_blobs_need_few_exact_distances_across_partitions(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 5, (12, 8))
    points = rng.normal(centres[rng.integers(0, 12, 900)], 0.2)
    vectors = list(enumerate(points.tolist()))
    conflicting_columns = {
        name: lit("extra") for name in ("vector", "cluster", "to_pivots", "distance")
    }
    df = (
        spark.createDataFrame(make_embeddings_table(vectors))
        .repartition(7)
        .withColumns(conflicting_columns)
    )
    result = clustering.cluster_vectors(df, k=12, dimensions=8)
    expected = sorted(row[:3] for row in reference_kmeans(vectors, 12, 8))
    assert values(result.members, "vec_id", "cluster", "distance") == expected
    assert sum(values(result.clusters, "size")) == 900
    assert np.mean(values(result.members, "measured")) < 3


def test_raises_when_vector_norm_is_too_large_for_exact_distances(spark):
    df = spark.createDataFrame(
        make_embeddings_table([(1, [1e300, 0.0]), (2, [0.0, 1.0])])
    )
    with pytest.raises(PythonException, match="smaller scale"):
        clustering.cluster_vectors(df, k=1, dimensions=2)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=6, max_size=20
    ),
    st.sampled_from([1, 977, 10**8 + 7]),
)
def test_lower_bounds_hold_when_inequality_is_tight(points, scale):
    # Points on a small grid are often collinear or concyclic, so rounding determines the outcome.
    vectors = np.array(points) * scale
    pivots = Pivots(vectors[:4], max_pairs=6)
    centroids = vectors[2:] + [1, 0]
    exact_distances = np.column_stack(
        [squared_distances(vectors, centroid) for centroid in centroids]
    )
    pivot_distances = pivots.distances(vectors)
    assert (pivots.lower_bounds(pivot_distances, centroids) <= exact_distances).all()
    assert (
        pivots.nearest(vectors, pivot_distances, centroids).cluster
        == exact_distances.argmin(axis=1)
    ).all()
