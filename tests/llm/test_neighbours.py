"""Tests for approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import re
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import write_data_dir
from tests.results import plan_of, values
from trailwatch.llm import neighbours, queries


def make_embeddings_table(vectors: list[tuple]) -> pa.Table:
    ids, embeddings = zip(*vectors)
    embeddings = pa.array(embeddings, pa.list_(pa.float32()))
    return pa.table({"vec_id": ids, "embedding": embeddings, "score": ids, "node": ids})


def nearest(vectors: dict[int, np.ndarray], query_id: int, k: int) -> list[tuple]:
    scored = sorted(
        (-float(vectors[query_id] @ v), i) for i, v in vectors.items() if i != query_id
    )
    return [
        (query_id, rank, i, -score)
        for rank, (score, i) in enumerate(scored[:k], start=1)
    ]


def test_narrow_beam_search_across_blocks_has_high_recall(spark):
    rng = np.random.default_rng(10)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1.5, (3000, 1))
    matrix[1::3] = matrix[1]
    vectors = dict(enumerate(matrix.astype(np.float32).astype(float)))
    embeddings_df = spark.createDataFrame(make_embeddings_table([*vectors.items()]))
    queries_df = embeddings_df.filter("vec_id % 50 = 0")

    graph = neighbours.build_graph(embeddings_df, degree=12)
    result_df = neighbours.search(graph, queries_df, 10, beam=48)
    assert graph.size == 2001 > graph.block_size
    results = values(result_df)
    expected = {
        (q, i)
        for query in range(0, 3000, 50)
        for q, _, i, _ in nearest(vectors, query, 10)
    }
    recall = len(expected & {(query, i) for query, _, i, _ in results}) / len(expected)
    assert len(results) == len(expected) and recall >= 0.9
    assert neighbours.measure_recall(graph, queries_df, result_df, 10) == pytest.approx(
        recall
    )
    assert all(
        score == pytest.approx(vectors[q] @ vectors[i]) for q, _, i, score in results
    )


def test_high_norm_vector_matches_all_queries_without_task_skew(
    spark, monkeypatch, tmp_path
):
    matrix = np.random.default_rng(11).uniform(0.1, 1, (600, 4))
    matrix[7] *= 1000
    embeddings_df = spark.createDataFrame(make_embeddings_table([*enumerate(matrix)]))
    graph = neighbours.build_graph(embeddings_df, degree=4, max_passes=2)
    sizes_path = tmp_path / "sizes"
    score_requests = neighbours.score_requests

    def score_requests_spy(requests, vectors, length):
        with open(sizes_path, "a") as file:
            file.write(f"{len(requests)}\n")
        return score_requests(requests, vectors, length)

    monkeypatch.setattr(neighbours, "score_requests", score_requests_spy)
    monkeypatch.setattr(neighbours, "_COMPONENTS_PER_TASK", 50 * 2 * 4 * 100)
    result_df = neighbours.search(
        graph, embeddings_df.filter("vec_id % 2 = 0"), 1, beam=100
    )
    assert values(result_df, "vec_id") == [7] * 300
    assert max(map(int, sizes_path.read_text().split())) < 80


def test_queries_converge_independently_without_reshuffling_index(spark, monkeypatch):
    matrix = np.random.default_rng(12).normal(size=(600, 4))
    embeddings_df = spark.createDataFrame(make_embeddings_table([*enumerate(matrix)]))
    graph = neighbours.build_graph(embeddings_df, degree=6, max_passes=2)
    plans, beams, merge = [], [], neighbours._merge

    def merge_spy(beams_df, candidates_df, *args):
        plans.append(plan_of(candidates_df))
        beams.append(merge(beams_df, candidates_df, *args))
        return beams[-1]

    monkeypatch.setattr(neighbours, "_merge", merge_spy)
    neighbours.search(graph, embeddings_df.filter("vec_id < 40"), 1, beam=20)
    active_counts = [hop_df.count() for hop_df in beams]
    assert (
        active_counts == sorted(active_counts, reverse=True)
        and active_counts[0] == 40 > active_counts[-1]
    )
    assert not any(map(any, values(beams[-1], "fresh")))
    # The plan also includes the single shuffle that built the cached index.
    index_shuffle_pattern = r"\) Exchange\nInput .*\b(?:vector|links)#.*\nArguments: hashpartitioning\(block.*"
    for plan in plans:
        assert all(
            "REPARTITION_BY_NUM" in shuffle
            for shuffle in re.findall(index_shuffle_pattern, plan)
        )


def test_small_table_skips_invalid_vectors_and_returns_exact_ranking(spark, tmp_path):
    valid = {0: [1, 0], 3: [1, 0], 2: [1, 5], 1: [1, 0], -20: [-2, 1], 7: [2.0**100, 0]}
    invalid = {
        20: None,
        40: [0, -0.0],
        60: [1, None],
        80: [nan, 1],
        100: [-inf, 1],
        120: [],
    }
    table = make_embeddings_table(
        [*valid.items(), *invalid.items(), (2, [1, 5]), (None, [9, 9]), (9, [1])]
    )
    result_df = queries.nearest_neighbours(
        spark, write_data_dir(tmp_path, [], embeddings=table)
    )
    vectors = {i: np.array(vector, float) for i, vector in valid.items()}
    assert values(result_df) == nearest(vectors, -20, 20) + nearest(vectors, 0, 20)


def test_searches_single_node_index_of_duplicate_vectors(spark, tmp_path):
    table = make_embeddings_table([(i, [1.0, 2.0]) for i in range(-5, 20)])
    result_df = queries.nearest_neighbours(
        spark, write_data_dir(tmp_path, [], embeddings=table)
    )
    assert values(result_df, "vec_id") == [i for i in range(-5, 16) if i]
