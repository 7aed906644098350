"""Approximate nearest-neighbour search by inner product, using a single graph over all vectors.

The graph is built with NN-descent (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011), starting from random neighbours. Each
iteration scores all pairs within each node's neighbourhood (its forward and reverse neighbours),
and every node keeps its top-scoring candidates. Queries use greedy beam search: each keeps a beam
of the best nodes found so far and expands the nodes most recently added to it.

Spark joins neighbour lists to links and vectors, and NumPy scores the result one block of nodes at
a time. No step cross-joins or broadcasts the nodes, and every iteration is materialized to the
shared scratch folder. A search partitions the index by block once, then shuffles only requests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_remove,
    array_repeat,
    arrays_zip,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from trailwatch.functions.columns import ColumnOrName, column
from trailwatch.functions.vectors import total, bind_once
from trailwatch.llm.neighbour_lists import (
    LIST_SCHEMA,
    REACH_SCHEMA,
    follow_links,
    score_neighbour_pairs,
    merge_lists,
    score_requests,
)
from trailwatch.llm.tables import skew_join, with_prefix_sums
from trailwatch.llm.texts import ship_package
from trailwatch.operators.grouping import top_n_per_group, union_all
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import cached, materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Per-task limits on the number of vector components and neighbour-list entries.
_COMPONENTS_PER_TASK = 1 << 25
_ENTRIES_PER_TASK = 1 << 18
_MIN_BLOCK_SIZE = 256


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index: the valid ``rows``, with ``nodes`` and ``links`` for their distinct vectors."""

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame | None
    size: int
    dimensions: int
    degree: int
    block_size: int


def build_graph(
    embeddings: DataFrame,
    *,
    degree: int = 32,
    convergence_threshold: float = 0.25,
    max_passes: int = 30,
) -> NeighbourGraph:
    """Build a graph index from ``vec_id`` and ``embedding``; other columns are ignored.

    Each node keeps up to ``degree`` neighbours. Iteration stops after ``max_passes``, or once the
    fraction of neighbours replaced in a pass is at most ``convergence_threshold``. Identical
    vectors share one node, so duplicates add no work and cannot fill up the neighbour lists.

    A row is dropped if its id or vector is null, or if the vector is all zeros, has a null or
    non-finite component, or does not have the most common length. Duplicate rows count once.
    """
    if degree < 2 or max_passes < 1:
        raise ValueError("degree must be at least 2, and max_passes at least 1")
    ship_package(embeddings.sparkSession)
    valid_rows = materialize(_filter_valid_embeddings(embeddings))
    length_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
    dimensions, _ = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    rows = valid_rows.filter(F.size("vector") == dimensions)
    distinct_vectors = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    numbered = with_prefix_sums(
        distinct_vectors, ["vec_id", "vector"], {"node": lit(1)}
    )
    nodes = materialize(numbered.select("node", "vector").hint("rebalance"))
    size = nodes.count()
    max_block_size = _COMPONENTS_PER_TASK // (2 * degree * max(dimensions, 2 * degree))
    block_size = _rows_per_task(nodes, size, max_block_size)
    if not size:
        return NeighbourGraph(rows, nodes, None, size, dimensions, degree, block_size)

    neighbourhoods = _random_neighbourhoods(nodes, degree, size)
    lists = None
    floors = nodes.withColumn("floor", lit(None).cast("double"))
    for _ in range(max_passes):
        proposals = _neighbours_of_neighbours(
            neighbourhoods, floors, degree, block_size
        )
        lists = _merge(lists, proposals, degree, _block_id("owner", block_size))
        neighbourhoods = materialize(
            _build_neighbourhoods(lists, degree).hint("rebalance")
        )
        if _fresh_fraction(lists, degree) <= convergence_threshold:
            break
        min_scores = lists.select("owner", get("scores", degree - 1)).toDF(
            "node", "floor"
        )
        floors = nodes.join(min_scores, "node", "left").fillna(-inf, "floor")

    # Link each node to the next one in a ring so that every node is reachable.
    ring_links = nodes.select("node", array((col("node") + 1) % size))
    links = (
        neighbourhoods.select(col("owner").alias("node"), "nodes")
        .union(ring_links)
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("nodes"))).alias("links"))
    )
    links = materialize(links.hint("rebalance"))
    return NeighbourGraph(rows, nodes, links, size, dimensions, degree, block_size)


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int, *, beam: int = 192
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have the same schema and validity rules as indexed rows, and never match their own id.
    Each query traverses the graph until no linked node improves its beam of ``beam`` nodes; a beam
    as large as the index makes the search exact. Results are re-scored in double precision from
    the original vectors, with ties broken by smaller id. Returns an empty DataFrame if the index
    is empty or there are no queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = materialize(_prepare_queries(graph, queries))
    n_queries = valid_queries.count()
    if not graph.size or not n_queries:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    # Keep twice as many nodes as needed, since exact scoring may reorder near ties.
    n_candidates = 2 * (k + 1)
    beams = _beam_search(graph, valid_queries, n_queries, max(beam, n_candidates))
    candidates = beams.select(
        "owner", explode(F.slice("nodes", 1, n_candidates)).alias("node")
    )
    return _rerank_exact(graph, valid_queries, candidates, k)


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    *,
    sample: int = 200,
) -> float:
    """Estimate recall@k of the search ``results`` on a sample of the queries.

    The ground truth comes from scoring the sample against every indexed row. Recall degrades slowly
    as the index grows, especially for unstructured vectors; a wider ``beam`` restores it.
    """
    sampled = (
        _prepare_queries(graph, queries)
        .orderBy(xxhash64("owner"))
        .limit(sample)
        .collect()
    )
    if not sampled:
        return 1.0
    query_ids, matrix = (np.array(values) for values in zip(*sampled))

    def find_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            scores = (
                matrix @ batch["vector"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            top_idx = np.argsort(-scores, kind="stable")[:, : k + 1]
            ids = batch["vec_id"].take(top_idx.ravel())
            scores = np.take_along_axis(scores, top_idx, 1)
            columns = [query_ids.repeat(top_idx.shape[1]), ids, scores.ravel()]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    scored = graph.rows.mapInArrow(
        find_top_k_per_batch, "query_id long, vec_id long, score double"
    )
    non_self = scored.filter(col("query_id") != col("vec_id")).distinct()
    ground_truth = top_n_per_group(
        non_self, ["query_id"], [desc("score"), "vec_id"], k
    ).drop("rank")
    is_hit = isnotnull("rank").cast("double")
    recall = (
        ground_truth.join(results, ["query_id", "vec_id"], "left")
        .agg(avg(is_hit))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _prepare_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    valid_rows = _filter_valid_embeddings(queries).filter(
        F.size("vector") == graph.dimensions
    )
    return valid_rows.groupBy("vec_id").agg(F.min("vector")).toDF("owner", "query")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("vector")
    )


def _rows_per_task(df: DataFrame, row_count: int, most: int) -> int:
    """Choose a row count per task that fits in memory and spreads the work across all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(most, max(_MIN_BLOCK_SIZE, ceil(row_count / cores))))


def _block_id(node: ColumnOrName, block_size: int) -> Column:
    return call_function("div", column(node), lit(block_size))


def _random_neighbourhoods(nodes: DataFrame, degree: int, size: int) -> DataFrame:
    seeds = sequence(lit(1), lit(degree))
    random_nodes = transform(seeds, lambda seed: pmod(xxhash64("node", seed), size))
    return nodes.select(
        col("node").alias("owner"),
        array_append(random_nodes, col("node")).alias("nodes"),
        array_repeat(lit(True), degree + 1).alias("fresh"),
    )


def _fresh_fraction(lists: DataFrame, first: int) -> float:
    fresh = F.slice("fresh", 1, first)
    fraction = try_divide(
        F.sum(F.size(array_remove(fresh, False))), F.sum(F.size(fresh))
    )
    return lists.agg(fraction).first()[0] or 0.0


def _merge(
    lists: DataFrame | None, proposals: DataFrame, length: int, group: Column
) -> DataFrame:
    if lists is not None:
        not_fresh = array_repeat(lit(False), F.size("nodes"))
        proposals = proposals.unionByName(lists.withColumn("fresh", not_fresh))
    groups = proposals.withColumn("group", group).groupBy("group")
    return materialize(
        groups.applyInArrow(lambda table: merge_lists(table, length), LIST_SCHEMA)
    )


def _build_neighbourhoods(lists: DataFrame, degree: int) -> DataFrame:
    """Return up to two rows per node: its neighbours plus itself, and its top reverse neighbours."""
    edges = lists.select("owner", inline(arrays_zip("nodes", "scores", "fresh")))
    reverse_neighbours = (
        top_n_per_group(edges, ["nodes"], [desc("scores"), "owner"], degree)
        .groupBy("nodes")
        .agg(collect_list(struct("owner", "fresh")).alias("all"))
        .select("nodes", "all.owner", "all.fresh")
    )
    forward_neighbours = lists.select(
        "owner",
        array_append("nodes", col("owner")).alias("nodes"),
        array_append("fresh", False).alias("fresh"),
    )
    return forward_neighbours.union(reverse_neighbours)


def _neighbours_of_neighbours(
    neighbourhoods: DataFrame, floors: DataFrame, degree: int, block_size: int
) -> DataFrame:
    """Cogroup each block of neighbourhoods with its distinct member vectors and score the pairs."""
    block = _block_id("owner", block_size)
    members = neighbourhoods.select(block.alias("to"), explode("nodes").alias("node"))
    vectors = members.distinct().join(floors, "node")
    return (
        neighbourhoods.withColumn("block", block)
        .groupBy("block")
        .cogroup(vectors.groupBy("to"))
        .applyInArrow(
            lambda left, right: score_neighbour_pairs(left, right, degree), LIST_SCHEMA
        )
    )


def _entry_points(
    graph: NeighbourGraph, valid_queries: DataFrame, beam: int
) -> DataFrame:
    """Seed each beam with evenly spaced nodes, plus the node matching the query vector, if any."""
    count = min(beam, graph.size)
    offset = pmod(xxhash64("owner"), graph.size)
    stride = graph.size // count
    steps = sequence(lit(0).cast("long"), lit(count - 1))
    seed_nodes = transform(steps, lambda step: (offset + step * stride) % graph.size)
    node_hashes = graph.nodes.select(xxhash64("vector").alias("digest"), "node")
    hashed_queries = valid_queries.withColumn("digest", xxhash64("query"))
    return skew_join(hashed_queries, node_hashes, "digest", how="left").select(
        "owner",
        "query",
        lit(-inf).alias("floor"),
        array_compact(array_append(seed_nodes, col("node"))).alias("nodes"),
    )


def _beam_search(
    graph: NeighbourGraph, valid_queries: DataFrame, n_active: int, beam: int
) -> DataFrame:
    """Return each query's final beam. A query finishes once every node in its beam is expanded."""
    block = _block_id("node", graph.block_size)
    # Use more partitions than blocks so that few blocks hash to the same partition.
    tasks = 2 * ceil(graph.size / graph.block_size)
    index = graph.nodes.join(graph.links, "node").withColumn("block", block)
    index = index.repartition(tasks, "block").sortWithinPartitions("block")
    max_requests = max(
        1, _COMPONENTS_PER_TASK // max(graph.dimensions, 2 * graph.degree * beam)
    )
    is_active = array_contains("fresh", True)

    with cached(index):
        index.count()
        candidates, beams, finished = (
            _entry_points(graph, valid_queries, beam),
            None,
            [],
        )
        while n_active:
            query_index = partial(
                _query_blocks,
                graph.block_size,
                tasks,
                max_requests if n_active > max_requests else None,
            )
            score_fn = partial(score_requests, length=beam)
            scored = query_index(candidates, index.drop("links"), score_fn, LIST_SCHEMA)
            group_size = _rows_per_task(
                valid_queries, n_active, _ENTRIES_PER_TASK // (8 * beam)
            )
            merged = _merge(
                beams,
                scored,
                beam,
                pmod(xxhash64("owner"), ceil(n_active / group_size)),
            )
            finished.append(merged.filter(~is_active))
            beams = merged.filter(is_active)
            if n_active := beams.count():
                fresh_nodes = F.filter("nodes", lambda _, i: col("fresh")[i]).alias(
                    "nodes"
                )
                frontier = beams.select("owner", fresh_nodes)
                reached = query_index(
                    frontier, index.drop("vector"), follow_links, REACH_SCHEMA
                )
                candidates = _next_candidates(valid_queries, beams, reached)
    return union_all(finished)


def _next_candidates(
    valid_queries: DataFrame, beams: DataFrame, reached: DataFrame
) -> DataFrame:
    """Collect each query's ``reached`` nodes from all blocks, excluding those in its beam."""
    all_reached = reached.groupBy("owner").agg(
        flatten(collect_list("reached")).alias("reached")
    )
    return (
        all_reached.join(beams, "owner")
        .join(valid_queries, "owner")
        .select(
            "owner",
            "query",
            array_min("scores").alias("floor"),
            array_except("reached", "nodes").alias("nodes"),
        )
    )


def _query_blocks(
    block_size: int,
    tasks: int,
    most: int | None,
    queries: DataFrame,
    index: DataFrame,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Route each query once to every block containing any of its ``nodes``, and apply ``answer``.

    The index is already partitioned by block into ``tasks`` partitions and is not reshuffled.
    However, a vector with a large norm attracts every query and causes skew, so a block with more
    than ``most`` requests is salted: it is replicated across additional values of ``lane``.
    """

    def apply_cogrouped(
        requests: DataFrame, blocks: DataFrame, *keys: str
    ) -> DataFrame:
        cogrouped = requests.groupBy(*keys).cogroup(blocks.groupBy(*keys))
        return cogrouped.applyInArrow(lambda left, right: answer(left, right), schema)

    runs = explode(
        bind_once(sort_array("nodes"), lambda nodes: _runs_by_block(nodes, block_size))
    )
    requests = queries.withColumn("nodes", runs)
    requests = requests.withColumn("block", _block_id(get("nodes", 0), block_size))
    if most is None:
        return apply_cogrouped(requests.repartition(tasks, "block"), index, "block")

    requests = materialize(requests)
    n_salts = F.ceil(F.count("*") / most).alias("lanes")
    hot_blocks = materialize(
        requests.groupBy("block").agg(n_salts).filter(col("lanes") > 1)
    )
    salt = pmod(xxhash64("owner"), coalesce("lanes", lit(1)))
    requests = (
        lookup_join(requests, hot_blocks, ["block"])
        .withColumn("lane", salt)
        .drop("lanes")
    )
    extra_salts = hot_blocks.select(
        "block", explode(expr("sequence(1, lanes - 1)")).alias("lane")
    )
    replicas = lookup_join(index, extra_salts, ["block"], "inner", salts=1)
    primary_results = apply_cogrouped(
        requests.filter("lane = 0").repartition(tasks, "block"), index, "block"
    )
    return primary_results.union(
        apply_cogrouped(requests.filter("lane > 0"), replicas, "block", "lane")
    )


def _runs_by_block(nodes: Column, block_size: int) -> Column:
    def index_if_run_start(node: Column, i: Column) -> Column:
        prev_block = _block_id(get(nodes, i - 1), block_size)
        return when(~_block_id(node, block_size).eqNullSafe(prev_block), i)

    def slice_runs(starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, F.size(starts)), F.size(nodes))
        return transform(
            starts, lambda start, i: F.slice(nodes, start + 1, ends[i] - start)
        )

    return bind_once(array_compact(transform(nodes, index_if_run_start)), slice_runs)


def _rerank_exact(
    graph: NeighbourGraph, valid_queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    # Among rows with the same vector, only the k + 1 smallest ids can appear in a result.
    eligible_rows = top_n_per_group(
        graph.rows.distinct(), ["vector"], ["vec_id"], k + 1
    ).drop("rank")
    products = zip_with(
        "query", "vector", lambda a, b: a.cast("double") * b.cast("double")
    )
    scored = (
        skew_join(candidates, eligible_rows.join(graph.nodes, "vector"), "node")
        .filter(col("vec_id") != col("owner"))
        .join(valid_queries, "owner")
        .withColumn("score", total(products))
    )
    ranked = top_n_per_group(scored, ["owner"], [desc("score"), "vec_id"], k)
    return ranked.select(col("owner").alias("query_id"), "rank", "vec_id", "score")
