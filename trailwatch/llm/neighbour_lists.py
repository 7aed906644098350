"""NumPy kernels for the neighbour graph, each operating on one block of bounded size.

A *neighbour list* holds the top-scoring nodes found so far for its ``owner`` (a node or a query),
in descending score order. An entry is ``fresh`` only in the iteration that adds it to the list.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LIST_SCHEMA = (
    "owner long, nodes array<long>, scores array<double>, fresh array<boolean>"
)
REACH_SCHEMA = "owner long, reached array<long>"
_MAX_VALUES_PER_BATCH = 1 << 18
_MAX_PENDING = 1 << 21


class NeighbourEntries(NamedTuple):
    """Entries of multiple neighbour lists, stored as parallel arrays."""

    owner: np.ndarray
    node: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    def take(self, selector: np.ndarray) -> NeighbourEntries:
        """Select entries by index array or boolean mask."""
        return NeighbourEntries(*(column[selector] for column in self))

    def best(self, length: int) -> NeighbourEntries:
        """Return the top ``length`` distinct nodes per owner, breaking ties by smaller node id.

        Deduplication prefers the non-fresh entry, so a known node is not marked fresh again.
        """
        by_key = self.take(np.lexsort((self.fresh, self.node, self.owner)))
        deduped = by_key.take(_is_run_start(by_key.owner) | _is_run_start(by_key.node))
        ranked = deduped.take(np.lexsort((-deduped.score, deduped.owner)))
        return ranked.take(_index_in_run(ranked.owner) < length)

    def to_lists(self) -> pa.Table:
        """Return a table with one row per owner. Entries must be sorted as ``best`` sorts them."""
        starts = np.flatnonzero(_is_run_start(self.owner))
        lists = (
            pa.ListArray.from_arrays(np.r_[starts, len(self.owner)], c)
            for c in self[1:]
        )
        return pa.table(
            [self.owner[starts], *lists], ["owner", "nodes", "scores", "fresh"]
        )


class _CandidateBuffer:
    """Buffers scored pairs, periodically compacting to each owner's top entries to bound memory."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._parts = [
            NeighbourEntries(
                *(np.empty(0, dtype) for dtype in (np.int64, np.int64, float, bool))
            )
        ]
        self._pending = 0

    def add(self, owner: np.ndarray, node: np.ndarray, score: np.ndarray) -> None:
        self._parts.append(
            NeighbourEntries(owner, node, score, np.ones(len(owner), bool))
        )
        self._pending += len(owner)
        if self._pending > max(_MAX_PENDING, len(self._parts[0].owner)):
            self._parts, self._pending = [self.best()], 0

    def best(self) -> NeighbourEntries:
        return NeighbourEntries(*map(np.concatenate, zip(*self._parts))).best(
            self._length
        )


def merge_lists(lists: pa.Table, length: int) -> pa.Table:
    """Merge each owner's neighbour lists into a single list of at most ``length`` entries."""
    values = (_flatten_column(lists, name) for name in ("nodes", "scores", "fresh"))
    return NeighbourEntries(_entry_owners(lists), *values).best(length).to_lists()


def score_neighbour_pairs(
    neighbourhoods: pa.Table, vectors: pa.Table, length: int
) -> pa.Table:
    """Score all pairs within each neighbourhood and return candidates that improve a node's list.

    ``vectors`` holds each member's ``vector`` and ``floor``, the score a candidate must exceed.
    Pairs in which neither member is fresh are skipped, as they have already been compared. A member
    with no list yet (null ``floor``) accepts its top two matches in each neighbourhood.
    """
    ids, matrix, order = _build_lookup_table(vectors)
    floors = vectors["floor"].to_numpy()[order]
    member_idx = ids.searchsorted(_flatten_column(neighbourhoods, "nodes"))
    is_fresh = _flatten_column(neighbourhoods, "fresh")
    entries = NeighbourEntries(
        _entry_owners(neighbourhoods), member_idx, np.zeros(len(member_idx)), is_fresh
    ).best(len(member_idx))
    coords = np.cumsum(_is_run_start(entries.owner)) - 1, _index_in_run(entries.owner)
    members = np.full((coords[0].max() + 1, max(2, coords[1].max() + 1)), -1)
    fresh = np.zeros(members.shape, bool)
    members[coords], fresh[coords] = entries.node, entries.fresh

    candidates = _CandidateBuffer(length)
    width = members.shape[1]
    batch_size = max(1, _MAX_VALUES_PER_BATCH // (width * max(width, matrix.shape[1])))
    for start in range(0, len(members), batch_size):
        batch, batch_fresh = (
            members[start : start + batch_size],
            fresh[start : start + batch_size],
        )
        batch_vectors = matrix[batch].astype(np.float64)
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()
        scores += np.where(batch < 0, -np.inf, 0)[:, None, :]
        scores[:, range(width), range(width)] = -np.inf
        floor = np.where(batch < 0, np.inf, floors[batch])
        no_floor = np.isnan(floor)
        floor[no_floor] = np.nextafter(
            np.partition(scores[no_floor], -2)[:, -2], -np.inf
        )
        row, a, b = np.unravel_index(
            np.flatnonzero(scores > floor[:, :, None]), scores.shape
        )
        row, a, b = (
            index[batch_fresh[row, a] | batch_fresh[row, b]] for index in (row, a, b)
        )
        candidates.add(ids[batch[row, a]], ids[batch[row, b]], scores[row, a, b])
    return candidates.best().to_lists()


def score_requests(requests: pa.Table, vectors: pa.Table, length: int) -> pa.Table:
    """Score each request's ``query`` against its ``nodes``, keeping scores at or above ``floor``."""
    candidates = _CandidateBuffer(length)
    if requests.num_rows:
        ids, matrix, _ = _build_lookup_table(vectors)
        queries = (
            _flatten_column(requests, "query")
            .reshape(requests.num_rows, -1)
            .astype(np.float64)
        )
        owners = requests["owner"].to_numpy()
        floors = requests["floor"].to_numpy()
        all_rows = _node_row_indexes(requests)
        all_nodes = _flatten_column(requests, "nodes")
        batch_size = max(1, _MAX_VALUES_PER_BATCH // matrix.shape[1])
        for start in range(0, len(all_nodes), batch_size):
            rows = all_rows[start : start + batch_size]
            nodes = all_nodes[start : start + batch_size]
            scores = np.einsum(
                "ij,ij->i", queries[rows], matrix[ids.searchsorted(nodes)]
            )
            meets_floor = scores >= floors[rows]
            candidates.add(
                owners[rows[meets_floor]], nodes[meets_floor], scores[meets_floor]
            )
    return candidates.best().to_lists()


def follow_links(requests: pa.Table, block: pa.Table) -> pa.Table:
    """Return, for each request, the distinct nodes one hop from its ``nodes`` via ``links``."""
    rows = pc.index_in(
        _flatten_column(requests, "nodes"), block["node"].combine_chunks()
    )
    links = block["links"].combine_chunks().take(rows)
    sizes = requests["nodes"].combine_chunks().value_lengths().to_numpy()
    offsets = links.offsets.to_numpy()[np.r_[0, sizes.cumsum()]]
    targets = links.flatten().to_numpy()
    sorted_targets = (np.sort(targets[start:stop]) for start, stop in pairwise(offsets))
    reached = pa.array(
        [nodes[_is_run_start(nodes)] for nodes in sorted_targets], pa.list_(pa.int64())
    )
    return pa.table({"owner": requests["owner"], "reached": reached})


def _build_lookup_table(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node ids, their vectors, and their original row indexes."""
    nodes = vectors["node"].to_numpy()
    order = nodes.argsort()
    return (
        nodes[order],
        _flatten_column(vectors, "vector").reshape(len(nodes), -1)[order],
        order,
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _entry_owners(lists: pa.Table) -> np.ndarray:
    return lists["owner"].to_numpy()[_node_row_indexes(lists)]


def _node_row_indexes(table: pa.Table) -> np.ndarray:
    return table["nodes"].combine_chunks().value_parent_indices().to_numpy()


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def _index_in_run(values: np.ndarray) -> np.ndarray:
    index = np.arange(len(values))
    return index - np.maximum.accumulate(np.where(_is_run_start(values), index, 0))
