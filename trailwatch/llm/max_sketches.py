"""Executor-side document sketching and top-k ranking for lexical search.

A sketch is a short byte array. Each term in a document is hashed to two cells, and each cell stores
the maximum impact hashed to it, quantized by rounding up. The minimum of a term's two cells is
therefore an upper bound on its impact, and a query's weighted sum of those minimums is an upper
bound on the document's score (Bruch, Nardini, Ingber and Liberty, "An Approximate Algorithm for
Maximum Inner Product Search over Streaming Sparse Vectors", 2023).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailwatch.llm.words import hash_words

MAX_IMPACT = 1_000_000
_IMPACT_STEP = -(-MAX_IMPACT // 255)
_CELLS_PER_TERM = 4
# Maximum number of entries in a term-document or query-document matrix.
_MAX_MATRIX_ENTRIES = 1 << 22


def build_sketches(
    hashes: np.ndarray, impacts: np.ndarray, term_counts: np.ndarray
) -> pa.Array:
    """Build one sketch per document from flattened term arrays, split by ``term_counts``.

    Widths are powers of two that grow with the term count, so long texts do not saturate a sketch.
    """
    widths = 1 << np.ceil(np.log2(_CELLS_PER_TERM * np.maximum(term_counts, 1))).astype(
        np.int64
    )
    offsets = np.concatenate([[0], np.cumsum(widths)])
    cells = np.zeros(offsets[-1], np.uint8)
    quantized = (-(-impacts // _IMPACT_STEP)).astype(np.uint8)
    for cell_idx in _cell_indexes(hashes, np.repeat(widths, term_counts)):
        np.maximum.at(cells, np.repeat(offsets[:-1], term_counts) + cell_idx, quantized)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cells)]
    return pa.Array.from_buffers(pa.large_binary(), len(term_counts), buffers).cast(
        pa.binary()
    )


class TopKRanker:
    """Track the running top ``k`` documents for each query in a batch.

    ``queries`` has columns ``item_id``, ``terms`` and ``weights``. ``rescored`` counts the
    query-document pairs that had to be scored exactly.
    """

    def __init__(self, queries: pa.RecordBatch, k: int) -> None:
        encoded_terms = queries["terms"].flatten().dictionary_encode()
        split_points = np.cumsum(queries["terms"].value_lengths().to_numpy())[:-1]
        self._k = k
        self._items = queries["item_id"]
        self._vocabulary = encoded_terms.dictionary
        self._hashes = hash_words(encoded_terms.dictionary)
        self._terms = np.split(encoded_terms.indices.to_numpy(), split_points)
        self._weights = np.split(queries["weights"].flatten().to_numpy(), split_points)
        self._scores = np.zeros((len(queries), k), np.int64)
        self._doc_ids = np.zeros((len(queries), k), np.int64)
        self.rescored = 0

    def offer(self, documents: pa.RecordBatch) -> None:
        """Update each query's top k with a batch of index rows."""
        chunk_size = max(
            1, _MAX_MATRIX_ENTRIES // max(len(self._vocabulary), len(self._items))
        )
        for start in range(0, len(documents), chunk_size):
            self._rescore_by_falling_bound(documents.slice(start, chunk_size))

    def best(self) -> pa.RecordBatch:
        """Return the current top k as ``item_id``, ``doc_id`` and ``score``, omitting zero scores."""
        query_idx, rank_idx = np.nonzero(self._scores)
        columns = [
            self._items.take(query_idx),
            self._doc_ids[query_idx, rank_idx],
            self._scores[query_idx, rank_idx],
        ]
        return pa.record_batch(columns, ["item_id", "doc_id", "score"])

    def upper_bounds(self, sketches: pa.Array) -> np.ndarray:
        """Return a query-document matrix of score upper bounds.

        Each term is looked up once per sketch width, vectorized over all sketches of that width.
        """
        widths = pc.binary_length(sketches).to_numpy()
        width_order = np.argsort(widths, kind="stable")
        term_bounds = []
        for width in np.unique(widths):
            sketch_bytes = b"".join(sketches.filter(widths == width).to_pylist())
            cells = np.ascontiguousarray(
                np.frombuffer(sketch_bytes, np.uint8).reshape(-1, width).T
            )
            term_bounds.append(
                np.minimum(
                    *(
                        cells[cell_idx]
                        for cell_idx in _cell_indexes(self._hashes, width)
                    )
                )
            )
        term_bounds = np.hstack(term_bounds)
        bounds = np.empty((len(self._items), len(sketches)), np.int64)
        for query_idx, (terms, weights) in enumerate(zip(self._terms, self._weights)):
            bounds[query_idx, width_order] = np.einsum(
                "t,td->d", weights, term_bounds[terms]
            )
        return bounds * _IMPACT_STEP

    def _rescore_by_falling_bound(self, documents: pa.RecordBatch) -> None:
        """Score documents exactly, in descending order of upper bound.

        All queries advance together in windows that double in size, until no remaining bound
        reaches its query's k-th score. A bound equal to that score is still evaluated, since ties
        go to the smaller id.
        """
        doc_ids = documents["doc_id"].to_numpy()
        bounds = self.upper_bounds(documents["sketch"])
        order = np.argsort(-bounds, axis=1)
        impacts = np.zeros((len(documents), len(self._vocabulary)), np.int32)
        is_loaded = np.zeros(len(documents), bool)
        start, stop = 0, self._k
        while True:
            window = order[:, start:stop]
            is_candidate = np.take_along_axis(bounds, window, 1) >= np.maximum(
                self._scores[:, -1:], 1
            )
            if not is_candidate.any():
                return
            rows_to_load = np.unique(window[is_candidate & ~is_loaded[window]])
            self._read_impacts(documents, rows_to_load, impacts)
            is_loaded[rows_to_load] = True
            for query_idx in np.flatnonzero(is_candidate[:, 0]):
                rows = window[query_idx, is_candidate[query_idx]]
                scores = (
                    impacts[rows[:, None], self._terms[query_idx]]
                    @ self._weights[query_idx]
                )
                self._keep_best(query_idx, scores, doc_ids[rows])
            self.rescored += int(is_candidate.sum())
            start, stop = stop, 2 * stop

    def _read_impacts(
        self, documents: pa.RecordBatch, rows: np.ndarray, out: np.ndarray
    ) -> None:
        terms = documents["terms"].take(rows)
        impacts = documents["impacts"].take(rows)
        term_ids = (
            pc.index_in(terms.flatten(), self._vocabulary).fill_null(-1).to_numpy()
        )
        doc_indices = np.repeat(rows, terms.value_lengths().to_numpy())
        is_query_term = term_ids >= 0
        out[doc_indices[is_query_term], term_ids[is_query_term]] = (
            impacts.flatten().to_numpy()[is_query_term]
        )

    def _keep_best(
        self, query_idx: int, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        is_candidate = scores >= self._scores[query_idx, -1]
        if is_candidate.any():
            scores = np.append(self._scores[query_idx], scores[is_candidate])
            doc_ids = np.append(self._doc_ids[query_idx], doc_ids[is_candidate])
            top_k = np.lexsort((doc_ids, -scores))[: self._k]
            self._scores[query_idx], self._doc_ids[query_idx] = (
                scores[top_k],
                doc_ids[top_k],
            )


def _cell_indexes(
    hashes: np.ndarray, width: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    signed_hashes = hashes.view(np.int64)
    return signed_hashes & (width - 1), (signed_hashes >> 32) & (width - 1)
