"""Exact top-k search by inner product with a vector-approximation file (Weber, Schek and Blott, 1998).

For each block of vectors, the file stores every component's quantization cell as one byte, along with each cell's
minimum and maximum value. Scanning the cells gives an upper bound on every score. Exact vectors are then scored in
descending order of upper bound, until all remaining bounds are below the k-th best score found.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.llm.batches import from_list_array, to_list_array
from slatewright.operators.skew import repartition_by_keys, top_n_per_key

_NUM_CELLS = 64
# Maximum number of values in a block of the file, and in any intermediate matrix during a search.
_BLOCK_VALUES = 1 << 19
_WORKING_VALUES = 1 << 21
_APPROXIMATION_SCHEMA = "width int, ids array<long>, cells binary, lows array<long>, highs array<long>, exact array<long>"
_INT64_INFO = np.iinfo(np.int64)


def to_integer_vectors(
    embeddings: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, converting each component to ``floor(scale * x)`` so that scores are exact.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are all other columns.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_valid = F.col(id_column).isNotNull() & F.forall(
        vector, lambda x: F.abs(x) < math.inf
    )
    scaled = F.transform(vector, lambda x: F.floor(scale * x))
    return embeddings.filter(is_valid).select(
        F.col(id_column).cast("long").alias("vec_id"), scaled.alias("vector")
    )


def build_approximation_file(vectors: DataFrame) -> DataFrame:
    """Quantize the output of ``to_integer_vectors`` into one row per block, without a shuffle.

    Persist the result to search it repeatedly.
    """

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.diff(from_list_array(batch["vector"])[1]).max(initial=1)
            block_size = max(_BLOCK_VALUES // width, 1)
            for start in range(0, len(batch), block_size):
                yield _quantize_block(batch.slice(start, block_size), width)

    return vectors.select("vec_id", "vector").mapInArrow(
        quantize_batches, _APPROXIMATION_SCHEMA
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 5, task_values: int = 4_000_000
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    ``index`` comes from ``build_approximation_file`` and ``queries`` from ``to_integer_vectors``. Ties are broken by
    the smaller id, and rows with the query's own id are excluded, so a query may return fewer than ``k`` rows or none.
    Duplicate vectors in the index are returned once per occurrence. Duplicate queries are deduplicated, but different
    vectors that share an id are searched separately. Shorter vectors are zero-padded, and scores are clamped to the
    int64 range.

    The index and the queries are both hash-partitioned into chunks of about ``task_values`` values, and each task
    searches one index shard for one query batch. Neither side is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k is at least 1.")
    queries = queries.select(
        "vec_id", "vector", F.xxhash64("vector").alias("version")
    ).distinct()
    n_blocks, index_values = index.agg(F.count("*"), F.sum(F.length("cells"))).first()
    query_values = queries.agg(F.sum(F.size("vector") + k)).first()[0]
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    grid_shape = {
        "shard": max(
            math.ceil((index_values or 1) / task_values), min(n_blocks, parallelism)
        ),
        "batch": math.ceil((query_values or 1) / task_values),
    }

    def group_by_grid(
        df: DataFrame, partition_axis: str, replica_axis: str, *hash_columns: str
    ):
        assigned = df.withColumn(
            partition_axis,
            F.pmod(F.xxhash64(*hash_columns), F.lit(grid_shape[partition_axis])).cast(
                "int"
            ),
        )
        assigned = assigned.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), F.lit(grid_shape[replica_axis] - 1))),
        )
        return repartition_by_keys(assigned, list(grid_shape)).groupBy(*grid_shape)

    grid = group_by_grid(index, "shard", "batch", "ids").cogroup(
        group_by_grid(queries, "batch", "shard", "vec_id", "version")
    )
    candidates = grid.applyInArrow(
        lambda blocks, query_batch: _search_blocks(blocks, query_batch, k),
        "query_id long, version long, vec_id long, score long",
    )
    top_k = top_n_per_key(
        candidates, ["query_id", "version"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to a matrix with ``width`` columns, truncating or zero-padding each row."""
    values, offsets = from_list_array(vectors)
    indices = offsets[:-1, None] + np.arange(width)
    return np.append(values, 0)[
        np.where(indices < offsets[1:, None], indices, len(values))
    ]


def _quantize_block(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Quantize a batch of vectors into one block, using equal-frequency cells in each dimension."""
    exact = _to_matrix(batch["vector"], width)
    n_cells = min(_NUM_CELLS, len(exact))
    order = np.argsort(exact, axis=0)
    sorted_values = np.take_along_axis(exact, order, axis=0)
    cell_offsets = np.arange(n_cells + 1) * len(exact) // n_cells
    cells = np.empty(exact.shape, np.uint8)
    np.put_along_axis(
        cells,
        order,
        np.repeat(np.arange(n_cells), np.diff(cell_offsets))[:, None],
        axis=0,
    )

    def to_single_list(values: np.ndarray) -> pa.Array:
        return to_list_array(values.ravel(), [0, values.size])

    return pa.record_batch(
        {
            "width": pa.array([width], pa.int32()),
            "ids": to_single_list(batch["vec_id"].to_numpy()),
            "cells": pa.array([cells.tobytes()]),
            "lows": to_single_list(sorted_values[cell_offsets[:-1]]),
            "highs": to_single_list(sorted_values[cell_offsets[1:] - 1]),
            "exact": to_single_list(exact),
        }
    )


class _TopKAccumulator:
    """The running top-k results for each query, in descending score order."""

    def __init__(self, n_queries: int, k: int):
        self.scores, self.ids = np.zeros((2, n_queries, k), np.int64)
        self.filled = np.zeros((n_queries, k), bool)

    def bars(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each query's top k."""
        return np.where(
            self.filled[query_indices, -1],
            self.scores[query_indices, -1],
            _INT64_INFO.min,
        )

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        is_valid: np.ndarray,
    ) -> None:
        buffers = (self.scores, self.ids, self.filled)
        scores, ids, is_valid = merged = [
            np.hstack([buffer[query_indices], new])
            for buffer, new in zip(buffers, (scores, ids, is_valid))
        ]
        order = np.lexsort((ids, ~scores, ~is_valid))[:, : self.scores.shape[1]]
        for buffer, values in zip(buffers, merged):
            buffer[query_indices] = np.take_along_axis(values, order, axis=1)


def _search_blocks(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    top_k = _TopKAccumulator(len(queries), k)
    for block_index, width in enumerate(blocks["width"].to_pylist()):
        ids = blocks["ids"][block_index].values.to_numpy()
        lows, highs, exact = (
            blocks[name][block_index].values.to_numpy().reshape(-1, width)
            for name in ("lows", "highs", "exact")
        )
        cells = np.frombuffer(blocks["cells"][block_index].as_py(), np.uint8).reshape(
            -1, width
        )
        cell_bounds = np.hstack(
            [
                np.take_along_axis(edges.astype(float), cells, axis=0)
                for edges in (highs, lows)
            ]
        )
        magnitudes = np.maximum(
            np.abs(lows[0].astype(float)), np.abs(highs[-1].astype(float))
        )

        batch_size = max(_WORKING_VALUES // max(len(ids), width * 4 * k), 1)
        for start in range(0, len(queries), batch_size):
            vectors = _to_matrix(queries["vector"].slice(start, batch_size), width)
            query_indices = start + np.arange(len(vectors))
            max_abs_scores = np.abs(vectors.astype(float)) @ magnitudes
            # The margin added below accounts for floating-point rounding error in these sums.
            bounds = (
                np.hstack([vectors.clip(min=0), vectors.clip(max=0)]).astype(float)
                @ cell_bounds.T
            )
            bounds = np.maximum(
                bounds + (1e-15 * width * max_abs_scores)[:, None], _INT64_INFO.min
            )
            bounds[query_ids[query_indices, None] == ids] = -np.inf
            overflow_safe_vectors = (
                vectors if max_abs_scores.max() < 2**62 else vectors.astype(object)
            )
            _refine_candidates(
                top_k, query_indices, overflow_safe_vectors, bounds, ids, exact
            )

    filled_indices = np.nonzero(top_k.filled)
    results = {
        "vec_id": top_k.ids[filled_indices],
        "score": top_k.scores[filled_indices],
    }
    return pa.table(
        {
            "query_id": query_ids[filled_indices[0]],
            "version": queries["version"].take(filled_indices[0]),
            **results,
        }
    )


def _refine_candidates(
    top_k: _TopKAccumulator,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    ids: np.ndarray,
    exact: np.ndarray,
) -> None:
    """Score candidates in growing batches, highest upper bound first, until none left can enter any query's top k."""
    batch_size = 2 * top_k.scores.shape[1]
    while (is_active := bounds.max(axis=1) >= top_k.bars(query_indices)).any():
        query_indices = query_indices[is_active]
        vectors = vectors[is_active]
        bounds = bounds[is_active]
        batch_size = min(
            2 * batch_size, len(ids), max(_WORKING_VALUES // vectors.size, 1)
        )
        candidates = np.argpartition(bounds, -batch_size, axis=1)[:, -batch_size:]
        scores = (
            (exact[candidates] * vectors[:, None])
            .sum(axis=2)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        top_k.offer(
            query_indices,
            scores,
            ids[candidates],
            np.take_along_axis(bounds, candidates, axis=1) > -np.inf,
        )
        np.put_along_axis(bounds, candidates, -np.inf, axis=1)
