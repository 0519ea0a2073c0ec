"""Tests for exact top-k vector search against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from slatewright.llm import vector_search
from slatewright.llm.vector_search import (
    build_approximation_file,
    search_top_k,
    to_integer_vectors,
)
from tests.llm import plain
from tests.llm.samples import collect_by_id, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def _search(spark, vectors, queries, k=5, **options) -> list[tuple]:
    index = build_approximation_file(table(spark, vectors, VECTOR_SCHEMA))
    return sorted(
        map(
            tuple,
            search_top_k(
                index, table(spark, queries, VECTOR_SCHEMA), k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("largest, task_values", [(100, 1_000_000), (1, 200)])
def test_results_are_exact_with_ties_and_duplicates_for_any_task_size(
    spark, largest, task_values
):
    rng = random.Random(largest)
    vectors = [
        (i, [rng.randint(-largest, largest) if i % 3 else largest for _ in range(6)])
        for i in range(900)
    ]
    rng.shuffle(vectors)
    assert _search(
        spark, vectors, vectors[:40], task_values=task_values
    ) == plain.top_k(vectors, vectors[:40], 5)


def test_handles_fewer_than_k_vectors_duplicates_ragged_lengths_and_overflow(spark):
    vectors = [
        (1, [2**31 + 1, 3]),
        (2, [2**31 + 1]),
        (3, []),
        (4, [-1, -1, 5]),
        (4, [-1, -1, 5]),
        (5, [2**31 + 1, 1]),
    ]
    queries = [vectors[0], vectors[2], vectors[3]]
    assert _search(spark, vectors, [*queries, queries[0]], k=9) == plain.top_k(
        vectors, queries, 9
    )
    assert _search(spark, [(1, [2**62]), (2, [-(2**62)])], [(0, [8])]) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]


def test_returns_no_results_without_queries_or_candidates(spark):
    vectors = [(1, [1])]
    assert (
        _search(spark, [], vectors)
        == _search(spark, vectors, [])
        == _search(spark, vectors, vectors)
        == []
    )


def test_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [None, 1.0], [math.nan], [-math.inf], []]
    rows = [
        *((i, embedding, "extra") for i, embedding in enumerate(embeddings)),
        (None, [1.0], "extra"),
    ]
    vectors_df = to_integer_vectors(
        table(spark, rows, "vec_id long, embedding array<float>, vector string")
    )
    assert collect_by_id(vectors_df, "vector") == {0: [128, -1], 5: []}


def test_score_bounds_prune_most_exact_comparisons(monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 32, (4_000, 64)).astype(int).tolist()
    batch = pa.record_batch(
        {"vec_id": range(4_000), "vector": vectors, "version": range(4_000)}
    )
    original_offer = vector_search._TopKAccumulator.offer
    score_counts = []

    def spy_offer(accumulator, queries, scores, *args):
        score_counts.append(scores.size)
        original_offer(accumulator, queries, scores, *args)

    monkeypatch.setattr(vector_search._TopKAccumulator, "offer", spy_offer)
    vector_search._search_blocks(
        pa.table(vector_search._quantize_block(batch, 64)), pa.table(batch[:50]), 5
    )
    assert 0 < sum(score_counts) < 0.02 * 50 * 4_000
