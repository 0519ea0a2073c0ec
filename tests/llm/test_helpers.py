"""Tests for the span, batching, word hashing, sampling and connected component helpers."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slatewright.llm.batches import map_slices
from slatewright.llm.components import connected_components
from slatewright.llm.spans import map_matches, merge_spans, replace_spans
from slatewright.llm.training import bounded_sample
from slatewright.llm.words import WHITE_SPACE, HashSet, Words
from tests.llm import plain
from tests.llm.samples import collect_by_id, make_documents_df, table


def test_match_offsets_are_in_code_points(spark):
    texts = ["", "ab", "😀é ab😀aab", *("ab " * count for count in range(1, 20))]
    matches_df = make_documents_df(spark, texts).withColumn(
        "found", map_matches(F.col("text"), "a+b", lambda match: match)
    )
    for doc_id, matches in collect_by_id(matches_df, "found").items():
        expected = [
            (*match.span(), match[0]) for match in re.finditer("a+b", texts[doc_id])
        ]
        assert [(match.start, match.end, match.value) for match in matches] == expected


def test_overlapping_or_adjacent_spans_are_replaced_once(spark):
    rows = [
        (0, "0😀23456﻿89", [(5, 7), (1, 2), (2, 4), (2, 3), (9, 10)]),
        (1, "ab", []),
        (2, None, []),
        (3, "ab", None),
    ]
    spans_df = table(
        spark,
        rows,
        "doc_id long, text string, spans array<struct<start: int, end: int>>",
    )
    assert collect_by_id(
        spans_df.withColumn("merged", merge_spans(F.col("spans"))), "merged"
    )[0] == [(1, 4), (5, 7), (9, 10)]
    replaced_df = spans_df.withColumn(
        "text", replace_spans(F.col("text"), F.col("spans"), "#")
    )
    assert collect_by_id(replaced_df, "text") == {
        0: "0#4#﻿8#",
        1: "ab",
        2: None,
        3: "ab",
    }


def test_map_slices_preserves_row_boundaries_and_order(spark):
    texts = ["x" * length for length in (0, 3, 50, 1, 1, 9, 30)] + [None]
    identity_col = map_slices(
        F.col("text"), lambda batch: batch, "string", slice_size=8
    )
    result_df = (
        make_documents_df(spark, texts).coalesce(1).withColumn("echo", identity_col)
    )
    assert collect_by_id(result_df, "echo") == dict(enumerate(texts))


def test_word_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab\0é \n", [20, 2, 1, 1, 1, 1], k=rng.randrange(300)))
        for _ in range(200)
    ]
    words = Words(pa.array(["skipped", None, *texts])[1:], WHITE_SPACE)
    expected = [word for text in texts for word in text.encode().split()]
    assert words.take(np.arange(len(expected))).to_pylist() == expected
    assert words.counts.tolist() == [0, *(len(text.encode().split()) for text in texts)]
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


def test_hash_set_finds_all_matching_entries():
    positions, entries = HashSet(np.array([3, 7, 7, 2**63], np.uint64)).find(
        np.array([7, 4, 2**63], np.uint64)
    )
    assert list(zip(positions, entries)) == [(0, 1), (0, 2), (2, 3)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        sorted(bounded_sample(spark.range(0, 5_000, 1, n_partitions), 40).collect())
        for n_partitions in (1, 7)
    )
    assert len(first) == 40 and first == second


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    expected = {
        node: root
        for node, root in plain.smallest_reachable(neighbors).items()
        if node != root
    }
    assert (
        collect_by_id(
            connected_components(table(spark, [*edges, (None, 5)], "a long, b long")),
            "root",
        )
        == expected
    )
