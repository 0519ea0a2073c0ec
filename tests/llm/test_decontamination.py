"""Tests for detecting and removing benchmark contamination."""

import random

import pytest

from slatewright.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from slatewright.llm.words import Words
from tests.llm import plain
from tests.llm.samples import collect_by_id, make_documents_df, random_text, table

ITEM_SCHEMA = "item_id long, text string"


def _assert_random_texts_match(spark, **options):
    rng = random.Random(4)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcéÉ9") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [(i, make_text(3 + i % 7)) for i in range(14)]
    items += [
        items[5],
        (5, make_text(6)),
        (20, None),
        (21, "?!"),
        (None, make_text(5)),
        (22, make_text(600)),
    ]
    texts = [
        None,
        "",
        items[-1][1],
        make_text(30_000),
        *(make_text(n % 40) for n in range(120)),
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        table(spark, items, ITEM_SCHEMA),
        width=5,
        **options,
    )
    expected = {
        doc_id: plain.contamination(text, items, 5) for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == expected


@pytest.mark.parametrize("shard_bytes", [1_000_000, 700])
def test_random_texts_match_reference_for_any_shard_count(spark, shard_bytes):
    _assert_random_texts_match(spark, shard_bytes=shard_bytes)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: words.lengths.astype("uint64"))
    _assert_random_texts_match(spark)


def test_contamination_threshold_is_five_percent_of_words(spark):
    rng = random.Random(5)
    item = random_text(rng, 13)
    texts = [
        f"{random_text(rng, 247)} {item}",
        f"{random_text(rng, 248)} {item}",
        item.rpartition(" ")[0],
        None,
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), table(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert collect_by_id(drop_contaminated(result_df), "n_hit") == {1: 13, 2: 0, 3: 0}


def test_removes_benchmark_passages_from_original_text(spark):
    texts = ["😀 été: One, TWO… three! één one two…\nthree", "one two", None]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        table(spark, [(1, "one two… three")], ITEM_SCHEMA),
    )
    assert collect_by_id(remove_benchmark_passages(result_df), "text") == {
        0: "😀 été: ! één ",
        1: "one two",
        2: None,
    }


def test_empty_benchmark_matches_nothing(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["a b"]), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated") == {
        0: (2, 0, [], False)
    }
