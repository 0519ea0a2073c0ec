"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import pytest

from slatewright.llm import jaccard
from slatewright.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm import plain
from tests.llm.samples import VOCABULARY, collect_by_id, random_text, table


def _make_near_duplicate_texts(rng: random.Random) -> dict[int, str | None]:
    """Generate chains of edited copies above and below any threshold, many sharing boilerplate, plus edge cases."""
    boilerplate = random_text(rng, 40).split()
    texts = [
        rng.choice([[], boilerplate]) + random_text(rng, n_words).split()
        for n_words in [1, 3, 8, 30, 90] * 6
    ]
    for _ in range(170):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randrange(3)] = rng.choices(
                VOCABULARY, k=rng.randrange(4)
            )
        texts.append(words)
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords ",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, group_tokens",
    [(4, 0.85, 100_000), (5, 0.8, 40), (1, 0.5, 300), (2, 1.0, 100)],
)
def test_components_and_link_counts_are_exact(spark, width, threshold, group_tokens):
    texts = _make_near_duplicate_texts(random.Random(width))
    result_df = jaccard_components(
        table(spark, texts.items()), width, threshold, group_tokens
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == plain.jaccard_components(texts, width, threshold)


@pytest.mark.parametrize(
    "width, threshold, group_tokens", [(5, 0.8, 40), (1, 0.5, 300)]
)
def test_components_are_exact_without_link_counting(
    spark, width, threshold, group_tokens
):
    texts = _make_near_duplicate_texts(random.Random(10 + width))
    result_df = jaccard_components(
        table(spark, texts.items()), width, threshold, group_tokens, count_links=False
    )
    expected = {
        doc_id: row[:2]
        for doc_id, row in plain.jaccard_components(texts, width, threshold).items()
    }
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected


def test_deduplicates_large_cluster_without_comparing_all_groups(spark, monkeypatch):
    rng = random.Random(3)
    query_counts = []
    original_open_groups = jaccard._open_groups
    words = random_text(rng, 300).split()
    deletions = [set(rng.sample(range(300), 2)) for _ in range(600)]
    texts = [
        " ".join(word for position, word in enumerate(words) if position not in deleted)
        for deleted in deletions
    ]

    def spy_open_groups(members, queries, *args):
        query_counts.append(queries.count())
        return original_open_groups(members, queries, *args)

    monkeypatch.setattr(jaccard, "_open_groups", spy_open_groups)
    assert collect_by_id(
        drop_near_duplicates(table(spark, enumerate(texts)), group_tokens=3_000), "text"
    ) == {0: texts[0]}
    # With 60 groups, comparing each text against every later group would average 30 queries per text.
    assert sum(query_counts) < 5 * len(texts)


def test_templates_with_unique_suffixes_match_reference(spark):
    rng, texts = random.Random(7), []
    for n_unique_words, include_template in [
        (1, False),
        (8, False),
        (8, True),
        (12, True),
    ]:
        template = random_text(rng, 44)
        texts += [template] * include_template
        texts += [
            " ".join(
                [
                    template,
                    *(f"{len(texts)}-{copy}-{word}" for word in range(n_unique_words)),
                ]
            )
            for copy in range(20)
        ]
    texts = dict(enumerate(texts + texts[::7]))
    actual = collect_by_id(
        jaccard_components(table(spark, texts.items())),
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == plain.jaccard_components(texts, 5, 0.8)


def test_keeps_one_row_per_component(spark):
    long_text = random_text(random.Random(6), 200_000)
    rows = [
        (5, "a b c d", "ties with the threshold"),
        (3, "a b c d e", "stays"),
        (3, "a b c d e", "stays"),
        (3, "other words", "stays"),
        (None, "A B C D E", "has no id"),
        (None, "alone", "stays"),
        (8, None, "stays"),
        (9, "", "stays"),
        (10, long_text, "stays"),
        (11, long_text + " more", "is very long"),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, _key string"), width=1
    ).collect()
    assert sorted(map(tuple, deduplicated), key=str) == sorted(
        {row for row in rows if row[2] == "stays"}, key=str
    )


def test_empty_input_has_no_components(spark):
    assert jaccard_components(table(spark, [])).collect() == []
