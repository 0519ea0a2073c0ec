"""Tests for sliding-window line deduplication."""

import random

import pytest

from slatewright.llm.line_dedup import remove_repeated_lines
from tests.llm import plain
from tests.llm.samples import collect_by_id, make_documents_df, table


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\r\nb\n\nc\nd\n\ny",
        "a\nb",
        "p\nq\nr\np\nq\nr",
        "b\nc\nd",
        None,
        "",
        "\n\n\n\n\n\n",
    ]
    assert collect_by_id(
        remove_repeated_lines(make_documents_df(spark, texts)),
        "text",
        "removed_lines",
        "n_removed_lines",
    ) == {
        0: ("a\nb\nc\nd", [], 0),
        1: ("x\n\ny", [(1, 6)], 5),
        2: ("a\nb", [], 0),
        3: ("p\nq\nr", [(3, 6)], 3),
        4: ("", [(0, 3)], 3),
        5: (None, [], 0),
        6: ("", [], 0),
        7: ("\n\n\n\n\n\n", [], 0),
    }


@pytest.mark.parametrize("window", [1, 3])
def test_random_and_very_long_texts_match_reference(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "d", "e", "é😀", "a ", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(80)]
    texts.append("\n".join(str(rng.randrange(40)) for _ in range(60_000)))
    cleaned_df = remove_repeated_lines(make_documents_df(spark, texts), window)
    assert collect_by_id(cleaned_df, "text") == plain.without_repeated_lines(
        dict(enumerate(texts)), window
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nz"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "k\nl\nm\n1"),
        (8, "k\nl\nm\n2"),
    ]
    actual = [
        (row.doc_id, row.n_removed_lines)
        for row in remove_repeated_lines(table(spark, rows)).collect()
    ]
    assert sorted(actual, key=str) == [(7, 0), (7, 0), (8, 0), (8, 3), (None, 3)]
