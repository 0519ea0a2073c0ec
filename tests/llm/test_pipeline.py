"""Tests for the pipeline on a corpus with injected defects. The toxic terms are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import collect_by_id, random_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(9)
CLEAN_TEXTS = {
    i: "\n".join(random_text(RNG, 30) for _ in range(1 + i % 5)) for i in range(200)
}
TOXIC_TEXTS = {
    i: f"{random_text(RNG, 80)} grumble snarkel grumble" for i in range(200, 250)
}
ITEM = random_text(RNG, 20)
OWN_LINE = random_text(RNG, 30)
EDGE_CASE_TEXTS = {
    300: CLEAN_TEXTS[4],
    301: CLEAN_TEXTS[1],
    302: CLEAN_TEXTS[6] + " and more",
    303: f"{random_text(RNG, 50)} {ITEM}",
    304: f"{OWN_LINE}\n{CLEAN_TEXTS[2]}",
    305: f"{random_text(RNG, 500)} {ITEM}",
    306: None,
    307: "",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (i, text, "en", None, text and len(text) or None)
        for i, text in (CLEAN_TEXTS | TOXIC_TEXTS | EDGE_CASE_TEXTS).items()
    ]
    labels = [(i, 1, int(i in TOXIC_TEXTS)) for i in range(0, 250, 2)]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_drops_bad_documents_and_tokenizes_clean_ones(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    expected_df = table(
        spark,
        (
            CLEAN_TEXTS | {304: OWN_LINE, 305: EDGE_CASE_TEXTS[305], 306: None, 307: ""}
        ).items(),
    )
    assert collect_by_id(result_df, "ids") == collect_by_id(
        corpus_pipeline.tokenize(spark, expected_df, folder), "ids"
    )
    assert result_df.filter("NOT lossless OR n_tokens != size(ids)").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_preserve_edge_case_rows_and_conflicting_columns(
    spark, folder, name, stage
):
    rows = [
        (1, CLEAN_TEXTS[4], None, None, 7),
        (None, random_text(RNG, 150_000), "en", "a", None),
        (2, None, None, "b", 0),
    ]
    extra_columns = dict.fromkeys(
        ["score", "predicted", "n_removed_lines", "contaminated", "original", "a.b"],
        F.lit("mine"),
    )
    docs_df = table(spark, [*rows, rows[0]], DOCUMENT_SCHEMA).withColumns(extra_columns)
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    expected_df = docs_df.distinct() if name == "ngram_jaccard" else docs_df
    assert sorted(filtered_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_tokenize_preserves_edge_case_rows_and_ignores_conflicting_columns(
    spark, folder
):
    docs_df = table(
        spark,
        [
            (1, CLEAN_TEXTS[4]),
            (1, CLEAN_TEXTS[4]),
            (None, random_text(RNG, 150_000)),
            (2, None),
            (3, ""),
        ],
    )
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["ids", "decoded", "n_tokens", "lossless", "a.b"], F.lit("mine"))
    )
    expected, actual = (
        corpus_pipeline.tokenize(spark, df, folder).collect()
        for df in (docs_df, conflicting_df)
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert len(actual) == 5 and all(row.lossless for row in actual)
    assert {row.doc_id for row in actual if row.n_tokens == 1} == {2, 3}


def test_line_dedup_updates_n_chars(spark, folder):
    docs_df = table(
        spark,
        [(1, "a\nb\nc", "en", "a", 5), (2, "a\nb\nc\né", "en", "a", 7)],
        DOCUMENT_SCHEMA,
    )
    cleaned_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, folder)
    assert collect_by_id(cleaned_df, "text", "n_chars") == {
        1: ("a\nb\nc", 5),
        2: ("é", 1),
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, folder, name, stage):
    assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
