"""Tests for the corpus queries on full tables against SQL, Python references, sentencepiece or held-out labels."""

import os
import zlib

import duckdb
import pytest
import sentencepiece

from slatewright.llm import queries
from slatewright.llm.sql import load_statement
from slatewright.llm.tables import REQUIRED_COLUMNS
from tests.llm import plain
from tests.llm.samples import collect_by_id
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for name in REQUIRED_COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str | None]:
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_components", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, data_dir, database, name):
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    expected = database.sql(load_statement(name)).to_arrow_table()
    assert (
        actual.schema.names == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_deduplicated_lines(spark, data_dir, texts):
    assert collect_by_id(
        queries.deduplicated_lines(spark, data_dir), "text"
    ) == plain.without_repeated_lines(texts)


@pytest.mark.parametrize(
    "query, kinds",
    [
        (queries.personal_data, plain.PII_PATTERNS),
        (queries.secrets, plain.SECRET_PATTERNS),
    ],
)
def test_span_reports(spark, data_dir, texts, query, kinds):
    actual = collect_by_id(
        query(spark, data_dir), "base_sha256", "spans", *(f"n_{kind}" for kind in kinds)
    )
    assert actual.keys() == texts.keys()
    for doc_id, (digest, reported_spans, *counts) in actual.items():
        expected_spans = [
            ":".join(map(str, span)) for span in plain.find_spans(texts[doc_id], kinds)
        ]
        assert digest == plain.sha256(",".join(expected_spans))
        assert expected_spans == [
            span
            for span in reported_spans.split(",")
            if span.partition(":")[0] in kinds
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]


def test_sentence_piece_digests(spark, data_dir, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )
    encoded = {
        doc_id: tokenizer.encode(text or "", add_eos=True)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(
        queries.sentence_piece_digests(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (
            len(ids),
            plain.sha256(" ".join(map(str, ids))),
            plain.sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    }


def test_url_verdicts(spark, data_dir, database):
    urls = dict(database.sql("SELECT page_id, url FROM pages").fetchall())
    actual = collect_by_id(
        queries.url_verdicts(spark, data_dir),
        "host",
        "path",
        "rule",
        "verdict",
        "pattern",
    )
    assert actual.keys() == urls.keys()
    for page_id, (host, path, rule, verdict, pattern) in actual.items():
        expected_rule, site_verdict = plain.match_site_rule(
            urls[page_id], queries.SITE_RULES
        )
        assert (host, path, rule) == (*plain.split_url(urls[page_id]), expected_rule)
        assert verdict == (site_verdict or ("block" if pattern else "allow"))


@pytest.mark.parametrize(
    "query, label, rare",
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_classifiers_meet_minority_class_f1_on_held_out_documents(
    spark, data_dir, database, texts, query, label, rare
):
    predictions = collect_by_id(
        query(spark, data_dir), "held_out", "score", "predicted"
    )
    assert {i: row[0] for i, row in predictions.items()} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts
    }
    assert all(0 <= score <= 1 for _, score, _ in predictions.values())
    labels = database.sql(
        f"SELECT doc_id, {label} FROM labels WHERE {label} IS NOT NULL"
    ).fetchall()
    outcomes = [
        (value == rare, predictions[i][2] == rare)
        for i, value in labels
        if predictions[i][0]
    ]
    true_positives = outcomes.count((True, True))
    assert (
        2
        * true_positives
        / (
            2 * true_positives
            + outcomes.count((True, False))
            + outcomes.count((False, True))
        )
        >= 0.75
    )
