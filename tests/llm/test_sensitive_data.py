"""Tests for PII and secret detection. All addresses, numbers and credentials here are synthetic."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from slatewright.llm.pii import find_personal_data, redact_personal_data
from slatewright.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_labelled_samples,
    redact_secrets,
)
from tests.llm import plain
from tests.llm.samples import collect_by_id, make_documents_df, random_text, table


def _span_tuples(spans, kinds) -> list[tuple]:
    return [(span.kind, span.start, span.end) for span in spans if span.kind in kinds]


def _random_texts(fragments: list[str]) -> list[str | None]:
    rng = random.Random(len(fragments))
    return [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        generate_labelled_samples(
            make_documents_df(spark, [random_text(random.Random(0), 3_000), None, ""])
        )
    )


def test_core_pii_kinds_match_reference_patterns(spark):
    texts = _random_texts(
        [*"a1@.-_+ (😀\n", "b@c.de", "1.2.", "255", "256.", "00000000007"]
        + ["4111 1111-1111 1111", "+44 20 7946", "order "]
    )
    actual = collect_by_id(
        find_personal_data(make_documents_df(spark, texts)), "personal_data"
    )
    expected = [plain.find_spans(text, plain.PII_PATTERNS) for text in texts]
    assert [
        _span_tuples(actual[i], plain.PII_PATTERNS) for i in range(len(texts))
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        plain.PII_PATTERNS
    )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        "4111111111111111": [("card", 0.8)],
        "my Visa is 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.6)],
        "card 4111111111111112": [],
        "to GB82 WEST 1234 5698 7654 32 OK": [("iban", 0.9)],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "IBAN DE88370400440532013000.": [],
        "SSN: 123-45-6789": [("ssn", 0.75)],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "routing 123456780": [("routing", 0.65)],
        "routing 123456781": [],
        "call (202) 555-0100": [("local_phone", 0.65)],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "call" + " " * 50 + "(202) 555-0100": [],
    }
    rows = find_personal_data(make_documents_df(spark, expected)).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.personal_data]
        for row in rows
    } == expected


def test_context_window_extends_across_adjacent_matches(spark):
    expected = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: #, #",
        "call 202-555-0100 or 202-555-0101": "call # or #",
        "123456780 and 123456780 are for routing": "# and # are for routing",
        "SSN 123-45-6789" + "😀" * 25 + "234-56-7890": "SSN #" + "😀" * 25 + "#",
        "SSN 123-45-6789"
        + "😀" * 26
        + "234-56-7890": "SSN #"
        + "😀" * 26
        + "234-56-7890",
        "234-56-7890" + "😀" * 25 + "123-45-6789 SSN": "#" + "😀" * 25 + "# SSN",
        "234-56-7890"
        + "😀" * 26
        + "123-45-6789 SSN": "234-56-7890"
        + "😀" * 26
        + "# SSN",
    }
    redacted_df = redact_personal_data(
        find_personal_data(make_documents_df(spark, expected)), "#"
    )
    assert collect_by_id(redacted_df, "text") == dict(enumerate(expected.values()))


def test_scans_long_runs_and_many_spans_without_truncation(spark, model):
    suffix = " x@y.zz token=abcdef"
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "7 " * 100_000,
        "q@b" + ".c" * 100_000,
        "é a@b.cd" * 20_000,
    ]
    texts = [run + suffix for run in runs]
    scanned_df = find_secrets(
        find_personal_data(make_documents_df(spark, texts)), model
    )
    for text, pii_spans, secret_spans in collect_by_id(
        scanned_df, "text", "personal_data", "secrets"
    ).values():
        assert pii_spans[-1][:3] == ("email", len(text) - 19, len(text) - 13)
        assert secret_spans[-1][:3] == ("assign", len(text) - 12, len(text))
    redacted_df = redact_personal_data(scanned_df, "#").select("doc_id", "text")
    assert collect_by_id(redacted_df, "text")[4] == "é #" * 20_000 + " # token=abcdef"


def test_known_secret_formats_match_reference_patterns(spark, model):
    keywords = ["Token", "API_key=", "passwd: ", "ſecret="]
    texts = _random_texts(
        [*"\"' =:😀g", *keywords, "abc", "0123456789ab", "AKIA", "EXAMPLE2"]
    )
    actual = collect_by_id(
        find_secrets(make_documents_df(spark, texts), model), "secrets"
    )
    expected = [plain.find_spans(text, plain.SECRET_PATTERNS) for text in texts]
    assert [
        _span_tuples(actual[i], plain.SECRET_PATTERNS) for i in range(len(texts))
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        plain.SECRET_PATTERNS
    )


def test_markov_models_distinguish_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    words = "shopping basket total horizontal scroll position retry limit customer invoice weather forecast".split()
    phrases = [rng.sample(words, 4) for _ in range(100)]
    styles = [
        "_".join,
        "/".join,
        lambda p: "".join(map(str.title, p)),
        lambda p: "_".join(p).upper(),
    ]
    identifiers = [style(phrase) for phrase in phrases for style in styles]
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(400)]
    flagged = find_secrets(make_documents_df(spark, identifiers + keys), model).filter(
        F.size("secrets") > 0
    )
    flagged = {row.text for row in flagged.collect()}
    assert len(flagged & set(keys)) >= 0.97 * len(keys) and len(
        flagged & set(identifiers)
    ) <= 0.01 * len(identifiers)


def test_distinguishes_short_standalone_keys_from_short_identifiers(spark, model):
    rng = random.Random(4)
    words = "shopping basket scroll position customer invoice weather forecast".split()
    styles = [
        "".join,
        "_".join,
        lambda p: "".join(map(str.title, p)),
        lambda p: "_".join(p).upper(),
    ]
    identifiers = [
        style([first, second])
        for first in words
        for second in words
        for style in styles
    ]
    keys = [
        base64.b64encode(rng.randbytes(24)).decode()[:length]
        for length in range(12, 20)
        for _ in range(50)
    ]
    flagged = find_secrets(make_documents_df(spark, identifiers + keys), model).filter(
        F.size("secrets") > 0
    )
    flagged = {row.text for row in flagged.collect()}
    assert len(flagged & set(keys)) >= 0.9 * len(keys) and len(
        flagged & set(identifiers)
    ) <= 0.01 * len(identifiers)


def test_model_learns_from_provided_labels(spark):
    rows = [
        ("xzxzxzxz", True),
        ("amamamam", False),
        (None, True),
        ("", False),
        ("abc", None),
    ] * 5
    model = fit_randomness_model(table(spark, rows, "value string, is_random boolean"))
    redacted_df = redact_secrets(
        find_secrets(
            make_documents_df(spark, ["am" * 12 + " " + "xz" * 12, None]), model
        )
    )
    assert collect_by_id(redacted_df, "text") == {0: "am" * 12 + " [SECRET]", 1: None}
