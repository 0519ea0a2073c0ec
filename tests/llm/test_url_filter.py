"""Tests for URL classification. All URLs here are synthetic."""

import itertools

import pytest

from slatewright.llm import url_filter
from slatewright.llm.url_filter import (
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.llm import plain
from tests.llm.samples import collect_by_id, table

SITES = "host string, path string, verdict string"
PATTERNS = "pattern string, verdict string"


def _make_pages_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("broadcast_limit", [1_000_000, 0])
def test_site_rules_match_reference_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_CHARACTERS", broadcast_limit)
    sites = [
        ("net", "/", "block"),
        ("a.net", "/en/", "allow"),
        ("b.a.net", "/e", "block"),
        ("é.org", "", "block"),
    ]
    hosts = [
        "net",
        "A.Net",
        "b.a.net",
        "ba.net",
        "a.net:80",
        "planet",
        "x\n.net",
        "é.org",
        "É.org",
        "é.orgs",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/x",
        "/EN/",
        "?q=.net/",
        "#/en/",
        "/x.a.net/en/",
        "/go?to=http://a.net/en/",
    ]
    urls = [f"http://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [None, "", "a.net/en/", "://net/"]
    rules_df = build_site_rules(
        table(
            spark, [*sites, sites[0], (None, "/", "block"), ("net", "/e", None)], SITES
        )
    )
    actual = collect_by_id(
        classify_urls(_make_pages_df(spark, urls), rules_df, default=None),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == {
        url: (*plain.split_url(url), *plain.match_site_rule(url, sites)) for url in urls
    }


def test_pattern_rules_apply_when_no_site_rule_matches(spark):
    patterns = ["^casino^", "||ads.", "/cart/*/pay", ".exe|", "track", "(a+)", ""]
    patterns = table(
        spark,
        [*((pattern, "block") for pattern in patterns), ("^casino^history", "allow")],
        PATTERNS,
    )
    rules_df = build_pattern_rules(patterns).unionByName(
        build_site_rules(table(spark, [("good.org", None, "allow")], SITES))
    )
    expected = {
        "http://casino.org": ("block", "^casino^"),
        "http://x.org/?q=CASINO": ("block", "^casino^"),
        "http://x.org/casinos": ("allow", None),
        "http://x.org/casino-history": ("allow", "^casino^history"),
        "http://good.org/casino": ("allow", None),
        "http://www.ads.org/": ("block", "||ads."),
        "http://roads.org/x.ads.y": ("allow", None),
        "http://x.org/cart/1/2/payment": ("block", "/cart/*/pay"),
        "http://x.org/a.exe": ("block", ".exe|"),
        "http://x.org/a.exe.txt": ("allow", None),
        "http://soundtracks.org": ("block", "track"),
        "http://x.org/(a+)": ("block", "(a+)"),
        "casino": ("allow", None),
    }
    assert (
        collect_by_id(
            classify_urls(_make_pages_df(spark, expected), rules_df),
            "verdict",
            "pattern",
        )
        == expected
    )


def test_pattern_rules_are_indexed_by_complete_tokens_only(spark):
    expected = {
        "||ads.example.co": ["ads", "example"],
        "/a/b*c/d^": ["a", "d"],
        "track": [""],
    }
    assert (
        collect_by_id(
            build_pattern_rules(
                table(spark, [(pattern, "block") for pattern in expected], PATTERNS)
            ),
            "tokens",
        )
        == expected
    )


def test_empty_rules_return_default_verdict(spark):
    classified_df = classify_urls(
        _make_pages_df(spark, ["http://a.net/"]),
        build_site_rules(table(spark, [], SITES)),
    )
    assert collect_by_id(classified_df, "verdict") == {"http://a.net/": "allow"}
