"""Classify URLs against large rule sets using built-in functions, evaluating few regular expressions per URL.

Each rule is indexed by its literal token that occurs least often in the URLs. Joining a URL's tokens to this inverted
index yields the only rules that can match it. Rules are rows of a DataFrame, so a rule set can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.columns import lower_ascii, text_or_empty, with_lookup_columns
from slatewright.operators.skew import join_lookup

# Rule sets of up to this many characters are broadcast; larger ones use a shuffle join, with the same result.
MAX_BROADCAST_CHARACTERS = 16_000_000

_TOKEN = "[a-z0-9]++"
# Added to every URL's tokens. It is the index key for rules that contain no complete token.
_WILDCARD_TOKEN = ""
# Rules are matched against an address: the lowercased host and everything after it.
_HOST_OR_SUBDOMAIN = r"^(?:[^/?#]*\.)?"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from rows of ``host``, ``path`` and ``verdict``, each named by its concatenated host and path.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path; a null path matches any path.
    """
    host = lower_ascii(F.col("host"))
    path = text_or_empty("path")
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    token_source = F.concat(F.lit("."), host, F.lit("/"), path)
    return _compile_rules(
        sites, F.concat(host, path), regex, token_source, is_site=True
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from rows of ``pattern`` and ``verdict``, in ad blocker filter syntax, ignoring ASCII case.

    ``*`` matches any text, ``^`` one non-alphanumeric character or either end of the address, a leading ``||`` the
    start of the host or of one of its labels, and a trailing ``|`` the end of the URL. The scheme is ignored.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\||\|\z", ""))
    for wildcard, replacement in {r"\*": ".*", r"\^": r"(?:[^a-z0-9]|\A|\z)"}.items():
        body = F.replace(body, F.lit(wildcard), F.lit(replacement))
    prefix = F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).otherwise("")
    suffix = F.when(pattern.endswith("|"), r"\z").otherwise("")
    return _compile_rules(
        patterns,
        pattern,
        F.concat(F.lit("(?is)"), prefix, body, suffix),
        pattern,
        is_site=False,
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the highest-precedence matching site ``rule`` or ``pattern`` (else null) and ``verdict``.

    ``rules`` is any union of the outputs of ``build_site_rules`` and ``build_pattern_rules``. Rules with a null or
    empty name, or a verdict other than allow or block, are ignored. Site rules take precedence over patterns, then
    longer names over shorter ones, then block over allow.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. Identical URLs get the same verdict, which is ``default`` if no rule matches.
    """
    url = text_or_empty(url_column)
    host = lower_ascii(F.regexp_extract(url, "://([^/?#]*+)", 1))
    address = F.concat(host, F.regexp_extract(url, "(?s)://[^/?#]*+(.*+)", 1))
    address_tokens = F.array_distinct(
        F.regexp_extract_all(lower_ascii(F.col("address")), F.lit(_TOKEN), 0)
    )
    addresses = pages.select(url.alias("key"), address.alias("address"))
    url_tokens = addresses.withColumn(
        "token", F.explode(F.array_append(address_tokens, _WILDCARD_TOKEN))
    )

    total_chars = rules.agg(F.sum(F.length("name") + F.length("regex"))).first()[0] or 0
    maybe_broadcast = (
        F.broadcast if total_chars <= MAX_BROADCAST_CHARACTERS else lambda df: df
    )
    rule = F.struct("is_site", "name", "verdict", "regex").alias("rule")
    rule_tokens = rules.select(rule, F.explode("tokens").alias("token"))
    frequencies = (
        join_lookup(
            url_tokens,
            maybe_broadcast(rule_tokens.select("token").distinct()),
            ["token"],
        )
        .groupBy("token")
        .count()
    )
    token_order = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rule_token_counts = join_lookup(rule_tokens, frequencies, ["token"], "left")
    index = rule_token_counts.groupBy("rule").agg(
        F.min_by("token", token_order).alias("token")
    )

    matches = join_lookup(url_tokens, maybe_broadcast(index), ["token"]).filter(
        F.regexp_like("address", "rule.regex")
    )
    precedence = F.struct(
        "rule.is_site",
        F.length("rule.name").alias("length"),
        "rule.verdict",
        "rule.name",
    )
    best_matches = (
        matches.groupBy("key")
        .agg(F.max(precedence).alias("best"))
        .select("key", "best.*")
    )

    def build_output_columns(best_match: Column) -> dict[str, Column]:
        return {
            "host": host,
            "path": F.regexp_extract(url, "://[^/?#]*+([^?#]*+)", 1),
            "rule": F.when(best_match["is_site"], best_match["name"]),
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
            "pattern": F.when(~best_match["is_site"], best_match["name"]),
        }

    return with_lookup_columns(pages, url, best_matches, build_output_columns)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _compile_rules(
    df: DataFrame, name: Column, regex: Column, token_source: Column, is_site: bool
) -> DataFrame:
    """Drop invalid rules and extract the index tokens of the rest from ``token_source``.

    Only tokens between two literal delimiters are used, since any other may be part of a longer token in the URL.
    """
    tokens = F.regexp_extract_all(
        lower_ascii(token_source), F.lit(f"(?<=[^a-z0-9*]){_TOKEN}(?=[^*])"), 0
    )
    return df.filter((name != "") & F.col("verdict").isin("allow", "block")).select(
        name.alias("name"),
        "verdict",
        F.lit(is_site).alias("is_site"),
        regex.alias("regex"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_WILDCARD_TOKEN)))
        .alias("tokens"),
    )
