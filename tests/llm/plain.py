"""Naive pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict
from fractions import Fraction


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def without_repeated_lines(
    texts: dict[int, str | None], window: int = 3
) -> dict[int, str | None]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        non_blank, removed = [
            line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")
        ], set()
        for line_nos in zip(*(non_blank[offset:] for offset in range(window))):
            content = tuple(lines[line_no].strip(" \t\r") for line_no in line_nos)
            if content in seen:
                removed.update(range(line_nos[0], line_nos[-1] + 1))
            seen.add(content)
        cleaned[doc_id] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return cleaned


def _digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(_digits(match)) <= 15),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words covered by benchmark n-grams, and the matching item IDs."""

    def split_words(source: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(source))

    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


def split_url(url: str | None) -> tuple[str, str]:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    return (lower_ascii(match[1]), match[2]) if match else ("", "")


def match_site_rule(
    url: str | None, rules: list[tuple[str, str, str]]
) -> tuple[str | None, str | None]:
    host, path = split_url(url)
    matching = [
        (h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(matching, key=lambda rule: (len(rule[0]), rule[1]), default=(None, None))


def jaccard_components(
    texts: dict[int, str | None], width: int, threshold: float
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, connected component ID and link count."""
    shingles, neighbors = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    for a, b in itertools.permutations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            neighbors[a].add(b)
    roots = smallest_reachable(neighbors)
    return {
        doc_id: (
            len(shingles[doc_id]),
            roots.get(doc_id, doc_id),
            len(neighbors[doc_id]),
        )
        for doc_id in shingles
    }


def smallest_reachable(neighbors: dict[int, set[int]]) -> dict[int, int]:
    roots = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return roots


def top_k(
    vectors: list[tuple[int, list[int]]], queries: list[tuple[int, list[int]]], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in vectors
            if key != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)
