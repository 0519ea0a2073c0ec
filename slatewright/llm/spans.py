"""Finding, merging and replacing stretches of text with built-in functions.

A span is a struct with ``start`` and ``end``, counted in code points from 0, the end exclusive. Nothing here takes
time that grows with the square of a text's length or of its number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewright.llm.columns import bind_once

_UTF32_BOM = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def make_finding(kind: str, match: Column, score: Column) -> Column:
    """A span with what was found there and how sure that is."""
    place = [match[edge].alias(edge) for edge in ("start", "end")]
    return F.struct(
        F.lit(kind).alias("kind"), *place, score.cast("double").alias("score")
    )


def prefix_sums(values: Column) -> Column:
    """The running sums of a non-empty array, by doubling the reach of each element in every step."""

    def widen(sums: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - reach), F.lit(0))
        )

    return bind_once(
        values,
        lambda bound: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(bound)))), bound, widen
        ),
    )


def map_matches(
    text: Column, pattern: str, judge: Callable[[Column], Column]
) -> Column:
    """What ``judge`` makes of the leftmost, non-overlapping matches of ``pattern``, without its null results.

    A match is a span with its ``value``, and with the text ``before`` and ``after`` it as far as the next match.
    The pattern must not match the empty string.
    """

    def placed(values: Column, gaps: Column) -> Column:
        def match(end: Column, i: Column) -> Column:
            fields = {"start": end - F.length(values[i]), "end": end}
            fields |= {"value": values[i], "before": gaps[i], "after": gaps[i + 1]}
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        ends = prefix_sums(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.array_compact(
            F.transform(F.transform(ends, match), lambda found: judge(found))
        )

    def judged(values: Column) -> Column:
        found = bind_once(F.split(text, pattern), lambda gaps: placed(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), judged)


def map_matches_in_context(
    text: Column, pattern: str, reach: int, judge: Callable[[Column], Column]
) -> Column:
    """``map_matches`` with ``reach`` characters ``before`` and ``after`` each match, across any other matches."""

    def judged(matches: Column, wide: Column) -> Column:
        def in_context(match: Column) -> Column:
            before = _substring_utf32(
                wide, F.greatest(match["start"] - reach, F.lit(0)), match["start"]
            )
            after = _substring_utf32(wide, match["end"], match["end"] + reach)
            return match.withField("before", before).withField("after", after)

        return F.array_compact(
            F.transform(F.transform(matches, in_context), lambda found: judge(found))
        )

    def if_any(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(_encode_utf32(text), lambda wide: judged(matches, wide)),
        ).otherwise(F.array())

    return bind_once(map_matches(text, pattern, lambda match: match), if_any)


def merge_findings(findings: Sequence[Column]) -> Column:
    """Several arrays of findings as one, by start; equal starts keep the order of the arrays."""
    return F.array_sort(
        F.concat(*findings), lambda left, right: left["start"] - right["start"]
    )


def merge_spans(spans: Column) -> Column:
    """The stretches that ``spans`` cover, in order; spans that overlap or touch become one."""

    def merged(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted separately, the cover breaks exactly where a start exceeds the previous end.
        opening = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        closing = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(opening, closing, span)

    edges = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind_once(edges, lambda bound: merged(bound["starts"], bound["ends"]))


def covered_length(merged: Column) -> Column:
    return F.aggregate(
        merged,
        F.lit(0).cast("long"),
        lambda total, part: total + part["end"] - part["start"],
    )


def complement_spans(merged: Column, length: Column) -> Column:
    """The spans before, between and after ``merged`` ones in something of ``length``; the outer two may be empty."""
    return F.zip_with(
        F.array_prepend(merged["end"], 0), F.array_append(merged["start"], length), span
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """``text`` with ``replacement`` in place of every stretch that ``spans`` cover."""

    def cut(wide: Column, merged: Column) -> Column:
        pieces = F.transform(
            complement_spans(merged, F.length(text)),
            lambda gap: _substring_utf32(wide, gap["start"], gap["end"]),
        )
        return F.array_join(pieces, replacement)

    parts = F.struct(
        _encode_utf32(text).alias("wide"), merge_spans(spans).alias("merged")
    )
    return F.when(
        F.size(spans) > 0,
        bind_once(parts, lambda bound: cut(bound["wide"], bound["merged"])),
    ).otherwise(text)


def _encode_utf32(text: Column) -> Column:
    """Four bytes for every character make each cut a direct one; UTF-8 would be walked from its start every time."""
    return F.encode(text, "UTF-32")


def _substring_utf32(wide: Column, start: Column, end: Column) -> Column:
    return F.decode(
        F.concat(
            F.lit(_UTF32_BOM), F.substring(wide, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )
