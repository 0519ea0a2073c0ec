"""Corpus-wide deduplication of consecutive lines, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.columns import bind_once, document_key, with_lookup_columns
from slatewright.llm.spans import covered_length, complement_spans, merge_spans, span
from slatewright.operators.skew import join_lookup
from slatewright.session import materialize


def remove_repeated_lines(
    documents: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence of ``window`` consecutive lines, within and across documents.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines do not
    count toward a window and are removed only if they lie inside a removed one. Occurrences are ordered by id (nulls
    last), then by line number. This is a single pass: lines that become adjacent after a removal are not rechecked.

    Rewrites the text and adds ``removed_lines`` (merged spans of zero-based line numbers) and ``n_removed_lines``.
    Null and empty texts, and texts shorter than one window, are unchanged. Rows with the same id and text are treated
    as one document and get the same result; different texts with the same id are ordered by hash.
    """
    if window < 1:
        raise ValueError("A window has at least one line.")
    doc_key = document_key(id_column, text_column)
    text = F.col(text_column)
    windows = materialize(
        documents.select(
            doc_key.alias("key"), F.inline(_hash_line_windows(text, window))
        )
    )

    # Unlike ranking, counting and joining back aggregates before the shuffle and lets Spark split skewed keys.
    occurrence = F.struct("key", "lines")
    digest_columns = ["digest_a", "digest_b"]
    repeated = (
        windows.groupBy(*digest_columns)
        .agg(F.min(occurrence).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = join_lookup(windows, repeated, digest_columns).filter(
        occurrence != F.col("first")
    )
    duplicate_spans = duplicates.groupBy("key").agg(
        F.collect_set("lines").alias("lines")
    )

    def build_output_columns(entry: Column) -> dict[str, Column]:
        removed_spans = F.coalesce(entry["removed"], F.array())
        return {
            text_column: F.when(entry.isNull(), text).otherwise(
                _remove_lines(text, removed_spans)
            ),
            "removed_lines": removed_spans,
            "n_removed_lines": covered_length(removed_spans),
        }

    removals = duplicate_spans.select(
        "key", merge_spans(F.col("lines")).alias("removed")
    )
    return with_lookup_columns(documents, doc_key, removals, build_output_columns)


def _hash_line_windows(text: Column, window: int) -> Column:
    """Return each window's line span and digest. The digest is two 64-bit hashes: one would collide at scale."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line != "",
            F.struct(line_number.alias("number"), F.xxhash64(line).alias("hash")),
        )

    def build_windows(lines: Column) -> Column:
        def build_window(start: Column) -> Column:
            hashes = [lines[start + offset]["hash"] for offset in range(window)]
            line_span = span(
                lines[start]["number"], lines[start + window - 1]["number"] + 1
            )
            digests = [
                F.xxhash64(F.lit(salt), *hashes).alias(f"digest_{salt}")
                for salt in "ab"
            ]
            return F.struct(line_span.alias("lines"), *digests)

        return F.when(
            F.size(lines) >= window,
            F.transform(F.sequence(F.lit(0), F.size(lines) - window), build_window),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return bind_once(F.array_compact(F.transform(trimmed, hash_line)), build_windows)


def _remove_lines(text: Column, removed_spans: Column) -> Column:
    def select_remaining_lines(lines: Column) -> Column:
        gaps = complement_spans(removed_spans, F.size(lines))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    return F.array_join(bind_once(F.split(text, "\n"), select_remaining_lines), "\n")
