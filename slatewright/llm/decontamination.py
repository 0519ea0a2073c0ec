"""Detect and remove benchmark contamination in training documents using word n-gram overlap."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.batches import (
    group_into_lists,
    map_slices,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    to_struct_array,
)
from slatewright.llm.columns import (
    bind_once,
    lower_ascii,
    text_or_empty,
    with_derived_columns,
    with_lookup_columns,
)
from slatewright.llm.spans import covered_length, merge_spans, replace_spans
from slatewright.llm.words import NOT_ALPHANUMERIC, HashSet, Words
from slatewright.session import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
# Items are split into overlapping passages of this many n-grams to keep shards balanced regardless of item size.
_PASSAGE_WINDOWS = 256
_SPANS = "array<struct<start: int, end: int>>"
_HITS_SCHEMA = f"n_words long, words {_SPANS}, characters {_SPANS}, items array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 8_000_000,
    text_column: str = "text",
) -> DataFrame:
    """Find n-grams from ``benchmark`` (``item_id``, ``text``) in the documents.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. An n-gram is ``width``
    consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``, ``n_hit`` (words covered by a
    matching n-gram), ``hit_spans`` (the matched spans, in code points), ``item_ids`` (distinct, as sorted strings) and
    ``contaminated`` (there is a match, and matches cover at least ``min_percent`` percent of the words).

    Null and empty texts have no words in either input. Items with a null id still match but are not listed. Duplicate
    items count once, and duplicate documents get identical results.

    N-gram hashes are broadcast and every match is verified word by word; documents are not shuffled. A benchmark larger
    than ``shard_bytes`` is broadcast in shards of about that size, with one scan per shard and the same result.
    """
    if width < 1:
        raise ValueError("A window has at least one word.")
    text = text_or_empty(text_column)
    passages = _split_into_passages(benchmark, width)
    n_shards = math.ceil(
        (passages.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    def broadcast_shards() -> Iterator[Broadcast]:
        for shard in range(n_shards):
            shard_passages = passages.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
            )
            yield documents.sparkSession.sparkContext.broadcast(
                _index(shard_passages.toArrow(), width)
            )

    def find_hits(index: Broadcast) -> Column:
        return map_slices(text, _ContaminationScanner(index, width), _HITS_SCHEMA)

    def build_output_columns(hits: Column) -> dict[str, Column]:
        n_hit = covered_length(merge_spans(hits["words"]))
        return {
            "n_words": hits["n_words"],
            "n_hit": n_hit,
            "hit_spans": merge_spans(hits["characters"]),
            "item_ids": F.sort_array(F.array_distinct(F.array_compact(hits["items"]))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * hits["n_words"]),
        }

    if n_shards == 1:
        return with_derived_columns(
            documents, find_hits(next(broadcast_shards())), build_output_columns
        )
    join_key = F.unhex(F.sha2(text, 256))
    shard_results = []
    for index in broadcast_shards():
        scanned = documents.select(
            join_key.alias("key"), find_hits(index).alias("hits")
        )
        shard_results.append(materialize(scanned.select("key", "hits.*")))
        index.destroy()
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name)
        for name in ("words", "characters", "items")
    ]
    hits = (
        reduce(DataFrame.unionByName, shard_results)
        .groupBy("key")
        .agg(F.max("n_words").alias("n_words"), *agg_exprs)
    )
    return with_lookup_columns(documents, join_key, hits, build_output_columns)


def drop_contaminated(df: DataFrame) -> DataFrame:
    """Drop the rows that ``find_contamination`` flagged as contaminated."""
    return df.filter(~F.col("contaminated"))


def remove_benchmark_passages(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from the text, keeping every row. Null text stays null."""
    return df.withColumn(
        text_column, replace_spans(F.col(text_column), F.col("hit_spans"), "")
    )


def _split_into_passages(benchmark: DataFrame, width: int) -> DataFrame:
    """Split items into normalized passages that together contain exactly the items' n-grams."""

    def chunk_words(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(words) - width + 1, F.lit(1)),
            F.lit(_PASSAGE_WINDOWS),
        )
        return F.transform(
            starts,
            lambda start: F.array_join(
                F.slice(words, start, _PASSAGE_WINDOWS + width - 1), " "
            ),
        )

    words = F.regexp_extract_all(lower_ascii(text_or_empty("text")), F.lit(_WORD), 0)
    passages = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(bind_once(words, chunk_words)).alias("text"),
    )
    return passages.filter(F.col("text") != "").distinct()


def _index(passages: pa.Table, width: int) -> dict:
    """Build an inverted index of distinct n-grams, sorted by hash, each with one occurrence and its items."""
    texts = passages["text"].combine_chunks()
    items = passages["item_id"].combine_chunks().dictionary_encode("encode")
    words = Words(texts, NOT_ALPHANUMERIC)
    starts, hashes = words.shingles(width)
    order = np.argsort(hashes)
    starts, hashes = starts[order], hashes[order]
    widths = np.minimum(words.counts[words.owners[starts]], width)

    is_new = run_start_mask(hashes) | run_start_mask(widths)
    for ngram_width in sorted_distinct(widths):
        same_hash = np.flatnonzero(~is_new & (widths == ngram_width))
        is_new[same_hash] = ~_windows_match(
            words, starts[same_hash], words, starts[same_hash - 1], ngram_width
        )
    return {
        "texts": texts,
        "hashes": hashes[is_new],
        "firsts": starts[is_new].astype(np.int32),
        "widths": widths[is_new].astype(np.int32),
        "item_offsets": np.append(np.flatnonzero(is_new), len(is_new)).astype(np.int32),
        "items": items.indices.to_numpy()[words.owners[starts]],
        "item_ids": items.dictionary,
    }


def _windows_match(
    left: Words,
    left_starts: np.ndarray,
    right: Words,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a boolean mask of the n-gram pairs that match word for word."""
    offsets = np.arange(width)
    left_indices, right_indices = (
        (starts[:, None] + offsets).ravel() for starts in (left_starts, right_starts)
    )
    is_equal = pc.equal(left.take(left_indices), right.take(right_indices))
    return is_equal.to_numpy(zero_copy_only=False).reshape(-1, width).all(axis=1)


class _ContaminationScanner:
    """Scans slices of texts for the n-grams in a broadcast index. The index is unpacked once per task."""

    def __init__(self, index: Broadcast, width: int):
        self._index = index
        self._width = width
        self._unpacked = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        index = self._index.value
        words = Words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
        match_starts, ngram_ids = self._occurrences(words)

        starts = np.sort(match_starts)
        ends = np.sort(match_starts + index["widths"][ngram_ids])
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] >= ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        text_indices = words.owners[starts]

        def to_span_lists(start: np.ndarray, end: np.ndarray) -> pa.Array:
            spans = to_struct_array(
                start=start.astype(np.int32), end=end.astype(np.int32)
            )
            return group_into_lists(spans, text_indices, len(texts))

        byte_offsets = (words.starts[starts], words.ends[ends - 1])
        return to_struct_array(
            n_words=words.counts,
            words=to_span_lists(
                starts - words.offsets[text_indices], ends - words.offsets[text_indices]
            ),
            characters=to_span_lists(
                *(
                    words.characters_before(offsets, text_indices)
                    for offsets in byte_offsets
                )
            ),
            items=self._items(words.owners[match_starts], ngram_ids, len(texts)),
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and n-gram id of each verified match."""
        index = self._index.value
        if self._unpacked is None:
            widths = set(sorted_distinct(index["widths"]).tolist())
            self._unpacked = (
                HashSet(index["hashes"]),
                Words(index["texts"], NOT_ALPHANUMERIC),
                widths,
            )
        hash_set, item_words, widths = self._unpacked
        matches = [np.zeros((2, 0), np.int64)]
        for width, hashes in words.windows(self._width):
            if width in widths:
                pairs = np.stack(hash_set.find(hashes))
                pairs = pairs[
                    :,
                    words.fits(pairs[0], width) & (index["widths"][pairs[1]] == width),
                ]
                matches.append(
                    pairs[
                        :,
                        _windows_match(
                            words,
                            pairs[0],
                            item_words,
                            index["firsts"][pairs[1]],
                            width,
                        ),
                    ]
                )
        return tuple(np.concatenate(matches, axis=1))

    def _items(
        self, text_indices: np.ndarray, ngram_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return, for each text, the ids of the benchmark items that share an n-gram with it."""
        index = self._index.value
        text_indices, ngram_ids = np.divmod(
            sorted_distinct(text_indices << 32 | ngram_ids), 1 << 32
        )
        starts = index["item_offsets"][ngram_ids]
        counts = index["item_offsets"][ngram_ids + 1] - starts
        packed_pairs = (
            np.repeat(text_indices, counts) << 32
            | index["items"][concat_ranges(starts, counts)]
        )
        text_indices, item_indices = np.divmod(sorted_distinct(packed_pairs), 1 << 32)
        return group_into_lists(
            index["item_ids"].take(item_indices), text_indices, n_texts
        )
