"""Document quality scoring with boosted trees trained on full-text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.llm.batches import (
    from_list_array,
    map_slices,
    offsets_to_parent_indices,
    count_values,
    to_list_array,
)
from slatewright.llm.boosting import BoostedTrees, BoostingParams
from slatewright.llm.training import filter_valid_labels, sample_texts, with_scores
from slatewright.llm.words import WHITE_SPACE, Words

# Bytes in none of these classes are symbols.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE,
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *(f"{name}_share" for name in (*_BYTE_CLASSES, "symbol")),
    "n_words",
    "mean_word_length",
    "word_length_variance",
    "short_word_share",
    "long_word_share",
    "symbol_start_share",
    "symbol_end_share",
    "distinct_word_share",
    "distinct_pair_share",
    "distinct_five_word_share",
    "top_word_share",
    "n_lines",
    "words_per_line",
    "short_line_share",
    "closed_line_share",
    "distinct_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Null and empty texts get all zeros."""
    words = Words(texts, WHITE_SPACE)
    lines = Words(texts, b"\n\r")
    n_texts = len(texts)

    def mean_per_text(segments: Words, values: np.ndarray) -> np.ndarray:
        return np.bincount(segments.owners, values, n_texts) / np.maximum(
            segments.counts, 1
        )

    def repetition_ratios(segments: Words, hashes: np.ndarray) -> np.ndarray:
        """Return each text's distinct hash count and top hash frequency, as fractions of its segment count."""
        keys, counts = count_values(
            segments.owners << 40 | (hashes >> np.uint64(24)).view(np.int64)
        )
        max_counts = np.zeros(n_texts, np.int64)
        np.maximum.at(max_counts, keys >> 40, counts)
        return np.array(
            [np.bincount(keys >> 40, minlength=n_texts), max_counts]
        ) / np.maximum(segments.counts, 1)

    symbol_class = len(_BYTE_CLASSES)
    byte_to_class = np.full(256, symbol_class, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class[words.data]
    bin_indices = np.delete(
        offsets_to_parent_indices(words.text_offsets) * (symbol_class + 1) + classes,
        words.text_offsets[1:] - 1,
    )
    class_counts = np.bincount(
        bin_indices, minlength=n_texts * (symbol_class + 1)
    ).reshape(n_texts, -1)

    ngram_ratios = {
        width: repetition_ratios(words, hashes)
        for width, hashes in words.windows(5)
        if width in (1, 2, 5)
    }
    mean_word_length = mean_per_text(words, words.lengths)
    features = dict(
        zip(STATISTICS, class_counts.T / np.maximum(class_counts.sum(axis=1), 1))
    ) | {
        "n_words": words.counts,
        "mean_word_length": mean_word_length,
        "word_length_variance": mean_per_text(words, words.lengths**2)
        - mean_word_length**2,
        "short_word_share": mean_per_text(words, words.lengths <= 3),
        "long_word_share": mean_per_text(words, words.lengths >= 16),
        "symbol_start_share": mean_per_text(
            words, classes[words.starts] == symbol_class
        ),
        "symbol_end_share": mean_per_text(
            words, classes[words.ends - 1] == symbol_class
        ),
        "distinct_word_share": ngram_ratios[1][0],
        "distinct_pair_share": ngram_ratios[2][0],
        "distinct_five_word_share": ngram_ratios[5][0],
        "top_word_share": ngram_ratios[1][1],
        "n_lines": lines.counts,
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "short_line_share": mean_per_text(lines, lines.lengths < 30),
        "closed_line_share": mean_per_text(
            lines, np.isin(lines.data[lines.ends - 1], list(b'.!?"'))
        ),
        "distinct_line_share": repetition_ratios(lines, lines.hashes())[0],
    }
    return np.column_stack([features[name] for name in STATISTICS])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Train a binary classifier on text features alone, using a sample of at most ``max_rows`` labelled documents.

    Features are computed in Spark, so no texts are collected to the driver. Labels that are null or have no matching
    document are ignored, and duplicate texts count once per distinct label. With no labels, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    sample = sample_texts(
        documents,
        filter_valid_labels(labels, label_column, id_column),
        max_rows,
        id_column,
        text_column,
    )
    examples = sample.select(
        "label",
        map_slices(F.col("text"), extract_features, "array<double>").alias(
            "statistics"
        ),
    )
    examples = (
        examples.distinct()
        .orderBy(F.xxhash64("label", "statistics"))
        .limit(max_rows)
        .toArrow()
    )
    features = from_list_array(examples["statistics"])[0].reshape(-1, len(STATISTICS))
    return boosting.fit(features, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame,
    model: BoostedTrees,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Each score depends only on the document's full text; null is treated as empty. No shuffle is required.
    """
    return with_scores(
        documents,
        lambda texts: model.predict(compute_text_statistics(texts)),
        threshold,
        text_column,
    )
