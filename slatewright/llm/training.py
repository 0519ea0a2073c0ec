"""Shared classifier helpers for drawing bounded, deterministic training samples and adding prediction columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.batches import map_slices
from slatewright.llm.columns import with_derived_columns

_HASH_RANGE = 1 << 62


def is_held_out(doc_id: Column) -> Column:
    """Return true for the third of all ids that is held out for evaluation, and false for a null id."""
    return (F.crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by row hash, so the result is independent of order and partitioning.

    Rows are pre-filtered before sorting, so only about twice ``limit`` rows are shuffled regardless of input size.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def filter_valid_labels(
    labels: DataFrame, label_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return ``id_column`` and ``label`` for rows with a non-null id and a label of 0 or 1."""
    labels_df = labels.select(
        F.col(id_column), F.col(label_column).cast("int").alias("label")
    )
    return labels_df.filter(F.col(id_column).isNotNull() & F.col("label").isin(0, 1))


def sample_texts(
    documents: DataFrame,
    ids_df: DataFrame,
    limit: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw a bounded sample of ``ids_df``, which holds ids and labels, and join it to each document's ``text``.

    The sample is broadcast, so the texts are not shuffled.
    """
    texts_df = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    return texts_df.join(F.broadcast(bounded_sample(ids_df, limit)), id_column)


def with_scores(
    documents: DataFrame,
    predict: Callable[[pa.Array], np.ndarray],
    threshold: float,
    text_column: str,
) -> DataFrame:
    """Add ``score``, the output of ``predict`` for each text, and ``predicted``: 1 if ``score >= threshold``, else 0."""
    scores = map_slices(
        F.col(text_column), lambda texts: pa.array(predict(texts)), "double"
    )
    return with_derived_columns(
        documents,
        scores,
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )
