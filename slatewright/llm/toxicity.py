"""Toxicity classification by positive-unlabelled (PU) learning, with the non-negative risk of Kiryo et al. (2017).

No negative labels are required. Unlabelled text is a mixture with a known fraction of toxic documents, the class
prior, so the loss on its non-toxic part is its total loss minus the prior-weighted loss on the confirmed positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.llm.batches import (
    sequences_to_list_array,
    from_list_array,
    group_into_lists,
    map_slices,
    offsets_to_parent_indices,
    sorted_distinct,
    count_values,
    to_struct_array,
)
from slatewright.llm.boosting import sigmoid
from slatewright.llm.training import filter_valid_labels, sample_texts, with_scores
from slatewright.llm.words import NOT_ALPHANUMERIC, HashSet, Words
from slatewright.session import materialize

# A word's features are the word itself and its prefixes of these byte lengths, which its inflected forms share.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum z-score by which a feature must be overrepresented in confirmed positives relative to unlabelled text.
_MIN_EVIDENCE = 3.0
# Base L2 regularization weight; each feature's penalty is this value divided by its squared strength.
_L2_PENALTY = 5e-3
_STEPS, _STEP_SIZE = 300, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the sorted hashes in ``features``. Weights are non-negative, so no word offsets another."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _SparseFeatureMatrix.of_texts(texts, self.features).margins(
                np.append(self.weights, self.bias)
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 15_000,
    max_features: int = 4_096,
    id_column: str = "doc_id",
    text_column: str = "text",
    prior_among: DataFrame | None = None,
) -> ToxicityModel:
    """Fit a model using the ids in ``confirmed`` as positives and all ``documents`` as unlabelled data.

    ``prior`` is the fraction of toxic documents, including duplicates, in the whole corpus or among the ids in
    ``prior_among``. The model is fitted on samples of at most ``max_confirmed`` and ``max_unlabelled`` full texts. Each
    sample is deduplicated to one text per near-duplicate cluster, so the prior is also converted to a fraction of
    clusters. The top ``max_features`` features are selected in Spark, and only their values are collected. Null ids
    and texts without words are excluded from training. With no confirmed positives, every score equals the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The class prior is a share, not {prior}")

    def draw_sample(source_df: DataFrame, name: str, limit: int) -> DataFrame:
        ids_df = source_df.select(
            id_column, F.lit(name == "confirmed").alias("confirmed")
        )
        return sample_texts(
            documents, ids_df, limit, id_column, text_column
        ).withColumn("sample", F.lit(name))

    texts = draw_sample(confirmed, "confirmed", max_confirmed).unionByName(
        draw_sample(documents, "unlabelled", max_unlabelled)
    )
    if prior_among is not None:
        texts = texts.unionByName(draw_sample(prior_among, "prior", max_unlabelled))
    texts = texts.withColumn(
        "family", map_slices(F.col("text"), _minhash_cluster_keys, "long")
    )
    is_training_row = (F.col("sample") != "prior") & F.col("family").isNotNull()
    representative_text = F.min(F.when(is_training_row, F.col("text"))).alias("text")
    clusters_df = materialize(
        texts.groupBy("sample", "confirmed", "family").agg(
            representative_text, F.count("*").alias("n_rows")
        )
    )
    prior = _estimate_cluster_prior(
        prior, clusters_df, "unlabelled" if prior_among is None else "prior"
    )
    texts = clusters_df.filter(is_training_row)
    features, strength = _select_features(texts, prior, max_features)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), _log_odds(prior))

    feature_vector = map_slices(
        F.col("text"),
        lambda batch: _SparseFeatureMatrix.of_texts(batch, features).to_arrow(),
        _SparseFeatureMatrix.SCHEMA,
    )
    train_data = texts.select(
        "confirmed", "family", feature_vector.alias("row")
    ).orderBy("family", "confirmed")
    train_data = (
        train_data.limit(max_confirmed + max_unlabelled)
        .select("confirmed", "row.*")
        .toArrow()
    )
    positives, unlabelled = (
        _SparseFeatureMatrix.from_arrow(
            train_data.filter(pc.field("confirmed") == is_confirmed)
        )
        for is_confirmed in (True, False)
    )
    *weights, bias = _minimize_pu_risk(
        positives, unlabelled, prior, _L2_PENALTY / strength**2
    )
    return ToxicityModel(features, np.array(weights), float(bias))


def fit_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    **options,
) -> ToxicityModel:
    """Run ``fit_toxicity_model`` given 0/1 labels for a random sample of the documents.

    Rows labelled 1 are the confirmed positives. Rows labelled 0 are only used to estimate the prior.
    """
    valid_labels_df = filter_valid_labels(labels, label_column, id_column)
    prior = valid_labels_df.agg(F.avg("label")).first()[0] or 0.0
    confirmed = valid_labels_df.filter("label = 1")
    return fit_toxicity_model(
        documents,
        confirmed,
        prior,
        id_column=id_column,
        prior_among=valid_labels_df,
        **options,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score >= threshold``.

    Each row is scored independently on its full text, without a shuffle. Null and empty texts get the minimum score.
    """
    return with_scores(documents, model.predict, threshold, text_column)


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every occurrence, once per feature type (whole words, then each prefix)."""
    yield words.owners, ~words.hashes()
    for length in STEM_LENGTHS:
        positions = np.flatnonzero(words.lengths >= length)
        yield words.owners[positions], words.hash_bytes(
            words.starts[positions], np.full(len(positions), length)
        )


def _minhash_cluster_keys(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which near-duplicates likely share; null for texts without words."""
    words = _tokenize(texts)
    shingle_starts, hashes = words.shingles(5)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners[shingle_starts], hashes.view(np.int64))
    return pa.array(min_hashes, mask=words.counts == 0)


def _estimate_cluster_prior(
    prior: float, clusters_df: DataFrame, population: str
) -> float:
    """Convert ``prior`` from a fraction of rows to a fraction of clusters, using the sample named ``population``."""
    clusters_per_row = dict(
        clusters_df.groupBy("sample").agg(F.count("family") / F.sum("n_rows")).collect()
    )
    if clusters_per_row.get("confirmed") and clusters_per_row.get(population):
        prior *= clusters_per_row["confirmed"] / clusters_per_row[population]
    return min(max(prior, 1e-6), 1 - 1e-6)


def _distinct_features(texts: pa.Array) -> pa.Array:
    split_rows = np.arange(1, len(texts))
    hashes_by_type = [
        np.split(hashes, np.searchsorted(row_indices, split_rows))
        for row_indices, hashes in _extract_features(_tokenize(texts))
    ]
    return sequences_to_list_array(
        [
            sorted_distinct(np.concatenate(parts).view(np.int64))
            for parts in zip(*hashes_by_type)
        ]
    )


def _select_features(
    texts: DataFrame, prior: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the top features overrepresented in toxic texts, and the strength of each.

    Strength is the feature's z-score times its estimated precision (the fraction of texts containing it that are
    toxic), so features that also occur in non-toxic texts get a stronger L2 penalty.
    """
    n_toxic, n_unlabelled = texts.agg(
        F.count_if("confirmed"), F.count_if(~F.col("confirmed"))
    ).first()
    if not n_toxic or not n_unlabelled:
        return np.zeros(0, np.uint64), np.zeros(0)
    feature_hashes = map_slices(F.col("text"), _distinct_features, "array<long>")
    counts = texts.select(
        "confirmed", F.explode(feature_hashes).alias("feature")
    ).groupBy("feature")
    counts = counts.agg(F.count_if("confirmed").alias("toxic"), F.count("*").alias("n"))

    toxic_count = F.col("toxic")
    n = F.col("n")
    base_rate = n_toxic / (n_toxic + n_unlabelled)
    z_score = (toxic_count - n * base_rate) / F.sqrt(n * base_rate * (1 - base_rate))
    joint_prob = prior * toxic_count / n_toxic
    strength = (
        z_score * joint_prob / F.greatest(joint_prob, (n - toxic_count) / n_unlabelled)
    )
    significant_df = counts.filter((toxic_count > 1) & (z_score >= _MIN_EVIDENCE))
    ranked_df = significant_df.select("feature", strength.alias("strength")).orderBy(
        F.desc("strength"), "feature"
    )
    top_features = ranked_df.limit(limit).toArrow()
    features = top_features["feature"].to_numpy().view(np.uint64)
    return np.sort(features), top_features["strength"].to_numpy()[np.argsort(features)]


@dataclass(frozen=True)
class _SparseFeatureMatrix:
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per feature."""

    SCHEMA = "columns array<int>, values array<float>"

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, features: np.ndarray) -> _SparseFeatureMatrix:
        """Vectorize texts as the square root of each feature's count per 300 words, adding 100 to smooth short texts."""
        words = _tokenize(texts)
        vocab = HashSet(features)
        cell_keys = []
        for row_indices, hashes in _extract_features(words):
            positions, columns = vocab.find(hashes)
            cell_keys.append(row_indices[positions] << 32 | columns)
        cell_keys, counts = count_values(np.concatenate(cell_keys))
        rows, columns = np.divmod(cell_keys, 1 << 32)
        return cls(
            len(texts),
            rows,
            columns,
            np.sqrt(300 * counts / (words.counts[rows] + 100)),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> _SparseFeatureMatrix:
        columns, offsets = from_list_array(table["columns"])
        return cls(
            max(len(table), 1),
            offsets_to_parent_indices(offsets),
            columns,
            from_list_array(table["values"])[0],
        )

    def to_arrow(self) -> pa.Array:
        fields = {
            "columns": self.columns.astype(np.int32),
            "values": self.values.astype(np.float32),
        }
        return to_struct_array(
            **{
                name: group_into_lists(array, self.rows, self.count)
                for name, array in fields.items()
            }
        )

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, coefficients[self.columns] * self.values, self.count)
            + coefficients[-1]
        )

    def loss(self, coefficients: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and its gradient if all rows had ``label``. The last coefficient is the bias."""
        margins = self.margins(coefficients)
        errors = (sigmoid(margins) - label) / self.count
        gradient = np.bincount(
            self.columns, errors[self.rows] * self.values, len(coefficients) - 1
        )
        return np.mean(np.logaddexp(0, margins) - label * margins), np.append(
            gradient, errors.sum()
        )


def _minimize_pu_risk(
    positives: _SparseFeatureMatrix,
    unlabelled: _SparseFeatureMatrix,
    prior: float,
    l2_penalties: np.ndarray,
) -> np.ndarray:
    """Minimize ``prior * loss(positives, 1) + max(0, loss(unlabelled, 0) - prior * loss(positives, 0))`` with Adam.

    The second term estimates the loss on non-toxic text and is clipped at zero. Applying gradient ascent when it is
    negative would instead make non-toxic texts look toxic whenever the prior is too high. The bias is capped so that
    a text with no selected features never scores above the prior.
    """
    coefficients = np.append(np.zeros(len(l2_penalties)), _log_odds(prior))
    first_moment = second_moment = 0.0
    for step in range(1, _STEPS + 1):
        unlabelled_loss, unlabelled_gradient = unlabelled.loss(coefficients, 0)
        positive_loss, positive_gradient = positives.loss(coefficients, 0)
        gradient = prior * positives.loss(coefficients, 1)[1]
        if unlabelled_loss >= prior * positive_loss:
            gradient += unlabelled_gradient - prior * positive_gradient
        gradient[:-1] += l2_penalties * coefficients[:-1]

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        updated = coefficients - _STEP_SIZE * (1 - step / _STEPS) * direction
        coefficients = np.append(
            updated[:-1].clip(min=0), min(updated[-1], _log_odds(prior))
        )
    return coefficients


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
