"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Long outputs such as token ids are reported as counts and SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.llm import (
    decontamination,
    jaccard,
    line_dedup,
    pii,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    vector_search,
)
from slatewright.llm.sentence_pieces import PieceModel, encode_and_decode
from slatewright.llm.tables import read_table
from slatewright.llm.training import is_held_out
from slatewright.session import materialize

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Each rule is (host, path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Gambling, adult content, drug offers, advertising, link farms, and URLs with no prose content.
BLOCKED_PATTERNS = """
    ^casino^ ^poker^ ^bets^ ^betting^ ^jackpot^ ||adult^ ^porn^ ^xxx^ ^escort^ ^pills^ ^viagra^ ^no-prescription^
    ||ads^ ^adserver^ ^popunder^ ^click-track^ ||spam^ ^link-farm^ ^warez^ /wp-admin/ /wp-login.php /cart/*/checkout^
    .exe| .torrent|
""".split()


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}."
        )
    return PieceModel.load(os.path.join(tokenizer_dir, PIECE_MODEL_FILE))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents and labels in ``data_dir``, excluding the held-out split."""
    documents, labels = (
        _exclude_held_out(read_table(spark, data_dir, table))
        for table in ("documents", "labels")
    )
    return toxicity.fit_from_labels(documents, labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate three-line windows removed, along with the removed line spans."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the held-out split."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, _exclude_held_out(read_table(spark, data_dir, "labels"))
    )
    return _score_report(quality.score_quality(documents, model))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the core kinds, plus all spans."""
    findings = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _span_report(
        findings,
        F.col("personal_data"),
        [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS],
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), load_piece_model()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the known formats, plus all spans."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(
        secret_scan.generate_labelled_samples(documents)
    )
    return _span_report(
        secret_scan.find_secrets(documents, model),
        F.col("secrets"),
        list(secret_scan.SECRET_PATTERNS),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items they match."""
    documents, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``SITE_RULES``, falling back to ``BLOCKED_PATTERNS``."""
    sites = _literal_table(spark, SITE_RULES).toDF("host", "path", "verdict")
    patterns = _literal_table(
        spark, [(pattern, "block") for pattern in BLOCKED_PATTERNS]
    ).toDF("pattern", "verdict")
    rules = url_filter.build_site_rules(sites).unionByName(
        url_filter.build_pattern_rules(patterns)
    )
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the model from ``train_toxicity_model``."""
    documents = read_table(spark, data_dir, "documents")
    return _score_report(
        toxicity.score_toxicity(documents, train_toxicity_model(spark, data_dir))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every fiftieth embedding, excluding itself."""
    vectors = vector_search.to_integer_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    approximation_file = materialize(vector_search.build_approximation_file(vectors))
    return vector_search.search_top_k(
        approximation_file, vectors.filter("vec_id % 50 = 0"), k=5
    )


def _literal_table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Inline a few rows as plan literals; ``createDataFrame`` would start Python workers to deserialize them."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))
    )


def _exclude_held_out(rows: DataFrame) -> DataFrame:
    return rows.filter(~is_held_out(F.col("doc_id")))


def _score_report(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def _span_report(findings: DataFrame, spans: Column, kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(selected_spans: Column) -> Column:
        formatted = F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(*kinds)), 256)
    return findings.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
