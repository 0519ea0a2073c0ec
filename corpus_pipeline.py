"""From raw documents to token ids: toxicity filter, line dedup, near-duplicate removal, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return the columns of ``docs``, including any extra ones, with values
unchanged unless the stage documents otherwise. Null and empty texts pass every filter, and empty input stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.llm import (
    cli,
    decontamination,
    jaccard,
    line_dedup,
    sentence_pieces,
    toxicity,
)
from slatewright.llm.queries import load_piece_model, train_toxicity_model
from slatewright.llm.tables import read_table
from slatewright.session import scratch_dir, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``documents`` and ``labels`` tables."""
    model = train_toxicity_model(spark, sf_dir)
    return _apply_preserving_schema(
        docs, lambda df: toxicity.score_toxicity(df, model).filter("predicted = 0")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, update ``n_chars``, and drop documents that become blank."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_modified = F.col("n_removed_lines") > 0
        deduped_df = line_dedup.remove_repeated_lines(df).filter(
            ~is_modified | F.col("text").rlike(r"\S")
        )
        if "n_chars" not in docs.columns:
            return deduped_df
        n_chars = F.when(is_modified, F.length("text")).otherwise(
            F.col("original.n_chars")
        )
        return deduped_df.withColumn(
            "original", F.col("original").withField("n_chars", n_chars)
        )

    return _apply_preserving_schema(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in n-grams that also occur in the ``benchmark`` table."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        return decontamination.drop_contaminated(
            decontamination.find_contamination(df, benchmark_df)
        )

    return _apply_preserving_schema(docs, decontaminate)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text)."""
    return sentence_pieces.encode_and_decode(docs, load_piece_model()).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so losing an
    executor only reruns its tasks. A stage's intermediate tables are removed once its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _apply_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ids and texts, nesting the input row in ``original`` to avoid column name collisions."""
    result_df = transform(
        docs.select(
            "doc_id",
            "text",
            F.struct("*").withField("text", F.lit("")).alias("original"),
        )
    )
    return result_df.select(
        F.col("original").withField("text", F.col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    cli.main(jobs={"tokens": run})
