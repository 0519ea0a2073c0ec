"""The corpus tables and their required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewright.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet`` (a file or directory) and check the required ones exist."""
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_COLUMNS[table], path)
    return df
