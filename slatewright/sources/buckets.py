"""Hash bucketing for growing tables, so that incremental updates scan only the relevant buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.sources.folders import list_names

BUCKETS_SETTING = "spark.slatewright.buckets"
DEFAULT_BUCKETS = 16


def with_bucket(df: DataFrame, key: str) -> tuple[DataFrame, str]:
    """Return ``df`` with a hash bucket column, and the column name. The name encodes the bucket count, which may change."""
    n_buckets = int(df.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    return (
        df.withColumn(
            f"bucket_of_{n_buckets}", F.pmod(F.xxhash64(key), F.lit(n_buckets))
        ),
        f"bucket_of_{n_buckets}",
    )


def bucket_paths(folders: list[str], keys_df: DataFrame, key: str) -> list[str]:
    """Return the bucket paths under ``folders`` that may contain a key from ``keys_df``."""
    bucketed_df, bucket_col = with_bucket(keys_df, key)
    matching_buckets = {
        f"{bucket_col}={row[0]}"
        for row in bucketed_df.select(bucket_col).distinct().collect()
    }
    return [
        f"{folder}/{name}"
        for folder in folders
        for name in list_names(keys_df.sparkSession, folder)
        if name in matching_buckets
        or ("=" in name and not name.startswith(f"{bucket_col}="))
    ]
