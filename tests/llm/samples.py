"""Test helpers for building small DataFrames and generating synthetic text."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
VOCABULARY = [
    "".join(parts)
    for parts in itertools.product("ba de fi go lu me ni po ra su".split(), repeat=3)
]


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame via Arrow, embedding the rows in the plan for much faster reads than Python objects allow."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    return table(spark, enumerate(texts))


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict keyed by the first column of ``df``, holding one column's value or a tuple of several."""
    return {
        row[0]: row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        for row in df.collect()
    }
