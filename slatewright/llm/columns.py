"""Helpers for adding columns to a DataFrame without temporary columns colliding with existing ones."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.operators.skew import join_lookup

DeriveFn = Callable[[Column], dict[str, Column]]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is neither a column name in ``df`` nor a suffix of one."""
    name = f"_{base_name}"
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def with_derived_columns(df: DataFrame, value: Column, derive: DeriveFn) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``derive`` builds from it."""
    name = unique_column_name(df, "value")
    return df.withColumn(name, value).withColumns(derive(F.col(name))).drop(name)


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup: DataFrame, derive: DeriveFn
) -> DataFrame:
    """Left join ``lookup`` and add the columns that ``derive`` builds from the matched struct (null if unmatched).

    ``lookup`` must be unique on its ``key`` column.
    """
    key_name = unique_column_name(df, "key")
    entry_name = unique_column_name(df, "entry")
    entry = F.struct(*(name for name in lookup.columns if name != "key"))
    entries = lookup.select(F.col("key").alias(key_name), entry.alias(entry_name))
    joined = join_lookup(df.withColumn(key_name, join_key), entries, [key_name], "left")
    return joined.withColumns(derive(F.col(entry_name))).drop(key_name, entry_name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies and sorts documents: by id (nulls last), then by text hash for duplicate ids."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("version"),
    )


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
