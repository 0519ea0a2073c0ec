"""Per-column strategies for handling missing values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.operators.skew import join_lookup


@dataclass(frozen=True)
class DropRow:
    """Drop rows where the column is null."""

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        return df.filter(F.col(column).isNotNull())


@dataclass(frozen=True)
class FillConstant:
    """Fill nulls with ``value``."""

    value: str | float

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        return _fill_and_flag(df, column, F.lit(self.value))


@dataclass(frozen=True)
class FillGroupMean:
    """Fill nulls with the mean of their ``by`` group, falling back to ``otherwise`` if the group has no values."""

    by: tuple[str, ...]
    otherwise: float = 0.0

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        group_means = df.groupBy(*self.by).agg(F.avg(column).alias("_mean"))
        joined_df = join_lookup(df, group_means, self.by, "left")
        return _fill_and_flag(
            joined_df, column, F.coalesce("_mean", F.lit(self.otherwise))
        ).drop("_mean")


NullStrategy = DropRow | FillConstant | FillGroupMean

RESULT_NULL_STRATEGIES: Mapping[str, NullStrategy] = {
    "points": DropRow(),
    "position": FillConstant("UNKNOWN"),
    "salary": FillGroupMean(by=("season", "position")),
}


def handle_missing_values(
    df: DataFrame, strategies: Mapping[str, NullStrategy] = RESULT_NULL_STRATEGIES
) -> DataFrame:
    """Apply the strategies in order, adding a ``<column>_filled`` flag for each imputed column."""
    for column, strategy in strategies.items():
        df = strategy.apply(df, column)
    return df


def _fill_and_flag(df: DataFrame, column: str, fill_value: Column) -> DataFrame:
    return df.withColumn(f"{column}_filled", F.col(column).isNull()).withColumn(
        column, F.coalesce(column, fill_value)
    )
