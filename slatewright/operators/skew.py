"""Skew-resistant joins, ranks and window operations that stay parallel in the presence of hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is considered hot and is split into buckets instead of being handled by one task.
LARGE_GROUP_ROWS = 10_000
MAX_BUCKETS = 4_096
# Cap the number of hot keys to bound the broadcast size. Any key beyond the cap takes the regular path,
# with the same result, and holds less than 1/MAX_LARGE_KEYS of the rows.
MAX_LARGE_KEYS = 50_000

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can broadcast or split skewed partitions.

    Spark does not split a skewed join that shares its shuffle with an aggregate or window on the same keys,
    which is what happens when an aggregate is joined back to its source. The null-safe comparison forces a
    separate shuffle for the join. Null keys still never match. ``also`` is an additional join condition.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = lookup_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).withColumnsRenamed(aliases)
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(
        lookup_df, condition if also is None else condition & also, how
    ).drop(*aliases.values())


def repartition_by_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count so AQE does not over-coalesce compute-heavy work."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's ``input_cols`` as NumPy arrays and prepend the key columns to its output.

    Groups must be bounded in size.
    """

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(func(*(group[name].to_numpy() for name in input_cols)))
        key_indices = np.zeros(len(result), int)
        return pa.table(
            [*(group[key].take(key_indices) for key in keys), *result.columns],
            [*keys, *result.schema.names],
        )

    df = df.select(*dict.fromkeys([*keys, *input_cols]))
    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes[: len(keys)])
    return (
        repartition_by_keys(df, keys)
        .groupBy(*keys)
        .applyInArrow(process_group, f"{key_schema}, {schema}")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to keep the cores busy; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def find_hot_keys(
    df: DataFrame, key: str, *agg_exprs: Column, above: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Return keys with more than ``above`` rows, with their row count ``_n`` and any ``agg_exprs``.

    The result is capped at the ``MAX_LARGE_KEYS`` largest keys, so it is small enough to broadcast.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("_n"), *agg_exprs)
    return (
        key_counts.filter(F.col("_n") > above)
        .orderBy(F.desc("_n"), key)
        .limit(MAX_LARGE_KEYS)
    )


def split_hot_keys(
    df: DataFrame, key: str, above: int = LARGE_GROUP_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with regular keys, where a plain window is cheapest, and rows with keys from ``find_hot_keys``."""
    hot_keys = F.broadcast(find_hot_keys(df, key, above=above))
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    piece_rows: int,
) -> DataFrame:
    """Perform a salted inner join, for cases where the output or downstream work is much larger than the input.

    AQE sees only input sizes and would leave a hot key in one task. Each key's ``left_df`` rows are hashed on
    ``salt_cols`` into buckets of about ``piece_rows`` rows, and its ``right_df`` rows are replicated to every bucket.
    """
    n_buckets = F.least(F.ceil(F.count("*") / piece_rows), F.lit(MAX_BUCKETS))
    bucket_counts = left_df.groupBy(*keys).agg(n_buckets.alias("_pieces"))

    def partition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Pack key and salt into one struct: if Catalyst folded a constant key out of the join, it would shuffle again.
        salted_df = (
            join_lookup(df, bucket_counts, keys)
            .withColumn("_piece", salt)
            .drop("_pieces")
        )
        return repartition_by_keys(
            salted_df.withColumn("_piece", F.struct(*keys, "_piece")), ["_piece"]
        )

    salted_left = partition_by_salt(left_df, F.pmod(F.xxhash64(*salt_cols), "_pieces"))
    replicated_right = partition_by_salt(
        right_df, F.expr("explode(sequence(0L, _pieces - 1))")
    )
    return salted_left.join(replicated_right.drop(*keys).hint("merge"), "_piece").drop(
        "_piece"
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col`` if given.

    Spark pushes a constant limit on a row number below the shuffle, so each map task emits
    at most ``n`` rows per key.
    """
    row_number_col = rank_col or "_place"
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(row_number_col) <= n).drop("_place")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, tuple[str, str]],
    band: str | None = None,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows in ``order_by`` order; they are null in the first row.

    ``aggregates`` maps output columns to ('sum', 'min' or 'max', SQL expression). ``band`` is an optional bucketing
    expression that must be non-decreasing in the sort order. It avoids sorting a whole key in one task: each bucket
    is accumulated independently, starting from a seed row that holds the aggregate of all earlier buckets.
    """
    agg_exprs = {
        name: f"{function}({name})" for name, (function, _) in aggregates.items()
    }

    def accumulate(
        input_df: DataFrame, partition_cols: Sequence[str], ordering: str
    ) -> DataFrame:
        over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {ordering} {PRECEDING_ROWS_FRAME})"
        return input_df.withColumns(
            {name: F.expr(f"{expr} {over_clause}") for name, expr in agg_exprs.items()}
        )

    df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, (_, expr) in aggregates.items())
    )
    if band is None:
        return accumulate(df, keys, order_by)
    df = df.selectExpr("*", f"{band} AS _band", "false AS _opening")
    bucket_totals = df.groupBy(*keys, "_band").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    seed_rows = accumulate(bucket_totals, keys, "_band").withColumn(
        "_opening", F.lit(True)
    )
    df = df.unionByName(seed_rows, allowMissingColumns=True)
    return (
        accumulate(df, [*keys, "_band"], f"_opening DESC, {order_by}")
        .filter("NOT _opening")
        .drop("_band", "_opening")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    piece_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add ``rank_col``, the descending rank of ``value_col`` within ``keys``. Ties share a rank and leave gaps.

    Where the first key has more than ``piece_rows`` rows, ranks are derived from a bucketed running sum
    of row counts per distinct value and then joined back.
    """
    regular_df, hot_df = split_hot_keys(df, keys[0], piece_rows)
    rank = (
        F.rank()
        .over(Window.partitionBy(*keys).orderBy(F.desc(value_col)))
        .cast("bigint")
    )
    value_counts = hot_df.groupBy(*keys, value_col).count()
    band = f"-{magnitude_bucket_sql(value_col)}"
    running_counts = with_running_aggregates(
        value_counts, keys, f"{value_col} DESC", {"above": ("sum", "count")}, band
    )
    ranks = running_counts.selectExpr(
        *keys, value_col, f"1 + coalesce(above, 0) AS {rank_col}"
    )
    return regular_df.withColumn(rank_col, rank).unionByName(
        join_lookup(hot_df, ranks, [*keys, value_col])
    )


def magnitude_bucket_sql(expr: str) -> str:
    """Return SQL that assigns numbers of any magnitude to log-scale buckets about 0.1% of the value wide."""
    return f"floor(signum({expr}) * log1p(abs({expr})) * 1000)"


def with_previous_values(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    n: int,
    cut_on: str,
    piece_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add ``previous``, an array of the last ``n`` non-null values from the key's preceding rows, latest first.

    A key with more than ``piece_rows`` rows is bucketed along ``order_by``: first by the columns before ``cut_on``,
    then into equal-width ranges of ``cut_on``, a numeric or timestamp column. Lags are computed within each bucket
    and padded with the trailing values of earlier buckets.
    """

    def collect_lags(partition_cols: Sequence[str], ordering: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*ordering)
        lags = [
            F.expr(f"lag(_value, {i + 1}) IGNORE NULLS").over(window) for i in range(n)
        ]
        return F.array_compact(F.array(*lags))

    df = df.withColumn("_value", value)
    range_value = F.col(cut_on).cast("double")
    hot_keys = find_hot_keys(
        df,
        key,
        F.min(range_value).alias("_low"),
        F.max(range_value).alias("_high"),
        above=piece_rows,
    )
    if hot_keys.isEmpty():
        return df.withColumn("previous", collect_lags([key], order_by)).drop("_value")

    n_buckets = F.least(F.ceil(F.col("_n") / piece_rows), F.lit(MAX_BUCKETS))
    bucket = F.struct(
        *order_by[: order_by.index(cut_on)],
        F.width_bucket(range_value, "_low", "_high", n_buckets).alias("range"),
    )
    df = df.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_piece", F.when(F.col("_n").isNotNull(), bucket)
    )
    hot_df = df.filter(F.col("_n").isNotNull()).select(
        key, "_piece", *order_by, "_value"
    )
    bucket_tails = top_n_per_key(
        hot_df.filter(F.col("_value").isNotNull()),
        [key, "_piece"],
        [F.desc(c) for c in order_by],
        n,
    )
    # Each bucket's sentinel row has null ordering columns, so it sorts before that bucket's own trailing rows.
    sentinel_rows = hot_df.select(key, "_piece").distinct()
    carryover_df = (
        bucket_tails.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn("_carried", collect_lags([key], ["_piece", *order_by]))
        .filter(F.col("_value").isNull())
        .select(key, "_piece", "_carried")
    )
    df = join_lookup(
        df.withColumn("_own", collect_lags([key, "_piece"], order_by)),
        carryover_df,
        [key, "_piece"],
        "left",
    )
    previous = F.coalesce(F.slice(F.concat("_own", "_carried"), 1, n), "_own")
    return df.withColumn("previous", previous).drop(
        "_value", "_n", "_low", "_high", "_piece", "_own", "_carried"
    )
