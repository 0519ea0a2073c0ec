"""The lineup search objective and constraints, and helpers to run a search on collected pools."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.functions.numbers import array_sum, exact_sum
from slatewright.lineups.descent import solve_by_descent
from slatewright.lineups.search import Pool, Quotas, Shape

# Up to this many salary outliers each get a dedicated slot, so that they do not coarsen the salary grid.
_MAX_OUTLIERS = 6


@dataclass(frozen=True)
class Goal:
    """Search objective: the top ``count`` lineups matching any of ``shapes``, within a relative optimality ``gap``.

    If ``quota_field`` is set, at most ``quota`` members may share a value in that field; nulls are exempt.
    """

    shapes: Sequence[Shape]
    cap: float
    count: int
    gap: float = 0.0
    quota_field: str | None = None
    quota: int = 0

    @property
    def fields(self) -> list[str]:
        return [
            f"candidates.{name}"
            for name in ("slot", "salary", "score", self.quota_field)
            if name
        ]

    def lineups(self, pools_df: DataFrame) -> DataFrame:
        """Return the best lineups for each row of ``pools_df``. Each pool is searched within a single task."""
        return _select_lineups_batched(pools_df, self.search_all, self.fields)

    def search_all(self, pools: Iterable[tuple]) -> list[list[list[int]]]:
        """Return the ``search`` result for each pool. Without a quota, most pools are solved in vectorized batches."""
        if self.quota_field:
            return [self.search(*pool) for pool in pools]
        pools = list(pools)
        solved = solve_by_descent(pools, self.shapes, self.cap, self.count, self.gap)
        return [
            solved[i] if i in solved else self.search(*pool)
            for i, pool in enumerate(pools)
        ]

    def search(
        self, slot, salary, score, labels=None, bar: float = -np.inf
    ) -> list[list[int]]:
        quotas = None if labels is None else _build_quotas(labels, self.quota)
        return build_pool(slot, salary, score, self.shapes, self.cap).best(
            self.cap, self.count, quotas, self.gap, bar
        )


def build_pool(
    slot: np.ndarray,
    salary: np.ndarray,
    score: np.ndarray,
    shapes: Sequence[Shape],
    cap: float,
) -> Pool:
    outliers = np.flatnonzero(abs(salary) > 2 * abs(cap))
    lower_limit = -2 * abs(cap)
    if len(outliers) <= _MAX_OUTLIERS and salary.min(initial=0) < lower_limit:
        slot, shapes = slot.copy(), list(shapes)
        for i, outlier in enumerate(outliers, 1):
            shapes += [
                (-i, *decrement_slot(shape, slot[outlier]))
                for shape in shapes
                if slot[outlier] in shape
            ]
            slot[outlier] = -i
    return Pool(slot, salary, score, shapes, cap)


def select_lineups(
    pools_df: DataFrame,
    search_fn: Callable[..., list[list[int]]],
    input_cols: Sequence[str],
) -> DataFrame:
    """Call ``search_fn`` on each pool's ``input_cols`` and convert the returned ``candidates`` indices to lineups."""
    return _select_lineups_batched(
        pools_df, lambda batch: [search_fn(*pool) for pool in batch], input_cols
    )


def _select_lineups_batched(
    pools_df: DataFrame,
    search_fn: Callable[[Iterable[tuple]], list],
    input_cols: Sequence[str],
) -> DataFrame:
    def unpack_scalar(value: pa.Scalar):
        return (
            value.values.to_numpy(zero_copy_only=False)
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    def search_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            search_fn(tuple(map(unpack_scalar, pool)) for pool in zip(*columns)),
            pa.list_(pa.list_(pa.int32())),
        )

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in filters on its result.
    picks = F.arrow_udf(search_batch, "array<array<int>>").asNondeterministic()(
        *input_cols
    )

    def resolve_members(lineup: Column) -> Column:
        selected = F.transform(lineup, lambda index: F.col("candidates")[index])
        return F.sort_array(
            F.transform(selected, lambda m: F.struct(m["member_id"], m.alias("member")))
        )["member"]

    passthrough_cols = [name for name in pools_df.columns if name != "candidates"]
    return (
        pools_df.withColumn("picks", picks)
        .select(
            *passthrough_cols,
            F.posexplode(F.transform("picks", resolve_members)).alias(
                "place", "members"
            ),
        )
        .select(
            *passthrough_cols,
            (F.col("place") + 1).alias("lineup_rank"),
            "members",
            F.col("members.member_id").alias("member_rows"),
            sum_member_field("score").alias("total_points"),
            exact_sum(F.col("members.salary")).alias("total_salary"),
        )
    )


def sum_member_field(field: str) -> Column:
    """Sum a field over a lineup's ``members``."""
    return array_sum(F.col(f"members.{field}"))


def decrement_slot(shape: Shape, code: int) -> Shape:
    """Return ``shape`` with one occurrence of the slot ``code`` removed."""
    index = shape.index(code)
    return shape[:index] + shape[index + 1 :]


def _build_quotas(labels: np.ndarray, limit: int) -> Quotas:
    """Build a quota constraint for each label with more than ``limit`` candidates."""
    codes = pa.array(labels).dictionary_encode().indices.fill_null(-1).to_numpy()
    over_limit_codes = np.flatnonzero(np.bincount(codes[codes >= 0]) > limit)
    return Quotas((codes[:, None] == over_limit_codes).astype(np.float32), limit)
