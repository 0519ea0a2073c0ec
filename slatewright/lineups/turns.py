"""Greedy sequential lineup selection. Each pick constrains later ones, so ties are broken deterministically."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from slatewright.lineups.goal import build_pool, select_lineups
from slatewright.lineups.prices import to_fixed_point_array
from slatewright.lineups.search import Quotas, Shape

# If this many lineups tie on points, rerun the search with slower arbitrary-precision scores that break ties.
_TIE_BREAK_WINDOW = 4


@dataclass(frozen=True)
class DiverseLineupStep:
    """Selects the best lineup that shares at most ``overlap`` members with each previous lineup.

    Lineups are ranked by score rounded to millionths, then by lower salary, then by lower ids.
    """

    shapes: Sequence[Shape]
    cap: float
    overlap: int

    @property
    def fields(self) -> list[str]:
        return [
            f"candidates.{name}" for name in ("slot", "salary", "score", "member_id")
        ]

    def lineups(self, pools: DataFrame, count: int) -> DataFrame:
        """Select up to ``count`` lineups sequentially for each row of ``pools``, within a single task."""
        return select_lineups(
            pools, lambda *fields: self.search(*fields, count=count), self.fields
        )

    def search(
        self,
        slot,
        salary,
        score,
        member_id,
        previous_ids=(),
        bar=-np.inf,
        count: int = 1,
    ) -> list[list[int]]:
        """Return the next ``count`` lineups scoring above ``bar``, given the flattened ids of previous lineups."""
        points = _to_millionths(score)
        pool = build_pool(slot, salary, points, self.shapes, self.cap)
        lineups = []
        membership = (
            (
                member_id[:, None, None]
                == np.reshape(previous_ids, (-1, len(self.shapes[0])))
            )
            .any(axis=2)
            .astype(float)
        )
        for _ in range(count):
            quotas = Quotas(membership, self.overlap)
            top_lineups = pool.best(self.cap, _TIE_BREAK_WINDOW, quotas, bar=bar * 1e6)
            if (
                len(top_lineups) == _TIE_BREAK_WINDOW
                and points[top_lineups[-1]].sum() == points[top_lineups[0]].sum()
            ):
                encoded_scores = _encode_total_order(points, salary, member_id)
                top_lineups = build_pool(
                    slot, salary, encoded_scores, self.shapes, self.cap
                ).best(self.cap, 1, quotas)
            if not top_lineups:
                break
            lineups.append(_pick_best_lineup(top_lineups, points, salary, member_id))
            membership = np.column_stack(
                [membership, np.isin(member_id, member_id[lineups[-1]])]
            )
        return lineups

    def decide(self, slot, salary, score, member_id) -> list[list[int]]:
        """Return the best of several complete lineups, given as arrays of their concatenated members."""
        lineups = np.arange(len(slot)).reshape(-1, len(self.shapes[0])).tolist()
        return [_pick_best_lineup(lineups, _to_millionths(score), salary, member_id)]


def _to_millionths(score: np.ndarray) -> np.ndarray:
    """Round to whole millionths, as floats (much faster to search) if sums stay exact, else as Python integers."""
    if abs(score).max() < 1e8:
        return np.rint(score * 1e6)
    return np.array([round(Fraction(value) * 10**6) for value in score], object)


def _pick_best_lineup(
    lineups: list[list[int]],
    points: np.ndarray,
    salary: np.ndarray,
    member_id: np.ndarray,
) -> list[int]:
    def sort_key(lineup: list[int]) -> tuple:
        return (
            -points[lineup].sum(),
            to_fixed_point_array(salary[lineup]).sum(),
            sorted(member_id[lineup]),
        )

    return min(lineups, key=sort_key)


def _encode_total_order(
    points: np.ndarray, salary: np.ndarray, member_id: np.ndarray
) -> np.ndarray:
    """Encode candidates as integers whose sums rank lineups by points, then lower salary, then lowest differing id."""
    costs = to_fixed_point_array(salary).tolist()
    cost_range = 2 * sum(map(abs, costs)) + 1
    size = len(costs)
    id_bits = (size - 1 - member_id.argsort().argsort()).tolist()
    encoded = [
        ((int(p) * cost_range - cost) << size) + (1 << bit)
        for p, cost, bit in zip(points, costs, id_bits)
    ]
    return np.array(encoded, dtype=object)
