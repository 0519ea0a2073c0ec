"""Salary cap and roster constraints that define a valid lineup."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewright.functions.numbers import decimal_sum, exact_sum, to_decimal


class Slot(NamedTuple):
    """The minimum and maximum number of players a lineup may have at one position."""

    position: str
    least: int
    most: int


@dataclass(frozen=True)
class RosterRules:
    """Lineup constraints: ``size`` players, each filling one of ``slots``, with a total salary of at most ``salary_cap``.

    The defaults match the classic format, where one FLEX spot remains after the position minimums are met.
    A position's *slot code* is its index in ``slots``.
    """

    salary_cap: float = 50_000
    size: int = 9
    slots: tuple[Slot, ...] = (
        Slot("QB", 1, 1),
        Slot("DST", 1, 1),
        Slot("TE", 1, 2),
        Slot("RB", 2, 3),
        Slot("WR", 3, 4),
    )

    def __post_init__(self) -> None:
        if len(set(self.positions)) != len(self.slots):
            raise ValueError(f"Each position may have only one rule: {self.positions}")
        if self.size < 1 or not self.shapes():
            raise ValueError(
                f"No lineup of {self.size} members meets the rules {self.slots}"
            )

    @property
    def positions(self) -> list[str]:
        return [slot.position for slot in self.slots]

    @property
    def flex_positions(self) -> list[str]:
        return [slot.position for slot in self.slots if slot.most > slot.least]

    @property
    def flex_places(self) -> int:
        return self.size - sum(slot.least for slot in self.slots)

    def shapes(self) -> list[tuple[int, ...]]:
        """Return every valid combination of positions as a tuple with one slot code per player."""
        count_combinations = itertools.product(
            *(range(slot.least, slot.most + 1) for slot in self.slots)
        )
        return [
            tuple(
                code
                for code, n_players in enumerate(slot_counts)
                for _ in range(n_players)
            )
            for slot_counts in count_combinations
            if sum(slot_counts) == self.size
        ]

    def slot_code(self, position: Column) -> Column:
        """Map a position to its slot code, or to null if it has no roster slot."""
        return F.coalesce(
            *(
                F.when(position == name, code)
                for code, name in enumerate(self.positions)
            )
        )

    def within_cap(self, salaries: Column) -> Column:
        """Check whether an array of salaries sums to at most the salary cap, using exact decimal arithmetic."""
        cap = F.lit(float(self.salary_cap))
        return F.coalesce(
            decimal_sum(salaries) <= to_decimal(cap), exact_sum(salaries) <= cap
        )


CLASSIC = RosterRules()


def lookup_by_slot(values: Sequence[int]) -> Column:
    """Return the element of ``values`` indexed by the slot code in each row's ``slot`` column."""
    return F.expr(f"array({', '.join(map(str, values))})[slot]")
