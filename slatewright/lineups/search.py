"""Exact solver for the best lineups in one pool's shortlist, run inside a Spark task.

Uses branch and bound on a knapsack problem with one pick per slot. Dynamic programming (DP) over a
salary grid gives the maximum score that a partial lineup's open slots can add. When all salaries lie
on the grid and no quota is binding, that value is exact and the first descent ends the search. Otherwise
it is an upper bound, which is tightened whenever the search has cost more than building the bound did.
The size limits below trade memory for time; none of them affects lineup totals.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from slatewright.lineups.prices import to_fixed_point_array, to_fixed_point

# The slot code of each lineup member, with equal codes adjacent.
Shape = tuple[int, ...]

FIRST_GRID_CELLS = 1_000
FIRST_EFFORT = 200_000
MAX_TABLE_CELLS = 10_000_000
MAX_KEPT_CELLS = 1_000_000
MAX_BRANCH_CELLS = 500_000
MAX_CHUNK_CELLS = 50_000


class Quotas(NamedTuple):
    """A constraint of at most ``limit`` members per group; ``groups[i, g]`` is 1 if candidate i is in group g."""

    groups: np.ndarray
    limit: int


class Pool:
    """Candidates with a slot code, salary and score, searchable under any salary cap up to ``cap``.

    Scores are floats, or Python integers in an object array when comparisons must be exact.
    ``extra`` holds each salary's excess over the cheapest in its slot, in units of ``quantum``. Any rounding
    is downward and only guides the search: complete lineups are validated against the exact ``prices``.
    """

    def __init__(self, slot, salary, score, shapes: Sequence[Shape], cap: float):
        self.slot = slot
        self.salary = salary
        self.score = score
        self.shapes = shapes
        self.prices = to_fixed_point_array(salary)
        self.exact = score.dtype == object
        self.worst = (
            -4 * len(shapes[0]) * (abs(score).max() + 1) if self.exact else -np.inf
        )
        self.members = {
            code: np.flatnonzero(slot == code) for code in set(slot.tolist())
        }
        min_prices = {
            code: self.prices[members].min() for code, members in self.members.items()
        }
        self.base_cost = {
            shape: sum(min_prices[code] for code in shape)
            for shape in shapes
            if all(
                shape.count(code) <= len(self.members.get(code, ())) for code in shape
            )
        }
        max_budget = max(
            to_fixed_point(cap) - min(self.base_cost.values(), default=0), 0
        )
        extra = self.prices - np.array(
            [min_prices[code] for code in slot.tolist()], object
        )
        self.most_spent = min(
            max_budget, len(shapes[0]) * max(extra[extra <= max_budget], default=0)
        )
        self.quantum = 10 ** max(len(str(self.most_spent)) - 15, 0)
        self.extra = np.where(
            extra <= max_budget,
            extra // self.quantum,
            self.most_spent // self.quantum + 1,
        ).astype(float)
        self.span = max(self.budgets(cap).values(), default=0.0)
        self.price_step = float(
            max(np.gcd.reduce(self.extra[self.extra <= self.span].astype(np.int64)), 1)
        )
        self.no_quotas = Quotas(np.zeros((len(score), 0)), 0)
        unit = self._grid_unit(
            min(FIRST_GRID_CELLS, MAX_TABLE_CELLS / (len(score) + 1)), digits=(1,)
        )
        self.rate = (
            0.0 if self.exact or unit == self.price_step else self._worth_of_budget(cap)
        )
        self.bounds = [
            _UpperBound(self, rate, unit, self.no_quotas)
            for rate in sorted({0.0, self.rate})
        ]

    def budgets(self, cap: float) -> dict[Shape, float]:
        """Return the budget above base cost for each affordable shape, in units of ``quantum``."""
        remaining = {
            shape: min(to_fixed_point(cap) - cost, self.most_spent)
            for shape, cost in self.base_cost.items()
        }
        return {
            shape: float(budget // self.quantum)
            for shape, budget in remaining.items()
            if budget >= 0
        }

    def best(
        self, cap: float, count: int, quotas: Quotas | None = None, gap=0.0, bar=-np.inf
    ) -> list[list[int]]:
        """Return the top ``count`` lineups scoring above ``bar`` as lists of candidate indexes, best first.

        ``gap`` is the relative optimality gap: totals may fall short of the optimum by up to that fraction.
        """
        groups, limit = quotas = quotas or self.no_quotas
        search = _BranchAndBound(self, cap, count, quotas, gap, bar)
        bounds, tracked_groups = self.bounds, []
        while not search.run(bounds, effort=bounds[0].size + FIRST_EFFORT):
            core_idx = self._contenders(cap, search)
            if len(core_idx) < len(self.score) / 2:
                core = Pool(
                    self.slot[core_idx],
                    self.salary[core_idx],
                    self.score[core_idx],
                    self.shapes,
                    cap,
                )
                return [
                    core_idx[picks].tolist()
                    for picks in core.best(
                        cap, count, Quotas(groups[core_idx], limit), gap, bar
                    )
                ]
            unit, rates, max_growth = (
                bounds[0].unit,
                [bound.rate for bound in bounds],
                MAX_TABLE_CELLS / bounds[0].size,
            )
            search.refusals[tracked_groups] = 0
            if search.refusals.any() and max_growth > limit:
                tracked_groups.append(search.refusals.argmax())
            elif (
                unit := self._grid_unit(bounds[0].cells * min(10, max_growth))
            ) >= bounds[0].unit:
                search.run(bounds, effort=np.inf)
                break
            elif self.rate and search.found:
                rates = [
                    0.0,
                    self._rate_near(
                        next(iter(search.found)), bounds[-1], search.budgets
                    ),
                ]
            bounds = [
                _UpperBound(self, rate, unit, Quotas(groups[:, tracked_groups], limit))
                for rate in rates
            ]
        return [list(lineup) for lineup in search.found]

    def _grid_unit(self, cells: float, digits: Sequence[int] = (1, 2, 5)) -> float:
        """Return the finest unit needing at most ``cells`` steps; round decimal units keep most prices on the grid."""
        min_unit = self.span / cells
        if min_unit <= self.price_step:
            return self.price_step
        magnitude = 10.0 ** np.floor(np.log10(min_unit))
        return next(
            (magnitude * digit for digit in digits if magnitude * digit >= min_unit),
            10 * magnitude,
        )

    def _favourites(self, values, cap: float) -> list[tuple[float, float]]:
        """Return, per shape, the overspend and score of the lineup that maximizes ``values`` ignoring the cap."""
        ranked = {
            code: members[np.argsort(-values[members])]
            for code, members in self.members.items()
        }
        solutions = []
        for shape, budget in self.budgets(cap).items():
            picks = np.concatenate(
                [ranked[code][: shape.count(code)] for code in set(shape)]
            )
            solutions.append(
                (self.extra[picks].sum() - budget, self.score[picks].sum())
            )
        return solutions

    def _worth_of_budget(self, cap: float) -> float:
        """Compute the Lagrange multiplier of the salary cap: the marginal score per unit of budget."""
        rate, seen = 0.0, set()
        under_cap = over_cap = min(self._favourites(-self.extra, cap))
        while True:
            solutions = self._favourites(self.score - rate * self.extra, cap)
            overspend, total = max(
                solutions, key=lambda solution: solution[1] - rate * solution[0]
            )
            under_cap, over_cap = (
                (under_cap, (overspend, total))
                if overspend > 0
                else ((overspend, total), over_cap)
            )
            if not under_cap[0] <= 0 < over_cap[0] or overspend in seen:
                return rate if 0 < rate < np.inf else 0.0
            seen.add(overspend)
            rate = (over_cap[1] - under_cap[1]) / (over_cap[0] - under_cap[0])

    def _contenders(self, cap: float, search: _BranchAndBound) -> np.ndarray:
        """Return the indexes of candidates that are in an incumbent lineup or not pruned by the Lagrangian bound."""
        net_score = self.score - self.rate * self.extra if self.rate else self.score
        solutions = self._favourites(net_score, cap)
        upper_bound = max(
            total - self.rate * overspend if self.rate else total
            for overspend, total in solutions
        )
        keep_mask = np.isin(np.arange(len(net_score)), list(search.found))
        for code, members in self.members.items():
            if max_picks := max(shape.count(code) for shape in self.shapes):
                keep_mask[members] |= (
                    upper_bound
                    + net_score[members]
                    - np.sort(net_score[members])[-max_picks:][0]
                    > search.to_beat
                )
        return np.flatnonzero(keep_mask)

    def _rate_near(
        self, lineup: Sequence[int], bound: _UpperBound, budgets: dict
    ) -> float:
        """Return the rate with the tightest bound, among the current rate and score/salary slopes near ``lineup``."""
        rates = {bound.rate}
        for member in lineup:
            alternatives = np.flatnonzero(
                (self.slot == self.slot[member]) & (self.extra != self.extra[member])
            )
            for nearest in alternatives[
                abs(self.extra[alternatives] - self.extra[member]).argsort()[:1]
            ]:
                slope = (self.score[nearest] - self.score[member]) / (
                    self.extra[nearest] - self.extra[member]
                )
                if 1e-6 < abs(slope / self.rate - 1) < 0.5:
                    rates.add(slope)
        trials = (
            _UpperBound(self, rate, bound.unit, self.no_quotas, stride=len(self.score))
            for rate in rates
        )
        return min(
            trials, key=lambda trial: max(trial.of_shapes(budgets).values())
        ).rate


class _UpperBound:
    """DP tables bounding the score that open slots can add, indexed by quota state and budget floored to ``unit``.

    The quota state is the number of picks from each group in ``tracked_quotas``. With a nonzero ``rate``
    (the Lagrange multiplier), the tables hold scores net of the salary penalty, which minimizes flooring
    error when scores correlate closely with salaries. A fine grid stores only the row of every
    ``stride``-th candidate, so tightening the bound costs time but no additional memory.
    """

    def __init__(
        self,
        pool: Pool,
        rate: float,
        unit: float,
        tracked_quotas: Quotas,
        stride: int | None = None,
    ):
        groups, limit = tracked_quotas
        states = np.array(
            list(itertools.product(range(limit + 1), repeat=groups.shape[1]))
        )
        state_offsets = (
            groups @ (limit + 1) ** np.arange(groups.shape[1])[::-1]
        ).astype(np.intp)
        blocked = groups @ (states == limit).T > 0
        self.members = pool.members
        self.worst = pool.worst
        self.rate = rate
        self.unit = unit
        self.score = pool.score - rate * pool.extra if rate else pool.score
        self.cells = int(pool.span / unit) + 1
        self.size = len(pool.score) * len(states) * self.cells
        self.stride = stride or math.ceil(self.size / MAX_KEPT_CELLS)
        self.next_use = np.where(
            blocked, 0, state_offsets[:, None] + np.arange(len(states))
        )
        steps = np.minimum(pool.extra // unit, self.cells).astype(np.intp)
        # Table column 0 is the over-budget sentinel; column c represents a budget of c - 1 units.
        shifts = np.where(blocked, self.cells, steps[:, None])
        self.chunks = {
            code: list(self._in_chunks(members, shifts))
            for code, members in pool.members.items()
        }
        self.after_repeat = {
            s[i:] for s in pool.shapes for i in range(1, len(s)) if s[i - 1] == s[i]
        }
        base_table = np.zeros((1, len(states), self.cells + 1), self.score.dtype)
        if rate:
            max_floor_error = np.sort(pool.extra % unit)[
                -max(map(len, pool.base_cost)) :
            ].sum()
            base_table -= rate * np.maximum(
                np.arange(-1, self.cells) * unit - max_floor_error, 0
            )
        base_table[:, :, 0] = self.worst
        self.tables = {(): base_table}

    def of_shapes(self, budgets: dict[Shape, np.ndarray]) -> dict[Shape, float]:
        return {
            shape: self.lookup(shape, None, 0, budget)[0]
            for shape, budget in budgets.items()
        }

    def lookup(self, slots: Shape, n_allowed: np.ndarray | None, state, budget):
        """Return the bound for ``slots``, limiting the first slot to its first ``n_allowed`` candidates if given.

        Rounding ``n_allowed`` up to a stored row is safe because it can only raise the bound.
        """
        row = -1 if n_allowed is None else -(-n_allowed // self.stride)
        value = self._table(slots)[row, state, (budget / self.unit + 1).astype(np.intp)]
        return value + self.rate * budget if self.rate else value

    def _table(self, slots: Shape) -> np.ndarray:
        """Return the DP table for ``slots``, building and caching it on first use.

        Row r limits the first slot to its first r * ``stride`` candidates, so the last row allows all of them.
        The other rows are read only after a pick with the same slot code, and are omitted if none can precede.
        """
        if slots not in self.tables:
            self._fill(
                slots[0],
                tuple(itertools.dropwhile(lambda code: code == slots[0], slots)),
            )
        return self.tables[slots]

    def _fill(self, code: int, others: Shape) -> None:
        """Build the tables for each number of ``code`` picks preceding ``others``, in one pass over its candidates."""
        tail_table = self._table(others)[-1:]
        suffixes = [(code, *others)]
        while suffixes[-1] in self.after_repeat:
            suffixes.append((code, *suffixes[-1]))
        for suffix in suffixes:
            n_rows = (
                math.ceil(len(self.members[code]) / self.stride) + 1
                if suffix in self.after_repeat
                else 1
            )
            self.tables[suffix] = np.full(
                (n_rows, *tail_table.shape[1:]), self.worst, tail_table.dtype
            )
        for rows, *chunk in self.chunks[code]:
            tail_bounds = tail_table
            first_row = math.ceil(rows.start / self.stride)
            for table in map(self.tables.get, suffixes[:-1]):
                running_max = np.concatenate(
                    [table[-1:], self._taken(tail_bounds, *chunk)]
                )
                for prev_row, row in itertools.pairwise(running_max):
                    np.maximum(prev_row, row, out=row)
                tail_bounds = running_max[:-1]
                stored_rows = running_max[-rows.start % self.stride :: self.stride]
                table[first_row : first_row + len(stored_rows)], table[-1] = (
                    stored_rows,
                    running_max[-1],
                )
            last_table = self.tables[suffixes[-1]]
            np.maximum(
                last_table, self._taken(tail_bounds, *chunk).max(axis=0), out=last_table
            )

    def _taken(
        self, tail_bounds: np.ndarray, next_state, shifts, max_shift: int, score
    ) -> np.ndarray:
        """Return the bound obtained by picking each candidate in a chunk.

        ``tail_bounds`` covers the remaining slots, with one row per candidate or a single row shared by all.
        """
        padded = np.empty(
            (*tail_bounds.shape[:2], max_shift + self.cells + 1), tail_bounds.dtype
        )
        padded[:, :, :max_shift], padded[:, :, max_shift:] = self.worst, tail_bounds
        shape = (*tail_bounds.shape[:2], max_shift + 1, self.cells + 1)
        strides = (*padded.strides, padded.itemsize)
        bounds = as_strided(padded, shape, strides)[
            np.arange(len(tail_bounds))[:, None], next_state, max_shift - shifts
        ]
        bounds += score
        return bounds

    def _in_chunks(self, members: np.ndarray, shifts: np.ndarray) -> Iterator[tuple]:
        """Yield a slot's candidates in chunks of (row slice, next quota states, budget shifts, max shift, scores)."""
        chunk_size = MAX_CHUNK_CELLS // (shifts.shape[1] * self.cells) + 1
        for start in range(0, len(members), chunk_size):
            rows = slice(start, min(start + chunk_size, len(members)))
            chunk = members[rows]
            yield rows, self.next_use[chunk], shifts[chunk], int(
                shifts[chunk].max()
            ), self.score[chunk, None, None]


class _BranchAndBound:
    """Depth-first search that extends partial lineups in batches and keeps the best complete ones."""

    def __init__(
        self, pool: Pool, cap: float, count: int, quotas: Quotas, gap: float, bar: float
    ):
        self.pool = pool
        self.cap = to_fixed_point(cap)
        self.count = count
        self.quotas = quotas
        self.gap = gap
        self.budgets = {
            shape: np.array([budget - budget % pool.price_step])
            for shape, budget in pool.budgets(cap).items()
        }
        self.found: dict[tuple[int, ...], float] = {}
        self.to_beat = pool.worst // 2 if pool.exact else bar
        self.refusals = np.zeros(quotas.groups.shape[1])

    def run(self, bounds: list[_UpperBound], effort: float) -> bool:
        """Search all shapes. Return False if the ``effort`` limit is reached before optimality is proved."""
        self.bounds, self.effort = bounds, effort
        shape_bounds = bounds[0].of_shapes(self.budgets)
        for shape in sorted(shape_bounds, key=shape_bounds.get, reverse=True):
            if shape_bounds[shape] > self.to_beat:
                zero = np.zeros(1, np.intp)
                total = zero.astype(self.pool.score.dtype)
                self._extend(
                    shape,
                    np.zeros((1, 0), np.intp),
                    total,
                    self.budgets[shape],
                    zero,
                    False,
                )
        return self.effort > 0

    def _extend(
        self, slots: Shape, picks, total, budget, state, is_repeat: bool
    ) -> None:
        """Extend each partial lineup with a pick for the first of ``slots``, then recurse.

        If the slot repeats the previous code (``is_repeat``), only earlier candidates qualify, to avoid duplicates.
        """
        pool = self.pool
        members = self.pool.members[slots[0]]
        batch_size = max(self.count, len(picks))
        branches, branch_bounds = self._branches(
            slots, picks, total, budget, state, is_repeat
        )
        while branches.size and self.effort > 0 and branch_bounds[0] > self.to_beat:
            parent, child = np.divmod(branches[:batch_size], len(members))
            pick = members[child]
            next_picks = np.concatenate([picks[parent], pick[:, None]], axis=1)
            next_total = total[parent] + pool.score[pick]
            if len(slots) > 1:
                next_budget = budget[parent] - pool.extra[pick]
                next_state = self.bounds[0].next_use[pick, state[parent]]
                self._extend(
                    slots[1:],
                    next_picks,
                    next_total,
                    next_budget,
                    next_state,
                    slots[1] == slots[0],
                )
            else:
                self._record(next_picks, next_total)
            branches = branches[batch_size:]
            branch_bounds = branch_bounds[batch_size:]
            batch_size = min(4 * batch_size, MAX_BRANCH_CELLS // len(pool.score) + 1)

    def _branches(
        self, slots: Shape, picks, total, budget, state, is_repeat: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the viable (partial lineup, next pick) pairs as row-major indexes with their bounds, best first.

        Only these two arrays stay in memory while the deeper slots are searched.
        """
        members = self.pool.members[slots[0]]
        next_is_repeat = slots[1:2] == slots[:1]
        total = total[:, None] + self.pool.score[members]
        budget = budget[:, None] - self.pool.extra[members]
        state = self.bounds[0].next_use[members, state[:, None]]
        viable = (budget >= 0) & (members < picks[:, -1:]) if is_repeat else budget >= 0
        n_allowed = np.arange(len(members)) if next_is_repeat else None
        tail_bounds = [
            bound.lookup(slots[1:], n_allowed, state, budget * viable)
            for bound in self.bounds
        ]
        upper_bound = total + np.minimum(tail_bounds[0], tail_bounds[-1])
        viable &= upper_bound > self.to_beat
        if self.refusals.size:
            groups, limit = self.quotas
            at_limit = groups[picks].sum(axis=1) >= limit
            self.refusals += (at_limit * (viable @ groups[members])).sum(axis=0)
            viable &= at_limit @ groups[members].T == 0
        self.effort -= upper_bound.size + 2_000

        branches = np.flatnonzero(viable)
        branch_bounds = upper_bound[viable]
        # For off-grid salaries, break ties between bounds with deterministic jitter. Always taking the first would
        # favor extreme salaries, where few lineups can spend the budget as fully as the bound assumes.
        jitter = (
            1e-11 * np.sin(np.arange(len(branch_bounds))) if len(self.bounds) > 1 else 0
        )
        order = (jitter - branch_bounds).argsort(kind="stable")
        return branches[order], branch_bounds[order]

    def _record(self, picks, total) -> None:
        feasible = (
            row
            for row in range(len(picks))
            if self.pool.prices[picks[row]].sum() <= self.cap
        )
        self.found.update(
            (tuple(picks[row].tolist()), total[row])
            for row in itertools.islice(feasible, self.count)
        )
        self.found = dict(
            sorted(self.found.items(), key=lambda item: -item[1])[: self.count]
        )
        if len(self.found) == self.count:
            min_total = min(self.found.values())
            tolerance = (
                0
                if self.pool.exact
                else 1e-10 + abs(min_total) * max(1e-12, self.gap / (1 + self.gap))
            )
            self.to_beat = min_total + tolerance
