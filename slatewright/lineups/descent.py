"""The initial descent of ``search``, vectorized across the pools of a task.

With round salaries the search's upper bound is exact, so extending the partial lineups with the highest bounds slot
by slot finds the best lineups. A single pool's arrays are so small that NumPy call overhead dominates; batching pools
amortizes it. Results match ``Pool.best``, including how ties are broken.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slatewright.functions.numbers import LARGE_VALUE_THRESHOLD
from slatewright.lineups.search import FIRST_GRID_CELLS, Shape

# Limit on (pools in a batch) x (candidates in their largest slot) x (salary grid steps up to the cap).
MAX_BATCH_CELLS = 500_000


def solve_by_descent(
    pools: Sequence[tuple], shapes: Sequence[Shape], cap: float, count: int, gap: float
) -> dict[int, list]:
    """Return the best lineups, keyed by pool index, for the ``pools`` (slots, salaries, scores) one descent solves."""
    pools_by_step = defaultdict(list)
    solved = {}
    buffers = {}
    for pool_idx, (slot, salary, score) in enumerate(pools):
        if step := _salary_grid_step(salary, score, cap):
            n_cells = int(
                np.bincount(slot - slot.min()).max() * max(cap // step + 1, count)
            )
            if n_cells <= MAX_BATCH_CELLS:
                pools_by_step[step].append((n_cells, pool_idx))
    for step, pending in pools_by_step.items():
        pending.sort()
        while pending:
            batch_indices = [
                pending.pop()[1]
                for _ in range(min(MAX_BATCH_CELLS // pending[-1][0], len(pending)))
            ]
            results = _PoolBatch(
                [pools[pool_idx] for pool_idx in batch_indices],
                shapes,
                cap,
                step,
                buffers,
            ).best(count, gap)
            solved.update((batch_indices[row], lineups) for row, lineups in results)
    return solved


def _salary_grid_step(salary: np.ndarray, score: np.ndarray, cap: float) -> int:
    """Return the GCD of the affordable salaries, or 0 if the grid would be too fine or a value is out of range."""
    prices = salary[~(salary > cap)]
    if not (
        len(prices)
        and prices.min() >= 0
        and cap < LARGE_VALUE_THRESHOLD
        and score.dtype == float
        and abs(score).max() < LARGE_VALUE_THRESHOLD
    ):
        return 0
    int_prices = prices.astype(np.int64)
    step = int(np.gcd.reduce(int_prices))
    return (
        step if cap <= step * FIRST_GRID_CELLS and (int_prices == prices).all() else 0
    )


class _PoolBatch:
    """Per-slot candidate matrices with one row per pool, padded with -inf scores. Salaries are in units of ``step``.

    The DP tables are stored in ``buffers``, which the next batch reuses because first access to new memory is slow.
    """

    def __init__(
        self,
        pools: Sequence[tuple],
        shapes: Sequence[Shape],
        cap: float,
        step: int,
        buffers: dict,
    ):
        slot, salary, score = map(np.concatenate, zip(*pools))
        sizes = np.array([len(pool[0]) for pool in pools])
        cap_steps = int(cap // step)
        self.rows = np.arange(len(pools))[:, None]
        self.buffers = buffers
        pool_ids = self.rows.repeat(sizes)
        offsets = sizes.cumsum() - sizes
        self.index = {}
        self.score = {}
        extra_cost = {}
        min_cost = {}
        for code in set().union(*shapes):
            members = np.flatnonzero(slot == code)
            counts = np.bincount(pool_ids[members], minlength=len(pools))
            is_valid = np.arange(max(counts.max(), 1)) < counts[:, None]
            indices = np.zeros(is_valid.shape, np.intp)
            indices[is_valid] = members
            cost = np.where(
                is_valid & (salary[indices] <= cap),
                salary[indices] / step,
                cap_steps + 1,
            ).astype(np.intp)
            min_cost[code] = cost.min(axis=1, keepdims=True)
            extra_cost[code] = cost - min_cost[code]
            self.index[code], self.score[code] = indices - offsets[:, None], np.where(
                is_valid, score[indices], -np.inf
            )
        self.budgets = {
            shape: cap_steps - sum(min_cost[code] for code in shape) for shape in shapes
        }
        self.cells = max(budget.max(initial=0) for budget in self.budgets.values()) + 1
        self.extra = {
            code: np.minimum(costs, self.cells) * np.isfinite(self.score[code])
            for code, costs in extra_cost.items()
        }
        # The first ``reach`` columns of a table are padding for negative budgets; the rest cover budgets from 0 up.
        self.reach = max(costs.max(initial=1) for costs in self.extra.values())
        self.after_repeat = {
            s[i:] for s in shapes for i in range(1, len(s)) if s[i - 1] == s[i]
        }
        self.tables = {(): np.full((1, len(pools), self.reach + self.cells), -np.inf)}
        self.tables[()][:, :, self.reach :] = 0

    def best(self, count: int, gap: float) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the row index and best lineups of each pool where no pruned partial lineup can beat them."""
        bounds, picks, totals, pruned_bounds = map(
            np.array, zip(*(self._descend(shape, count) for shape in self.budgets))
        )
        rows = self.rows[:, 0]
        threshold = np.full(self.rows.shape, -np.inf)
        best_picks, best_totals, is_solved = (
            picks[0],
            np.full(totals[0].shape, -np.inf),
            np.ones(len(rows), bool),
        )
        for shape_idx in (-bounds).argsort(axis=0, kind="stable"):
            best_totals = np.hstack(
                [
                    best_totals,
                    np.where(
                        totals[shape_idx, rows] > threshold,
                        totals[shape_idx, rows],
                        -np.inf,
                    ),
                ]
            )
            top_k = self.rows, (-best_totals).argsort(kind="stable")[:, :count]
            best_picks, best_totals = (
                np.hstack([best_picks, picks[shape_idx, rows]])[top_k],
                best_totals[top_k],
            )
            kth_total = best_totals[:, -1:]
            threshold = kth_total + (
                1e-10
                + abs(np.nan_to_num(kth_total, neginf=0)) * max(1e-12, gap / (1 + gap))
            )
            is_solved &= pruned_bounds[shape_idx, rows] <= threshold[:, 0]
        return (
            (row, best_picks[row, best_totals[row] > -np.inf].tolist())
            for row in rows[is_solved].tolist()
        )

    def _descend(self, shape: Shape, count: int) -> tuple[np.ndarray, ...]:
        """Return, per pool, the shape's upper bound, its best lineups' picks and totals, and the highest pruned bound."""
        total = np.full((len(self.rows), count), -np.inf)
        total[:, 0] = 0
        budget = self.budgets[shape].repeat(count, axis=1)
        picks = np.zeros((*total.shape, len(shape)), np.intp)
        child, max_bounds, pruned_bounds = None, [], []
        for depth, code in enumerate(shape):
            remaining_slots = shape[depth + 1 :]
            members = np.arange(self.score[code].shape[1])
            total = total[..., None] + self.score[code][:, None]
            budget = budget[..., None] - self.extra[code][:, None]
            n_allowed = members if remaining_slots[:1] == (code,) else -1
            bound = (
                total
                + self._table(remaining_slots)[
                    n_allowed, self.rows[..., None], np.maximum(budget + self.reach, 0)
                ]
            )
            if depth and shape[depth - 1] == code:
                bound[members >= child[..., None]] = -np.inf
            bound, order = bound.reshape(len(bound), -1), np.empty(
                (len(bound), count), np.intp
            )
            max_bounds.append(bound.max(axis=1))
            is_feasible = np.empty(order.shape, bool)
            for rank in range(count):
                best_idx = self.rows[:, 0], bound.argmax(axis=1)
                order[:, rank], is_feasible[:, rank], bound[best_idx] = (
                    best_idx[1],
                    bound[best_idx] > -np.inf,
                    -np.inf,
                )
            pruned_bounds.append(bound.max(axis=1))
            parent, child = np.divmod(order, len(members))
            total = np.where(is_feasible, total[self.rows, parent, child], -np.inf)
            budget = budget[self.rows, parent, child]
            picks = picks[self.rows, parent]
            picks[..., depth] = self.index[code][self.rows, child]
        return max_bounds[0], picks, total, np.max(pruned_bounds, axis=0)

    def _table(self, slots: Shape) -> np.ndarray:
        """Return the DP table of the maximum score ``slots`` can add.

        It is indexed by the number of candidates available to the first slot, then by pool, then by budget.
        """
        if slots not in self.tables:
            starts = self.reach - self.extra[slots[0]].T
            scores = self.score[slots[0]].T[..., None]
            shifted = sliding_window_view(self._table(slots[1:]), self.cells, axis=2)
            keep_all_rows = slots in self.after_repeat
            is_repeated = slots[1:2] == slots[:1]
            pool_ids = self.rows[:, 0]
            dims = (
                len(scores) * keep_all_rows + 1,
                len(pool_ids),
                self.reach + self.cells,
            )
            if len(self.buffers.get(slots, ())) < math.prod(dims):
                self.buffers[slots] = np.empty(math.prod(dims))
            padded = self.tables[slots] = self.buffers[slots][
                : math.prod(dims)
            ].reshape(dims)
            padded[0] = padded[:, :, : self.reach] = -np.inf
            table = padded[:, :, self.reach :]
            for row, (start, score) in enumerate(zip(starts, scores)):
                with_candidate = shifted[row if is_repeated else -1][pool_ids, start]
                with_candidate += score
                np.maximum(
                    table[row if keep_all_rows else 0],
                    with_candidate,
                    out=table[row + 1 if keep_all_rows else 0],
                )
        return self.tables[slots]
