"""Reference implementations of the salary models, each fitted on a single list of rows."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np


def fit_polynomial_curve(rows: list[dict], degree: int):
    salaries = [row["salary"] for row in rows]
    points = [row["avg_points"] for row in rows]
    degree = min(degree, len(set(salaries)) - 1)
    if degree == 0:
        return lambda salary: float(np.mean(points))
    polynomial = np.polynomial.Polynomial.fit(salaries, points, degree)
    return lambda salary: float(polynomial(salary))


def tree(rows: list[dict], depth: int = 4):
    """Fit a regression tree using exact rational arithmetic and return its prediction function."""
    stats_by_salary = defaultdict(lambda: [0, Fraction(0)])
    for row in rows:
        stats_by_salary[row["salary"]][0] += 1
        stats_by_salary[row["salary"]][1] += Fraction(repr(row["avg_points"]))
    return _grow(
        sorted((salary, n, total) for salary, (n, total) in stats_by_salary.items()),
        depth,
    )


def _grow(salary_stats: list[tuple], depth: int):
    n = sum(stats[1] for stats in salary_stats)
    total = sum(stats[2] for stats in salary_stats)
    if depth == 0 or len(salary_stats) == 1:
        return lambda salary: float(total / n)
    left_n, left_total, gains = 0, 0, []
    for _, count, points in salary_stats[:-1]:
        left_n = left_n + count
        left_total = left_total + points
        gains.append(left_total**2 / left_n + (total - left_total) ** 2 / (n - left_n))
    split_idx = gains.index(max(gains)) + 1
    threshold = float(
        (
            Fraction(repr(salary_stats[split_idx - 1][0]))
            + Fraction(repr(salary_stats[split_idx][0]))
        )
        / 2
    )
    left = _grow(salary_stats[:split_idx], depth - 1)
    right = _grow(salary_stats[split_idx:], depth - 1)
    return lambda salary: left(salary) if salary <= threshold else right(salary)


MODELS = {
    "linear": lambda rows: fit_polynomial_curve(rows, 1),
    "polynomial": lambda rows: fit_polynomial_curve(rows, 2),
    "decision_tree": tree,
}


def predictions(
    model: str, train_rows: list[dict], test_rows: list[dict] | None = None
) -> dict[float, float]:
    """Fit the model and return its prediction for each salary in ``test_rows`` (default: ``train_rows``)."""
    predict = MODELS[model](train_rows)
    return {
        salary: predict(salary)
        for salary in {row["salary"] for row in test_rows or train_rows}
    }


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))
