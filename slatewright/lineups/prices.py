"""Fixed-point salaries, so that cap checks inside a task match ``RosterRules.within_cap`` exactly."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from slatewright.functions.numbers import DECIMAL_SCALE, LARGE_VALUE_THRESHOLD


def to_fixed_point(amount: float) -> int:
    """Convert an amount's decimal representation to an integer scaled by ``10**DECIMAL_SCALE``."""
    if abs(amount) >= LARGE_VALUE_THRESHOLD:
        numerator, denominator = float(amount).as_integer_ratio()
        return numerator * 10**DECIMAL_SCALE // denominator
    return int(
        Decimal(repr(float(amount)))
        .scaleb(DECIMAL_SCALE)
        .to_integral_value(ROUND_HALF_UP)
    )


def to_fixed_point_array(salaries: np.ndarray) -> np.ndarray:
    """Apply ``to_fixed_point`` to every salary, returning an object array of Python integers."""
    if np.all(
        (abs(salaries) < LARGE_VALUE_THRESHOLD) & (salaries == np.rint(salaries))
    ):
        return salaries.astype(np.int64).astype(object) * 10**DECIMAL_SCALE
    return np.array([to_fixed_point(salary) for salary in salaries.tolist()], object)
