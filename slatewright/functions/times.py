"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def floor_to_period(micros: Column, period_micros: int) -> Column:
    """Truncate epoch microseconds to the start of their period. Periods are aligned to the epoch."""
    return micros - F.pmod(micros, F.lit(period_micros))


def utc_hour(timestamp: Column) -> Column:
    return F.timestamp_micros(
        floor_to_period(F.unix_micros(timestamp), MICROS_PER_HOUR)
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        (
            floor_to_period(F.unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_DAY
        ).cast("int")
    )
