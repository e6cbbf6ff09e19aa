"""Numeric and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero, as decimal arithmetic does."""
    return F.round(c, scale)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """end less start in minutes, fractions kept, as the clock shows them in any session time zone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    passed = end - start

    def part(unit: str, micros: int) -> Column:
        return (F.extract(F.lit(unit), passed) * F.lit(micros).cast("bigint")).cast("bigint")

    micros = (part("DAY", 86_400_000_000) + part("HOUR", 3_600_000_000) + part("MINUTE", 60_000_000)
              + part("SECOND", 1_000_000))
    return micros / F.lit(60_000_000.0)
