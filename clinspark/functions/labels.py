"""Column functions for outcome labels and demographics.

Labels are 0 or 1 and never null: any comparison with a missing time is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinspark import spec as S

MICROS_PER_DAY = 86_400_000_000.0


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 int, null counting as false."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def within(t: Column, start: Column, end: Column) -> Column:
    """``start <= t <= end``, null when any is null."""
    return (t >= start) & (t <= end)


def died_within(start: Column, end: Column, dod: Column, deathtime: Column) -> Column:
    """1 when the date of death or the death time lies in [start, end], both ends included."""
    return flag(within(dod, start, end) | within(deathtime, start, end))


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from start to end (seconds / 86400); null when either is null."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)


def binary_sex(gender: Column) -> Column:
    """1 for exactly 'M', 0 for anything else, null included."""
    return flag(gender.eqNullSafe("M"))


def capped_age(admit: Column, dob: Column, cap: int = S.AGE_CAP) -> Column:
    """Calendar-year difference; at least ``cap`` or at most 0 becomes ``cap``."""
    diff = F.year(admit) - F.year(dob)
    return F.when((diff >= cap) | (diff <= 0), F.lit(cap)).otherwise(diff).cast("int")


def readmitted(days_to_next: Column, days_to_death: Column, has_next: Column,
               horizon_days: float = S.DEFAULT_HORIZON_DAYS) -> Column:
    """Readmission: the next stay starts, or without one death comes, in (0, horizon] days."""
    h = F.lit(float(horizon_days))
    by_stay = (days_to_next > 0) & (days_to_next <= h)
    by_death = ~has_next & (days_to_death > 0) & (days_to_death <= h)
    return flag(by_stay | by_death)
