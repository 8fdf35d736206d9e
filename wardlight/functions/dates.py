"""Calendar arithmetic as Spark column expressions.

``whole_days`` truncates a time difference toward zero (-1.5 days is -1).
``calendar_months`` counts whole calendar months between two timestamps the way
an age is stated: a month only counts once its day of month and time of day are
reached, so 31 January to 28 February is zero whole months.  Spark's
``months_between`` treats two month-ends as a whole month and is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days of ``later - earlier`` truncated toward zero, as int; null if either is null."""
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier))


def time_of_day(ts: str | Column) -> Column:
    """Interval from midnight of the same day to ``ts`` (no time zone involved)."""
    t = _col(ts)
    return t - F.to_timestamp_ntz(F.to_date(t))


def _before_in_month(a: Column, b: Column) -> Column:
    """True when the (day of month, time of day) of ``a`` falls before that of ``b``."""
    da, db = F.dayofmonth(a), F.dayofmonth(b)
    return (da < db) | ((da == db) & (time_of_day(a) < time_of_day(b)))


def calendar_months(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``."""
    a, b = _col(later), _col(earlier)
    months = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    return months - F.when(_before_in_month(a, b), 1).otherwise(0)


def calendar_years(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar years from ``earlier`` to ``later`` (one less before the anniversary)."""
    return F.floor(calendar_months(later, earlier) / 12).cast("int")


def age_years_fraction(at: str | Column, dob: str | Column, cap_from: float = 90.0,
                       cap_value: float = 91.4) -> Column:
    """Age as whole years plus round(leftover whole months / 12, 2).

    Ages at or above ``cap_from`` become ``cap_value``: records shift very old
    birth dates by centuries, so the true age is unknown beyond that point.
    """
    months = calendar_months(at, dob)
    years = F.floor(months / 12)
    age = years + F.round((months - years * 12) / 12.0, 2)
    return F.when(age >= cap_from, F.lit(cap_value)).otherwise(age).cast("double")
