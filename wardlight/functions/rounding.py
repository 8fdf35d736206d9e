"""Exact rounded means that do not depend on how rows are partitioned.

A mean taken in floating point depends on the order of summation, so on a
cluster the same data can round a true half (e.g. a mean of exactly 12.935)
either way from one run to the next.  Measured values carry at most a few
decimals, so they are summed as whole millionths in a 64-bit integer (exact and
associative), and the quotient is rounded to hundredths, halves away from zero,
in integer arithmetic.  The result is the decimal mean rounded exactly as
``ROUND(avg::numeric, 2)`` would round it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000


def micro_units(value: Column) -> Column:
    """The value in whole millionths (exact for values with up to six decimals)."""
    return F.round(value * MICRO).cast("long")


def rounded_mean(total_micro: str, count: str, digits: int = 2) -> Column:
    """round(total / count, digits), halves away from zero, from an exact sum of millionths.

    ``total_micro`` and ``count`` name the aggregated sum and count columns; a zero
    count (null sum) gives null.
    """
    step = MICRO // 10 ** digits
    den = f"(2 * {count} * {step})"
    q = f"(2 * abs({total_micro}) + {count} * {step}) div {den}"
    return F.expr(f"CAST(signum({total_micro}) * ({q}) AS DOUBLE) / {10 ** digits}")
