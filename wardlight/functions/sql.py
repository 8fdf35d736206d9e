"""SQL-text fragments for the DuckDB reference queries.

Each operator module states what it returns as plain SQL over the raw tables
(registered as views under their own names).  The fragments here spell the
shared rules once: exact whole-day differences, calendar ages, decimal rounding
with halves away from zero, and small code tables as ``VALUES`` lists.
"""

from __future__ import annotations

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def us(ts: str) -> str:
    """Microseconds since the epoch of a timestamp (exact integer arithmetic)."""
    return f"epoch_us({ts})"


def whole_days_sql(later: str, earlier: str) -> str:
    """Whole days of ``later - earlier`` truncated toward zero, as INTEGER."""
    return f"CAST(({us(later)} - {us(earlier)}) // {DAY_US} AS INTEGER)"


def round2_sql(x: str, digits: int = 2) -> str:
    """Decimal rounding with halves away from zero, back to DOUBLE."""
    return f"CAST(round(CAST({x} AS DECIMAL(38, 10)), {digits}) AS DOUBLE)"


def age_sql(at: str, dob: str) -> str:
    """Whole years plus round(leftover whole months / 12, 2), 91.4 at or above 90."""
    years = f"date_part('year', age({at}, {dob}))"
    months = f"date_part('month', age({at}, {dob}))"
    raw = f"({years} + round({months} / 12.0, 2))"
    return f"CAST(CASE WHEN {raw} >= 90 THEN 91.4 ELSE {raw} END AS DOUBLE)"


def values_sql(rows: list[tuple], names: list[str], alias: str = "t") -> str:
    """A ``(VALUES ...) alias(names)`` table of literal rows."""
    def lit(v) -> str:
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("'", "''") + "'"
        return repr(v)
    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    return f"(VALUES {body}) {alias}({', '.join(names)})"


def string_list_sql(words: list[str]) -> str:
    """A DuckDB list literal of strings."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"
