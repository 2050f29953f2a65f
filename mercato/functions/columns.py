"""Column expressions used across the jobs.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0

# Sums of decimal(12,2) money are published as decimal(22,2).
SUM_MONEY = DecimalType(22, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in days as a double; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_HOUR)


def is_late(delivered: Column | str = "order_delivered_customer_date",
            estimate: Column | str = "order_estimated_delivery_date") -> Column:
    """True when the delivery date exists and is after the promise, else false."""
    d, e = _col(delivered), _col(estimate)
    return F.coalesce(d.isNotNull() & (d > e), F.lit(False))


def late_flag(delivered: Column | str = "order_delivered_customer_date",
              estimate: Column | str = "order_estimated_delivery_date") -> Column:
    """``is_late`` as a 0/1 integer."""
    return is_late(delivered, estimate).cast("int")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields null for a zero or null denominator."""
    return F.try_divide(_col(numerator), F.nullif(_col(denominator), F.lit(0)))


def most_frequent(c: Column | str, fallback: str | None = "unknown") -> Column:
    """Most frequent non-null value, ties to the smallest; ``fallback`` when all null.

    ``mode`` keeps one counter per distinct value of the group in its
    aggregation buffer and merges partial buffers, so a group with very many
    rows but few distinct values stays small and is combined map-side.
    """
    m = F.mode(_col(c), True)
    return F.coalesce(m, F.lit(fallback)) if fallback is not None else m


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month, as ``timestamp_ntz``."""
    return F.trunc(_col(ts), "month").cast("timestamp_ntz")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column as decimal(22,2)."""
    return F.sum(_col(c)).cast(SUM_MONEY)


def weekday_name(ts: Column | str) -> Column:
    """English day name (Monday..Sunday)."""
    return F.date_format(_col(ts), "EEEE")


def mean_as_double(c: Column | str) -> Column:
    return F.avg(_col(c).cast("double"))


def rounded_ratio(total: Column, count: Column) -> Column:
    """``total / count`` of non-negative integers, rounded once, half up, to 2 decimals; null for a zero count."""
    count = F.nullif(count, F.lit(0))
    doubled = 200 * total + count
    # A multiple of the divisor divides without a remainder, so nothing is rounded twice.
    return ((doubled - F.pmod(doubled, 2 * count)) / (2 * count) / 100.0).cast("double")
