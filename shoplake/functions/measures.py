"""Measures and arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(quantity: Column | str = "Quantity", price: Column | str = "Discounted_Price") -> Column:
    """Quantity times unit price in whole rupees, widened to bigint first so
    large lines cannot overflow; NULL when either side is NULL."""
    return _col(quantity).cast("bigint") * _col(price).cast("bigint")


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero to ``scale`` places (Spark's ``round``)."""
    return F.round(_col(c), scale)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator * 100 / denominator`` as a double; NULL on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days between the dates of two timestamps, ignoring time of day."""
    return F.datediff(_col(end), _col(start))


def coalesce_zero(c: Column | str) -> Column:
    """Replace NULL with 0."""
    return F.coalesce(_col(c), F.lit(0))


def count_exact_yes(c: Column | str) -> Column:
    """Number of rows whose flag is exactly 'Yes' (case and spaces matter)."""
    return F.count_if(_col(c) == F.lit("Yes"))


def sum_if_any(c: Column | str) -> Column:
    """Sum of non-NULL values; NULL when every value is NULL (SQL ``sum``)."""
    return F.sum(_col(c))


def month_text(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp, in the session time zone (UTC)."""
    return F.date_format(_col(ts), "yyyy-MM")
