"""Typing of landing text. All expressions stay JVM-side and never raise:
text that does not fit becomes NULL (the ANSI-safe ``try_`` forms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing timestamps are written as day-month-year, hours.minutes, in UTC.
LANDING_TIME_FORMAT = "dd-MM-yyyy HH.mm"
LANDING_TIME_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}$"

# Characters removed from price text before reading it: the rupee sign and
# the digit-group commas (Indian grouping such as 1,29,999 included).
PRICE_NOISE = "[₹,]"

# Exact decimal used to read numeric text; wide enough for any price.
_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_landing_timestamp(c: Column | str) -> Column:
    """``dd-MM-yyyy HH.mm`` text to a UTC timestamp; any other text gives NULL.

    The parser is strict: impossible dates (31 February), one-digit fields,
    surrounding spaces and trailing text all fail. Requires the session time
    zone to be UTC (see ``shoplake.session.ensure_utc``).
    """
    text = _col(c)
    return F.when(
        text.rlike(LANDING_TIME_SHAPE), F.try_to_timestamp(text, F.lit(LANDING_TIME_FORMAT))
    )


def parse_decimal_text(c: Column | str, to_type: str = "double") -> Column:
    """Read text as a decimal number (surrounding spaces allowed) and cast.

    Commas, currency signs, ``NaN`` or type suffixes are not numbers here, so
    ``'1,234'`` gives NULL. Exponents such as ``1e3`` are accepted.
    """
    return _col(c).try_cast(_DECIMAL).try_cast(to_type)


def strip_pattern(c: Column | str, pattern: str) -> Column:
    """Remove every match of ``pattern``, leaving a string."""
    return F.regexp_replace(_col(c), pattern, "")


def parse_rupees(c: Column | str) -> Column:
    """Price text to whole rupees, truncated toward zero.

    '₹1,299' -> 1299, '₹1,29,999' -> 129999, '₹12.75' -> 12,
    'n/a', empty or NULL -> NULL.
    """
    return strip_pattern(c, PRICE_NOISE).try_cast(_DECIMAL).try_cast("int")


def parse_pincode(c: Column | str) -> Column:
    """Pin code text to a 32-bit float; '560 001', 'NA' and empty give NULL."""
    return parse_decimal_text(c, "float")


def is_six_digit_pincode(c: Column | str) -> Column:
    """True when the text is exactly six ASCII digits."""
    return _col(c).rlike(r"^[0-9]{6}\z")


def convert(c: Column | str, source: str, target: str) -> Column:
    """A value as another type: text that holds a number ('3.0') fits integers, too; NULL if it cannot be read."""
    if source == "string" and target in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        return parse_decimal_text(c, target)
    return _col(c).try_cast(target)
