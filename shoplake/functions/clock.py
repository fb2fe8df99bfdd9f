"""Wall-clock arithmetic for look-back windows in a local time zone.

Conversions are done before any subtraction: at a daylight-saving change,
"two local hours ago" differs from "two UTC hours ago, converted".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_to_zone(ts: Column | str, zone: str = NEW_YORK) -> Column:
    """A UTC instant as the wall-clock reading in ``zone`` (timestamp without zone)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def subtract_days(ts: Column | str, days: int) -> Column:
    """The calendar date of ``ts`` minus ``days`` days, as a DATE."""
    return F.date_sub(F.to_date(_col(ts)), days)


def subtract_hours(ts: Column | str, hours: int) -> Column:
    """``ts`` minus a fixed number of hours."""
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(hours))


def lookback_cutoffs(now: Column, zone: str = NEW_YORK) -> dict[str, Column]:
    """The local reading of ``now`` and its two look-backs.

    ``local_now``: wall clock in ``zone``; ``day_cutoff``: midnight starting
    the day before ``local_now``'s date; ``hour_cutoff``: ``local_now`` minus
    two hours, subtracted after conversion.
    """
    local_now = utc_to_zone(now, zone)
    return {
        "local_now": local_now,
        "day_cutoff": subtract_days(local_now, 1).cast("timestamp_ntz"),
        "hour_cutoff": subtract_hours(local_now, 2),
    }
