"""Time arithmetic that does not depend on the session time zone.

Epoch microseconds are zone-free, so dates, hours and window starts computed
from them are UTC calendar values wherever the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, minutes: int) -> Column:
    """Start of the half-open tumbling window of ``minutes`` holding ``ts``, aligned to the Unix epoch."""
    size = minutes * _MICROS_PER_MINUTE
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def window_end(start: Column | str, minutes: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(minutes * _MICROS_PER_MINUTE))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a DOUBLE, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def local_wall_clock(ts: Column | str, tz: str = "America/New_York") -> Column:
    """The wall-clock time in ``tz`` of a UTC instant, daylight saving applied.

    Meant for a UTC session: the result displays as the local date and time.
    When daylight saving ends, two instants an hour apart share one label.
    """
    return F.from_utc_timestamp(_col(ts), tz)
