"""Parsing of payload text into typed values.

Spark's own casts are lenient (they accept ``2026`` or ``12:30:00`` as a
timestamp and ``41.8d`` or hex as a double), so each parser first checks the
text against the accepted layout and only then casts. Everything stays a JVM
expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number with optional sign, fraction and exponent, or the special
# values NaN, Infinity and -Infinity (a leading + is allowed on Infinity).
NUMBER_TEXT = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)$"

# ISO-8601 date-time: date, 'T' or a space, hh:mm:ss with optional fraction,
# then 'Z', a +hh:mm or -hh:mm offset, or nothing (meaning UTC).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_SECONDS_END = 19  # length of a date-time to the second
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_coordinate(text: Column | str) -> Column:
    """Text to DOUBLE after trimming white space; anything else gives NULL."""
    trimmed = F.btrim(_col(text), F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast("double"))


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 text to the UTC instant, to the microsecond; anything else gives NULL.

    Text without a zone is read as UTC whatever the session time zone is.
    Impossible dates and times (30 February, hour 24) give NULL.
    """
    t = _col(text)
    # Searching each text for its zone by a pattern would take longer than all the rest.
    rest = F.substr(t, F.lit(_SECONDS_END + 1))
    has_zone = rest.contains("Z") | rest.contains("+") | rest.contains("-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))
