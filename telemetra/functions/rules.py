"""Ordered validation rules: the first rule a row fails is its reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons, in the order the rules are checked.
MISSING_TRUCK_ID = "missing truck_id"
UNPARSEABLE_EVENT_TS = "unparseable event_ts"
MISSING_COORDINATES = "missing coordinates"
OUT_OF_RANGE = "coordinates out of range"


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """A column holding the name of the first rule whose failure test is true, else NULL.

    ``rules`` pairs a reason with a boolean Column that is true when the row
    fails. Later rules are only reached by rows that passed earlier ones.
    """
    if not rules:
        return F.lit(None).cast("string")
    reason, failed = rules[0]
    expr = F.when(failed, F.lit(reason))
    for reason, failed in rules[1:]:
        expr = expr.when(failed, F.lit(reason))
    return expr


def ping_rules(
    truck_id: str = "truck_id", ts: str = "ts", lat: str = "lat", lon: str = "lon"
) -> list[tuple[str, Column]]:
    """The four ping rules over the raw id and the parsed time and coordinates.

    An empty truck id passes. NaN and the infinities parse but are out of range.
    """
    latc, lonc = F.col(lat), F.col(lon)
    return [
        (MISSING_TRUCK_ID, F.col(truck_id).isNull()),
        (UNPARSEABLE_EVENT_TS, F.col(ts).isNull()),
        (MISSING_COORDINATES, latc.isNull() | lonc.isNull()),
        (OUT_OF_RANGE, ~(latc.between(-90.0, 90.0) & lonc.between(-180.0, 180.0))),
    ]


PING_RULES = (MISSING_TRUCK_ID, UNPARSEABLE_EVENT_TS, MISSING_COORDINATES, OUT_OF_RANGE)
