"""Geofence box: parsing, validation and the point-in-box test."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BOX = "41.80 41.95 -87.75 -87.55"

_DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")


@dataclass(frozen=True)
class Box:
    """Inclusive latitude and longitude bounds; it cannot cross the antimeridian."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if not (self.lat_min < self.lat_max and self.lon_min < self.lon_max):
            raise ValueError("geofence box needs lat_min < lat_max and lon_min < lon_max")

    def contains(self, lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
        return in_box(self, lat, lon)


def box_pieces(text: str) -> list[str]:
    return [p for p in re.split(r"[,\s]+", text.strip()) if p]


def parse_box(text: str | Box) -> Box:
    """Parse 'lat_min lat_max lon_min lon_max', split on spaces or commas.

    Raises ValueError unless there are exactly four decimal numbers with each
    minimum strictly below its maximum.
    """
    if isinstance(text, Box):
        return text
    pieces = box_pieces(text or "")
    if len(pieces) != 4 or not all(_DECIMAL.match(p) for p in pieces):
        raise ValueError(f"geofence box must be four numbers 'lat_min lat_max lon_min lon_max', got {text!r}")
    return Box(*(float(p) for p in pieces))


def in_box(box: Box, lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """True when the point lies in the box, edges included; NULL when a coordinate is NULL."""
    latc = F.col(lat) if isinstance(lat, str) else lat
    lonc = F.col(lon) if isinstance(lon, str) else lon
    return latc.between(F.lit(box.lat_min), F.lit(box.lat_max)) & lonc.between(F.lit(box.lon_min), F.lit(box.lon_max))
