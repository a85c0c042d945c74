"""Where, when and how long each truck stood still.

A truck's pings fall into groups, each around its first ping, and where a group
ends decides where the next one starts. That chain runs through all pings of a
truck, too many for one task when it pings every second. Each day is therefore
grouped on its own, as if nothing came before it. Days that a group of the day
before reaches into are grouped again from that group's first ping, until no
day's beginning changes. Most trucks leave the group within minutes, and the
groups after that come out as before; a truck that stays put for weeks takes
one group through all its days at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_date
from telemetra.operators.journeys import EARTH_RADIUS_KM

_DAY = ["truck_id", "event_date"]
_PLACE = "struct<started_at:long,latitude:double,longitude:double>"
_GROUPS = f"truck_id string, event_date date, place {_PLACE}, ended_at long, pings long"
_BEGINNINGS = f"truck_id string, event_date date, place {_PLACE}"


def _km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    lat_a, lat_b = math.radians(lat_a), math.radians(lat_b)
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(math.radians(lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(chord)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


_ARROW_PLACE = pa.struct([("started_at", pa.int64()), ("latitude", pa.float64()), ("longitude", pa.float64())])
_ARROW_DAY = [("truck_id", pa.string()), ("event_date", pa.date32()), ("place", _ARROW_PLACE)]


def _group_days(pings: DataFrame, km: float) -> DataFrame:
    """Groups of each truck and day. ``place`` of a day's pings is the group that the day begins in, or NULL."""

    def groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        day = place = ended = None
        count = 0
        for truck, date, at, latitude, longitude, begun in rows:
            if day != (truck, date):
                if count:
                    yield *day, place, ended, count
                day, place, count = (truck, date), begun, 0
            if place is None or _km(place["latitude"], place["longitude"], latitude, longitude) > km:
                if count:
                    yield *day, place, ended, count
                place, count = {"started_at": at, "latitude": latitude, "longitude": longitude}, 0
            ended, count = at, count + 1
        if count:
            yield *day, place, ended, count

    schema = pa.schema([*_ARROW_DAY, ("ended_at", pa.int64()), ("pings", pa.int64())])
    ordered = pings.select(*_DAY, "at", "latitude", "longitude", "place").repartition(*_DAY).sortWithinPartitions(*_DAY, "at")
    return ordered.mapInArrow(lambda batches: _batches(groups(_rows(batches)), schema), _GROUPS)


def _beginnings(days: DataFrame, km: float) -> DataFrame:
    """The group that each day begins in, by what is known of the days before.

    A day that was grouped from another beginning than it now gets hands on
    its last group all the same, unless all its pings are near the new
    beginning. Such a guess is put right once the day has been grouped again.
    """

    def follow(rows: Iterator[tuple]) -> Iterator[tuple]:
        truck = place = None
        for of, date, used, last, south, north, west, east in rows:
            if of != truck:
                truck, place = of, None
            yield truck, date, place
            stays = place is not None and place != used and all(
                _km(place["latitude"], place["longitude"], latitude, longitude) <= km for latitude in (south, north) for longitude in (west, east))
            place = place if stays else last

    ordered = days.select(*_DAY, "used", "last", "south", "north", "west", "east").repartition("truck_id").sortWithinPartitions(*_DAY)
    return ordered.mapInArrow(lambda batches: _batches(follow(_rows(batches)), pa.schema(_ARROW_DAY)), _BEGINNINGS)


def truck_stops(clean: DataFrame, metres: float = 500, minutes: float = 15) -> DataFrame:
    """One row per stop: a group of a truck's pings that lasts ``minutes`` or more.

    A truck's first ping starts a group. Each ping after it joins while it is at
    most ``metres`` from the group's first ping; the first one farther away
    starts the next group. Neither midnight nor a long gap ends a stop. ``clean``
    has one ping per truck_id and event_ts; without pings there are no stops.
    """
    km = metres / 1000
    pings = clean.select("truck_id", utc_date("event_ts").alias("event_date"), F.unix_micros("event_ts").alias("at"), "latitude", "longitude").checkpoint()
    extent = pings.groupBy(*_DAY).agg(F.min("latitude").alias("south"), F.max("latitude").alias("north"),
                                      F.min("longitude").alias("west"), F.max("longitude").alias("east")).checkpoint()
    begun = extent.select(*_DAY, F.lit(None).cast(_PLACE).alias("place"))
    groups = _group_days(pings.withColumn("place", F.lit(None).cast(_PLACE)), km).checkpoint()
    while True:  # each round settles at least one more day of every truck
        last = groups.groupBy(*_DAY).agg(F.max_by("place", "ended_at").alias("last"))
        days = extent.join(begun.withColumnRenamed("place", "used"), _DAY).join(last, _DAY)
        now = _beginnings(days, km).checkpoint()
        changed = now.join(begun.withColumnRenamed("place", "used"), _DAY).where(~F.col("place").eqNullSafe(F.col("used"))).drop("used").checkpoint()
        if changed.isEmpty():
            break
        again = _group_days(pings.join(changed, _DAY), km)
        groups, begun = groups.join(changed, _DAY, "left_anti").unionByName(again).checkpoint(), now
    whole = groups.groupBy("truck_id", "place").agg(F.max("ended_at").alias("ended_at"), F.sum("pings").alias("pings"))
    return whole.where(F.col("ended_at") - F.col("place.started_at") >= int(minutes * 60_000_000)).select(
        "truck_id", F.timestamp_micros("place.started_at").alias("started_at"), F.timestamp_micros("ended_at").alias("ended_at"),
        "place.latitude", "place.longitude", "pings")
