"""Stops, against a plain walk through each truck's pings."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from telemetra.operators.stops import truck_stops
from telemetra.plans import layers

START = dt.datetime(2026, 11, 1)
COLUMNS = "truck_id string, event_ts timestamp, latitude double, longitude double"


def _km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    x = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(x)))


def _walk(pings):
    trucks, found = defaultdict(list), []
    for truck, at, lat, lon in pings:
        trucks[truck].append((at, lat, lon))
    for truck, seen in trucks.items():
        groups = []
        for ping in sorted(seen):
            if groups and _km(groups[-1][0][1:], ping[1:]) <= 0.5:
                groups[-1].append(ping)
            else:
                groups.append([ping])
        found += [(truck, g[0][0], g[-1][0], *g[0][1:], len(g)) for g in groups if g[-1][0] - g[0][0] >= dt.timedelta(minutes=15)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stops_of_the_fleet(spark, data_root, folder):
    clean = layers.silver(spark, f"{data_root}/{folder}")
    pings = [tuple(r) for r in clean.select("truck_id", "event_ts", "latitude", "longitude").collect()]
    assert sorted(map(tuple, truck_stops(clean).collect())) == _walk(pings)


def test_groups_that_reach_over_midnight(spark):
    """Slow drift, where each day's groups hang on all days before, and weeks in one yard."""
    drift = [("drift", START + dt.timedelta(hours=3 * i), 41.0 + 0.0011 * i, -87.0) for i in range(60)]
    parked = [("parked", START + dt.timedelta(hours=7 * i), 41.0 + 0.001 * (i % 3), -87.0) for i in range(90)]
    edges = [("pole", START + dt.timedelta(hours=i), 89.9999, 60.0 * i) for i in range(30)]
    edges += [("antimeridian", START + dt.timedelta(hours=i), 0.0, 179.999 * (-1) ** i) for i in range(30)]
    rows = drift + parked + edges + [("once", START, 1.0, 1.0), ("", START, 1.0, 1.0), ("", START + dt.timedelta(minutes=15), 1.0, 1.0)]
    got = sorted(map(tuple, truck_stops(spark.createDataFrame(rows, COLUMNS).repartition(7)).collect()))
    assert got == _walk(rows)
    assert [r[-1] for r in got if r[0] in ("parked", "pole", "antimeridian")] == [30, 90, 30]


def test_no_pings(spark):
    assert truck_stops(spark.createDataFrame([], COLUMNS)).count() == 0
