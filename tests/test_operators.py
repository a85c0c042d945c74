"""Merges, positions, windows, history and reports on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions.geo import parse_box
from telemetra.operators import merge, reports
from telemetra.operators.history import asof_join, scd2_versions
from telemetra.operators.joins import dimension_join
from telemetra.operators.ordering import global_row_number
from telemetra.operators.positions import reflag_geofence, stale_flags
from telemetra.operators.windows import region_window_counts, region_window_counts_multi
from telemetra.plans import dimension, inputs
from telemetra.schemas import TRUCK_ATTRIBUTES

T = dt.datetime


def test_box_validation():
    assert parse_box("41.80, 41.95  -87.75,-87.55").lat_max == 41.95
    for bad in ["41.80 41.95 -87.75", "41.95 41.80 -87.75 -87.55", "41.80 41.80 -87.75 -87.55", "downtown", "",
                "41.8 41.95 -87.75 -87.55 0"]:
        with pytest.raises(ValueError):
            parse_box(bad)


def test_merge_if_newer_never_moves_back(spark):
    target = spark.createDataFrame([("A", T(2026, 1, 1, 10), 1.0, "x"), ("B", T(2026, 1, 1, 10), 2.0, "y")],
                                   "truck_id string, event_ts timestamp, lat double, extra string")
    source = spark.createDataFrame([("A", T(2026, 1, 1, 9), 9.0), ("B", T(2026, 1, 1, 11), 8.0),
                                    ("C", T(2026, 1, 1, 9), 7.0)], "truck_id string, event_ts timestamp, lat double")
    out = merge.merge_if_newer(target, source, ["truck_id"], "event_ts", with_action=True)
    got = {r.truck_id: (r.lat, r.extra, r._action) for r in out.collect()}
    assert got == {"A": (1.0, "x", "keep"), "B": (8.0, "y", "update"), "C": (7.0, None, "insert")}
    counts = merge.merge_counts(out).first()
    assert (counts.inserted, counts.updated) == (1, 1)
    again = merge.merge_if_newer(merge.without_action(out), source, ["truck_id"], "event_ts", with_action=True)
    assert tuple(merge.merge_counts(again).first()) == (0, 0)


def test_merge_if_changed_is_null_safe_and_idempotent(spark):
    now = F.lit(T(2026, 6, 1))
    dim = spark.createDataFrame([("A", None, "r1", T(2026, 1, 1)), ("B", "m", "r1", T(2026, 1, 1)),
                                 ("C", "m", "r1", T(2026, 1, 1))],
                                "truck_id string, make string, region string, updated_at timestamp")
    snap = spark.createDataFrame([("A", None, "r1"), ("B", "m", "r1 "), ("D", "n", "r2")],
                                 "truck_id string, make string, region string")
    out = merge.merge_if_changed(dim, snap, ["truck_id"], ["make", "region"], now, with_action=True)
    got = {r.truck_id: (r.region, r.updated_at, r._action) for r in out.collect()}
    assert got["A"] == ("r1", T(2026, 1, 1), "keep")
    assert got["B"] == ("r1 ", T(2026, 6, 1), "update")
    assert got["C"] == ("r1", T(2026, 1, 1), "keep")
    assert got["D"] == ("r2", T(2026, 6, 1), "insert")
    again = merge.merge_if_changed(merge.without_action(out), snap, ["truck_id"], ["make", "region"], now,
                                   with_action=True)
    assert tuple(merge.merge_counts(again).first()) == (0, 0)


def test_merge_replace_range_counts_and_next_state(spark):
    cols = "k string, w int, v long"
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, 1), ("c", 5, 1)], cols)
    source = spark.createDataFrame([("a", 1, 9), ("d", 2, 9)], cols)
    scope = F.col("w").between(1, 3)
    out = merge.merge_replace_range(target, source, ["k", "w"], scope, with_action=True)
    assert tuple(merge.merge_counts(out, ("update", "insert", "delete")).first()) == (1, 1, 1)
    state = {(r.k, r.w): r.v for r in merge.without_action(out).collect()}
    assert state == {("a", 1): 9, ("d", 2): 9, ("c", 5): 1}


def test_reflag_touches_only_stale_rows(spark):
    rows = spark.createDataFrame([("A", 41.85, -87.65, True, T(2026, 1, 1)), ("B", 41.81, -87.74, True, T(2026, 1, 1)),
                                  ("C", 41.85, -87.65, None, T(2026, 1, 1))],
                                 "truck_id string, latitude double, longitude double, in_geofence boolean, "
                                 "updated_at timestamp")
    box = "41.83 41.90 -87.70 -87.60"
    assert sorted(r.truck_id for r in stale_flags(rows, box).collect()) == ["B", "C"]
    out = {r.truck_id: (r.in_geofence, r.updated_at) for r in reflag_geofence(rows, box, F.lit(T(2026, 2, 1))).collect()}
    assert out == {"A": (True, T(2026, 1, 1)), "B": (False, T(2026, 2, 1)), "C": (True, T(2026, 2, 1))}


def test_region_windows_boundaries_unknown_and_distinct(spark):
    pings = spark.createDataFrame([
        ("A", T(2026, 1, 1, 0, 4, 59)), ("A", T(2026, 1, 1, 0, 5, 0)), ("A", T(2026, 1, 1, 0, 6, 0)),
        ("B", T(2026, 1, 1, 0, 7, 0)), ("Z", T(2026, 1, 1, 0, 7, 0)), ("N", T(2026, 1, 1, 0, 7, 0)),
    ], "truck_id string, event_ts timestamp")
    dim = spark.createDataFrame([("A", "east"), ("B", "east"), ("N", None)], "truck_id string, region string")
    got = {(r.window_start.minute, r.region): (r.pings, r.trucks)
           for r in region_window_counts(pings, dim, 5).collect()}
    assert got == {(0, "east"): (1, 1), (5, "east"): (3, 2), (5, "unknown"): (2, 2)}
    multi = region_window_counts_multi(pings, dim, [5, 10])
    for m in (5, 10):
        one = region_window_counts(pings, dim, m).collect()
        assert sorted(map(tuple, multi.where(F.col("window_minutes") == m).collect())) == sorted(map(tuple, one))


def test_several_window_sizes_are_each_grouped_by_themselves(spark):
    start = dt.datetime(2026, 11, 1, 12)
    rows = [(truck, start + dt.timedelta(minutes=m)) for truck, minutes in (("A", (0, 1, 7, 59)), ("B", (7, 60)), ("C", (12,))) for m in minutes]
    pings = spark.createDataFrame(rows, "truck_id string, event_ts timestamp")
    dim = spark.createDataFrame([("A", "North"), ("B", "North")], "truck_id string, region string")
    counts = region_window_counts_multi(pings, dim, [5, 10, 60])
    alone = region_window_counts(pings, dim, 5).union(region_window_counts(pings, dim, 10)).union(region_window_counts(pings, dim, 60))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, alone.collect()))
    # A row for each size would make a task hold the trucks of all sizes at once.
    assert "explode" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_window_reconciliation_groups_each_size_by_itself(spark):
    start = dt.datetime(2026, 11, 1, 12)
    pings = spark.createDataFrame([("A", start), ("A", start + dt.timedelta(minutes=7)), ("B", start)], "truck_id string, event_ts timestamp")
    dim = spark.createDataFrame([("A", "North")], "truck_id string, region string")
    found = reports.window_reconciliation(region_window_counts_multi(pings, dim, [5, 10, 60]), pings)
    assert sorted(map(tuple, found.collect())) == [(5, 3, 3, 3), (10, 2, 3, 3), (60, 2, 3, 3)]
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_scd2_and_asof(spark):
    at = F.lit(T(2026, 11, 2))
    dim = spark.createDataFrame([("A", "r1", T(2026, 1, 1)), ("B", "r1", T(2026, 1, 1)), ("C", "r1", T(2026, 1, 1))],
                                "truck_id string, region string, updated_at timestamp")
    snap = spark.createDataFrame([("A", "r2"), ("B", "r1"), ("D", "r3")], "truck_id string, region string")
    versions = scd2_versions(dim, snap, "truck_id", ["region"], at)
    got = sorted((r.truck_id, r.region, r.valid_from, r.valid_to, r.is_current) for r in versions.collect())
    assert got == [("A", "r1", T(2026, 1, 1), T(2026, 11, 2), False), ("A", "r2", T(2026, 11, 2), None, True),
                   ("B", "r1", T(2026, 1, 1), None, True), ("C", "r1", T(2026, 1, 1), None, True),
                   ("D", "r3", T(2026, 11, 2), None, True)]
    pings = spark.createDataFrame([("A", T(2026, 11, 1)), ("A", T(2026, 11, 2)), ("D", T(2026, 11, 1)),
                                   ("X", T(2026, 11, 1))], "truck_id string, event_ts timestamp")
    located = sorted((r.truck_id, r.event_ts, r.region) for r in
                     asof_join(pings, versions, "truck_id", "event_ts", ["region"]).collect())
    assert located == [("A", T(2026, 11, 1), "r1"), ("A", T(2026, 11, 2), "r2"), ("D", T(2026, 11, 1), None),
                       ("X", T(2026, 11, 1), None)]


def test_dimension_join_splits_hot_keys_when_not_broadcast(spark):
    facts = spark.createDataFrame([("H",)] * 50 + [("a",), ("b",), (None,)], "truck_id string")
    dim = spark.createDataFrame([("H", "r1"), ("a", "r2")], "truck_id string, region string")
    joined = dimension_join(facts, dim, "truck_id", "left", max_broadcast_rows=1, hot_share=0.2)
    got = sorted(((r.truck_id or ""), r.region or "") for r in joined.collect())
    assert len(got) == 53 and got.count(("H", "r1")) == 50 and ("b", "") in got and ("", "") in got


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(7)
    numbered = global_row_number(df, [F.col("v")], "pos").collect()
    assert sorted((r.pos, r.v) for r in numbered) == [(i + 1, i) for i in range(1000)]


def test_quarantine_rate_rounding_and_empty(spark):
    rows = [("a", 1, None), ("a", 2, None), ("a", 2, None), ("a", None, "unparseable event_ts")]  # one repeated ping
    classified = spark.createDataFrame(rows, "truck_id string, ts int, reason string")
    row = reports.quarantine_rate(classified).first()
    assert (row.clean, row.quarantined, str(row.quarantine_pct)) == (2, 1, "33.3")
    empty = reports.quarantine_rate(classified.limit(0)).first()
    assert (empty.clean, empty.quarantined) == (0, 0)
    assert empty.quarantine_pct is None


def test_active_window_size_tie_prefers_smaller(spark):
    w = spark.createDataFrame([(5, T(2026, 1, 1)), (10, T(2026, 1, 1)), (60, T(2025, 1, 1))],
                              "window_minutes int, updated_at timestamp")
    assert reports.active_window_size(w).first()[0] == 5


def test_conform_to_schema_fails_on_null_required(spark):
    df = spark.createDataFrame([(None, T(2026, 1, 1), 1.0, 2.0)],
                               "truck_id string, event_ts timestamp, latitude double, longitude double")
    with pytest.raises(Exception):
        schemas.conform_to_schema(df, schemas.SILVER_PINGS).collect()
    ok = schemas.conform_to_schema(df.fillna({"truck_id": "A"}).withColumn("junk", F.lit(1)), schemas.SILVER_PINGS)
    assert ok.columns == [f.name for f in schemas.SILVER_PINGS.fields]
    flagged = schemas.conform_to_schema(spark.createDataFrame([("A", True)], "truck_id string, in_geofence boolean"),
                                        schemas.GOLD_TRUCK_POSITION)
    assert "comment" in flagged.schema["in_geofence"].metadata
    assert ok.first()._processed_at is None


def test_add_column_backfill_is_idempotent(spark):
    from pyspark.sql import types as Ty
    df = spark.createDataFrame([("A", 41.85, -87.65), ("B", 10.0, 10.0)], "truck_id string, latitude double, longitude double")
    fill = parse_box("41.80 41.95 -87.75 -87.55").contains()
    once = schemas.add_column_backfill(df, "in_geofence", fill, Ty.BooleanType())
    twice = schemas.add_column_backfill(once.withColumn("in_geofence", F.when(F.col("truck_id") == "B", True)
                                                        .otherwise(F.col("in_geofence"))), "in_geofence", fill)
    assert {r.truck_id: r.in_geofence for r in once.collect()} == {"A": True, "B": False}
    assert {r.truck_id: r.in_geofence for r in twice.collect()} == {"A": True, "B": True}


def test_dimension_upsert_is_stored(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    stored = dimension.upsert_truck_details(spark, tables_dir)
    assert all("truck_details-" in f for f in stored.inputFiles())
    want = merge.merge_if_changed(inputs.truck_details(spark, tables_dir), inputs.truck_roster(spark, tables_dir), ["truck_id"], TRUCK_ATTRIBUTES)
    columns = ["truck_id", *TRUCK_ATTRIBUTES]
    assert stored.count() == want.count()
    assert stored.select(columns).exceptAll(want.select(columns)).count() == 0
