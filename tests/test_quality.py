"""Parsing, validation, the quarantine split and duplicate removal on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.functions.parsing import parse_coordinate, parse_event_time
from telemetra.operators import quality
from telemetra.schemas import BRONZE_PINGS

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def raw_rows(spark, rows):
    """Rows of (truck_id, latitude, longitude, event_ts, _source_file, _ingested_at)."""
    full = [(t, la, lo, ts, None, f, ing) for (t, la, lo, ts, f, ing) in rows]
    return spark.createDataFrame(full, BRONZE_PINGS)


@pytest.mark.parametrize("text,expected", [
    ("41.8", 41.8), (" 41.8 ", 41.8), ("\t41.8\n", 41.8), ("4.1e1", 41.0), ("-87.5", -87.5),
    ("NaN", float("nan")), ("Infinity", float("inf")), ("-Infinity", float("-inf")),
    ("", None), ("41,8", None), ("north", None), ("n/a", None), (None, None), ("41.8d", None), ("0x1p3", None),
    (" None ", None),
])
def test_parse_coordinate(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_coordinate("v")).first()[0]
    if expected is None:
        assert got is None
    elif expected != expected:
        assert got != got
    else:
        assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-11-01T12:00:00.123456Z", dt.datetime(2026, 11, 1, 12, 0, 0, 123456)),
    ("2026-11-01T12:00:00+00:00", T0),
    ("2026-11-01T07:00:00-05:00", T0),
    ("2026-11-01T14:00:00+02:00", T0),
    ("2026-11-01 12:00:00", T0),
    ("2026-11-01T12:00:00", T0),
    ("2026-02-30 00:00:00", None),
    ("2026-11-01T24:00:00Z", None),
    ("1704067200", None), ("2026", None), ("12:30:00", None), ("2026-11-01", None),
    ("21/10/2026 13:04", None), ("not-a-time", None), ("NaT", None), ("", None), (None, None),
])
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_event_time("v")).first()[0]
    assert got == expected


def test_parse_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2026-11-01 12:00:00",)], "v string").select(
            F.unix_micros(parse_event_time("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_reject_reason_order_and_edges(spark):
    ok_ts = "2026-11-01T12:00:00Z"
    rows = [
        (None, None, "-87.6", "bad", "f1", T0),          # several failures: the first wins
        ("", "41.8", "-87.6", ok_ts, "f1", T0),          # empty id is an id
        ("A", "41.8", "-87.6", None, "f1", T0),
        ("A", "41.8", "-87.6", "2026-02-30 00:00:00", "f1", T0),
        ("A", None, "-87.6", ok_ts, "f1", T0),
        ("A", "41,8", "-87.6", ok_ts, "f1", T0),
        ("A", "90.000001", "-87.6", ok_ts, "f1", T0),
        ("A", "NaN", "-87.6", ok_ts, "f1", T0),
        ("A", "41.8", "Infinity", ok_ts, "f1", T0),
        ("A", "90", "-180", ok_ts, "f1", T0),            # edges are inside
        ("A", " 41.8 ", "1e1", ok_ts, "f1", T0),
    ]
    reasons = [r["reason"] for r in quality.classify(raw_rows(spark, rows)).select("reason").collect()]
    assert reasons == [
        "missing truck_id", None, "unparseable event_ts", "unparseable event_ts", "missing coordinates",
        "missing coordinates", "coordinates out of range", "coordinates out of range",
        "coordinates out of range", None, None,
    ]


def test_split_keeps_every_copy_and_conserves_rows(spark):
    rows = [("A", None, "-87.6", "2026-11-01T12:00:00Z", "f1", T0)] * 2 + \
           [("A", "41.8", "-87.6", "2026-11-01T12:00:00Z", "f1", T0)] * 3
    valid, rejected = quality.split_quarantine(raw_rows(spark, rows))
    assert valid.count() == 3 and rejected.count() == 2


def test_clean_pings_dedups_on_parsed_instant_with_fixed_survivor(spark):
    late = T0 + dt.timedelta(hours=1)
    rows = [
        ("A", "41.9", "-87.6", "2026-11-01T14:00:00+02:00", "f2", T0),
        ("A", "41.8", "-87.6", "2026-11-01T12:00:00Z", "f3", T0),
        ("A", "41.7", "-87.6", "2026-11-01 12:00:00", "f1", late),   # later ingest loses despite lower file
        ("A", None, "-87.6", "2026-11-01T12:00:00Z", "f0", T0),       # a reject never hides a valid row
        ("a", "41.8", "-87.6", "2026-11-01T12:00:00Z", "f1", T0),     # case matters
    ]
    clean = quality.clean_pings(raw_rows(spark, rows)).orderBy("truck_id").collect()
    assert [(r.truck_id, r.latitude, r._source_file) for r in clean] == [("A", 41.9, "f2"), ("a", 41.8, "f1")]


def test_dedup_in_batch_uses_file_then_coordinates(spark):
    rows = [("A", "41.9", "-87.6", "2026-11-01T12:00:00Z", "f1", T0),
            ("A", "41.8", "-87.5", "2026-11-01T12:00:00Z", "f1", T0),
            ("A", "41.8", "-87.6", "2026-11-01T12:00:00Z", "f1", T0),
            ("A", "40.0", "-87.6", "2026-11-01T12:00:00Z", "f2", T0)]
    deduped = quality.dedup_by_key(quality.valid_rows(quality.classify(raw_rows(spark, rows)))).collect()
    assert [(r.latitude, r.longitude) for r in deduped] == [(41.8, -87.6)]


def test_percentages_are_rounded_once(spark):
    from telemetra.operators.reports import percent

    rows = [(1000, 2_000_001), (1000, 2_000_000), (1, 3), (0, 5), (5, 5), (0, 0)]
    got = spark.createDataFrame(rows, "part long, whole long").select(percent(F.col("part"), F.col("whole"))).collect()
    assert [None if r[0] is None else str(r[0]) for r in got] == ["0.0", "0.1", "33.3", "0.0", "100.0", None]


def test_each_text_is_trimmed_and_its_zone_found_without_a_search(spark):
    want = {  # odd spellings made up for the test
        "2026-11-05T10:00:00": 1, "2026-11-05 10:00:00.25": 1, "2026-11-05T10:00:00Z": 1, "2026-11-05T12:00:00.000001+02:00": 1,
        "2026-11-05T10:00:00.123456-05:00": 1, "2026-11-05T10:00:00.Z": 0, "2026-11-05T10:00:00+2": 0, "2026-11-05": 0, "": 0}
    times = spark.createDataFrame([(t,) for t in want], "t string").select("t", parse_event_time("t").isNotNull().cast("int").alias("ok"))
    assert {r.t: r.ok for r in times.collect()} == want
    numbers = spark.createDataFrame([(" \t41.5\r\n",), ("\x0b-7\f",), ("4 1",), ("\u00a05",), (" ",)], "n string").select(parse_coordinate("n").alias("n"))
    assert [r.n for r in numbers.collect()] == [41.5, -7.0, None, None, None]
    plan = numbers._jdf.queryExecution().optimizedPlan().toString() + times._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and plan.count("RLIKE") <= 2
