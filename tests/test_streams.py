"""The streaming jobs on small hand-built batches: restarts, replays, late data and size switches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.schemas import BRONZE_PINGS
from telemetra.session import new_work_dir
from telemetra.sources import tables
from telemetra.sources.promotion import promote_field, read_raw, with_promoted
from telemetra.streaming.clean import read_quarantine, read_silver, redrive_quarantine, run_clean_stream, silver_stream
from telemetra.streaming.history import read_position_log, read_silence_alerts, run_position_log, run_silence_alerts
from telemetra.streaming.layout import SILVER_STORED, FleetLayout

T = dt.datetime


def append_raw(spark, layout, batch, rows):
    full = [(t, la, lo, ts, None, f, ing) for (t, la, lo, ts, f, ing) in rows]
    tables.append_once(spark.createDataFrame(full, BRONZE_PINGS), layout.bronze, "test", batch)


def clean(spark, layout, name="silver", on_stage=None):
    bronze = tables.stream_table(spark, layout.bronze, BRONZE_PINGS, batched=True)
    run_clean_stream(spark, bronze, layout.silver, layout.quarantine, layout.checkpoint(name), name, on_stage)


BATCH1 = [
    ("A", "41.85", "-87.65", "2026-11-01T12:00:00Z", "f1", T(2026, 11, 1, 13)),
    ("A", "41.85", "-87.65", "2026-11-01T12:00:00Z", "f1", T(2026, 11, 1, 13)),   # exact repeat
    ("B", None, "-87.65", "2026-11-01T12:00:00Z", "f1", T(2026, 11, 1, 13)),      # reject
    ("B", "41.86", "-87.60", "2026-11-01T12:03:00Z", "f1", T(2026, 11, 1, 13)),
]
BATCH2 = [
    ("A", "40.00", "-80.00", "2026-11-01T07:00:00-05:00", "f2", T(2026, 11, 2, 1)),  # stored key, other coordinates
    ("A", "41.90", "-87.70", "2026-11-01T11:00:00Z", "f2", T(2026, 11, 2, 1)),       # late ping, earlier than stored
    ("B", None, "-87.65", "2026-11-01T12:00:00Z", "f2", T(2026, 11, 2, 1)),          # redelivered reject
    ("C", "41.80", "-87.75", "2026-11-02T00:00:00Z", "f2", T(2026, 11, 2, 1)),
]


@pytest.fixture
def layout(spark):
    return FleetLayout(new_work_dir(spark, "test"))


def test_clean_stream_first_stored_wins_and_rerun_adds_nothing(spark, layout):
    append_raw(spark, layout, 0, BATCH1)
    clean(spark, layout)
    append_raw(spark, layout, 1, BATCH2)
    clean(spark, layout)
    clean(spark, layout)  # nothing new
    silver = {(r.truck_id, r.event_ts): (r.latitude, r._source_file) for r in read_silver(spark, layout.silver).collect()}
    assert silver == {("A", T(2026, 11, 1, 12)): (41.85, "f1"), ("B", T(2026, 11, 1, 12, 3)): (41.86, "f1"),
                      ("A", T(2026, 11, 1, 11)): (41.9, "f2"), ("C", T(2026, 11, 2)): (41.8, "f2")}
    assert read_quarantine(spark, layout.quarantine).count() == 2
    stored_dates = tables.scan_table(spark, layout.silver, SILVER_STORED)
    assert {r.event_date.isoformat() for r in stored_dates.select("event_date").distinct().collect()} == \
        {"2026-11-01", "2026-11-02"}


def test_stop_between_writes_then_resume(spark, layout):
    append_raw(spark, layout, 0, BATCH1 + BATCH2)

    def stop(stage, batch_id):
        if stage == "quarantined":
            raise RuntimeError("stop for the test")

    with pytest.raises(Exception):
        clean(spark, layout, on_stage=stop)
    assert read_quarantine(spark, layout.quarantine).count() == 2
    assert read_silver(spark, layout.silver).count() == 0
    clean(spark, layout)
    assert read_quarantine(spark, layout.quarantine).count() == 2
    assert read_silver(spark, layout.silver).count() == 4


def test_replay_under_new_name_requarantines_only(spark, layout):
    append_raw(spark, layout, 0, BATCH1 + BATCH2)
    clean(spark, layout, "silver")
    before = sorted(map(tuple, read_silver(spark, layout.silver).drop("_processed_at").collect()))
    clean(spark, layout, "silver_replay")
    after = sorted(map(tuple, read_silver(spark, layout.silver).drop("_processed_at").collect()))
    assert before == after
    assert read_quarantine(spark, layout.quarantine).count() == 4


DIMENSION = "truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string"


def dimension_of(spark, **regions):
    return lambda: spark.createDataFrame([(t, None, None, None, None, r, None) for t, r in regions.items()], DIMENSION)


def contents(df):
    return sorted(map(tuple, df.drop("updated_at", "_processed_at", "_quarantined_at").collect()), key=repr)


def test_position_log_and_alerts_are_the_same_for_any_batches(spark):
    # Arrival order; the third ping is late, the last comes two days after the one before.
    rows = [("A", "41.85", "-87.65", "2026-11-01T12:00:00Z", "f1", T(2026, 11, 1, 13)), ("A", "41.85", "-87.65", "2026-11-01T12:30:00Z", "f1", T(2026, 11, 1, 13)),
            ("A", "40.00", "-87.65", "2026-11-01T11:00:00Z", "f2", T(2026, 11, 1, 14)), ("B", "40.00", "-87.65", "2026-11-01T10:00:00Z", "f2", T(2026, 11, 1, 14)),
            ("A", "40.00", "-87.65", "2026-11-03T12:00:00Z", "f3", T(2026, 11, 3, 13))]
    clock = int(dt.datetime(2026, 11, 4, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)  # one day after A's last news

    def play(cuts):
        layout = FleetLayout(new_work_dir(spark, "logs"))
        log, alerts = f"{layout.root}/log", f"{layout.root}/alerts"
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            append_raw(spark, layout, i, rows[a:b])
            clean(spark, layout)
            for _ in range(2):  # a run without new pings adds nothing
                run_position_log(spark, silver_stream(spark, layout.silver), log, layout.checkpoint("log"), "41.80 41.95 -87.75 -87.55")
                run_silence_alerts(spark, silver_stream(spark, layout.silver), alerts, layout.checkpoint("alerts"), clock if b == len(rows) else None)
        return ({(r.truck_id, r.event_ts, r.in_geofence) for r in read_position_log(spark, log).collect()},
                sorted((r.truck_id, r.last_event_ts, r.alert_at) for r in read_silence_alerts(spark, alerts).collect()))

    want = ({("A", T(2026, 11, 1, 12), True), ("A", T(2026, 11, 1, 12, 30), True), ("B", T(2026, 11, 1, 10), False), ("A", T(2026, 11, 3, 12), False)},
            [("A", T(2026, 11, 1, 12, 30), T(2026, 11, 2, 12, 30)), ("B", T(2026, 11, 1, 10), T(2026, 11, 2, 10))])
    assert play([]) == want
    assert play([2, 4]) == want


def test_redriven_pings_are_inserted_once(spark, layout):
    at = T(2026, 11, 1, 13)
    append_raw(spark, layout, 0, [("A", "41,85", "-87.65", "2026-11-01T12:00:00Z", "f1", at), ("A", "41.80", "-87.65", " 1793530800", "f1", at),
                                  ("B", "41,85", "west", "2026-11-01T12:00:00Z", "f1", at), ("C", "41,8,5", "-87,65", "2026-11-01T12:00:00Z", "f1", at)])
    clean(spark, layout)
    assert {(r.truck_id, r.event_ts, r.latitude) for r in redrive_quarantine(spark, layout.silver, layout.quarantine).collect()} == {
        ("A", T(2026, 11, 1, 12), 41.85), ("A", T(2026, 11, 1, 11), 41.8)}
    assert redrive_quarantine(spark, layout.silver, layout.quarantine).count() == 0
    assert read_silver(spark, layout.silver).count() == 2 and read_quarantine(spark, layout.quarantine).count() == 4


def test_promoted_field_is_filled_for_old_and_new_rows(spark, layout):
    def raw(*rescued):
        return spark.createDataFrame([("A", "1", "2", "x", r, "f", T(2026, 11, 1)) for r in rescued], BRONZE_PINGS)

    values = {'{"speed_kph":88.5}': 88.5, '{"speed_kph":" 7e1 ","x":1}': 70.0, '{"speed_kph":true}': None, '{"gps":{"speed_kph":1}}': None, "broken {": None, None: None}
    tables.append_once(raw(*values), layout.bronze, "test", 0)
    assert promote_field(spark, layout.bronze, "speed_kph") and not promote_field(spark, layout.bronze, "speed_kph")
    tables.append_once(with_promoted(raw(*values), layout.bronze), layout.bronze, "test", 1)
    assert sorted(((r._rescued_data, r.speed_kph) for r in read_raw(spark, layout.bronze).collect()), key=repr) == sorted([*values.items()] * 2, key=repr)
    assert tables.scan_batched_table(spark, layout.bronze, BRONZE_PINGS).count() == 2 * len(values)


def test_many_batches_share_files_and_are_replaced_one_by_one(spark):
    path = new_work_dir(spark, "many_batches")
    schema = "name string, value long"

    def write(batches, value):
        rows = spark.range(batches.start, batches.stop).select(F.lit("x").alias("name"), F.lit(value).cast("long").alias("value"), F.col("id").alias("batch_id"))
        tables.append_batches_once(rows, path, "test")

    write(range(0, 300), 1)
    assert len(tables.fs.folders_like(spark, f"{path}/*/data/*/*/*.parquet")) < 20
    write(range(0, 300), 1)
    write(range(290, 310), 2)
    stored = tables.scan_batches(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, stored.groupBy("value").count().collect())) == [(1, 290), (2, 20)]
