"""Queries that run the streaming jobs and read back the tables they keep.

Each call works in a fresh folder under the session's shared checkpoint
folder; the input tables are read, never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.geo import DEFAULT_BOX
from telemetra.operators import reports
from telemetra.session import new_work_dir
from telemetra.sources import tables
from telemetra.schemas import BRONZE_PINGS
from telemetra.streaming.clean import read_quarantine, read_silver, run_clean_stream, silver_stream
from telemetra.streaming.layout import SILVER_STORED, FleetLayout
from telemetra.streaming.positions import read_positions, run_position_stream
from telemetra.streaming.windows import read_windows, run_window_stream
from telemetra.plans import inputs

CHANGED_BOX = "41.83 41.90 -87.70 -87.60"


def _layout(spark: SparkSession, name: str) -> FleetLayout:
    return FleetLayout(new_work_dir(spark, name))


def _clean(spark: SparkSession, tables_dir: str, layout: FleetLayout, stream_name: str = "silver") -> None:
    bronze = tables.stream_table(spark, inputs.table_path(tables_dir, "raw_pings"), BRONZE_PINGS)
    run_clean_stream(spark, bronze, layout.silver, layout.quarantine, layout.checkpoint(stream_name), stream_name)


def _positions(spark: SparkSession, tables_dir: str, layout: FleetLayout, box: str = DEFAULT_BOX) -> int:
    return run_position_stream(spark, silver_stream(spark, layout.silver), layout.positions,
                               lambda: inputs.truck_details(spark, tables_dir),
                               layout.checkpoint("gold_truck_position"), box)


def _windows(spark: SparkSession, tables_dir: str, layout: FleetLayout, minutes: int = 5) -> None:
    run_window_stream(spark, silver_stream(spark, layout.silver), layout.silver, layout.windows,
                      lambda: inputs.truck_details(spark, tables_dir), f"{layout.root}/checkpoints", minutes)


def clean_pings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table into the clean table; return the clean table."""
    layout = _layout(spark, "clean_pings_stream")
    _clean(spark, tables_dir, layout)
    return read_silver(spark, layout.silver)


def quarantine_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table through cleaning; return the quarantine table."""
    layout = _layout(spark, "quarantine_pings")
    _clean(spark, tables_dir, layout)
    return read_quarantine(spark, layout.quarantine)


def write_silver_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event-date partition of the stored clean table."""
    layout = _layout(spark, "write_silver_by_event_date")
    _clean(spark, tables_dir, layout)
    stored = tables.scan_table(spark, layout.silver, SILVER_STORED, ["event_date"])
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def truck_position_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, then fold into positions with the default box; return the positions table."""
    layout = _layout(spark, "truck_position_stream")
    _clean(spark, tables_dir, layout)
    _positions(spark, tables_dir, layout)
    return read_positions(spark, layout.positions)


def region_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, then fold into 5-minute region windows; return the windows table."""
    layout = _layout(spark, "region_window_stream")
    _clean(spark, tables_dir, layout)
    _windows(spark, tables_dir, layout, 5)
    return read_windows(spark, layout.windows)


def clean_stream_replay_new_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per reason after replaying the raw table under a second stream name."""
    layout = _layout(spark, "clean_stream_replay_new_name")
    _clean(spark, tables_dir, layout, "silver")
    _clean(spark, tables_dir, layout, "silver_replay")
    return reports.rejects_by_reason(read_quarantine(spark, layout.quarantine))


def _size_switch(spark: SparkSession, tables_dir: str) -> FleetLayout:
    layout = _layout(spark, "region_window_size_switch")
    _clean(spark, tables_dir, layout)
    _windows(spark, tables_dir, layout, 5)
    _windows(spark, tables_dir, layout, 10)
    return layout


def region_window_size_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows table after building 5-minute windows and then switching to 10."""
    return read_windows(spark, _size_switch(spark, tables_dir).windows)


def active_window_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window size the report shows after a switch from 5 to 10 minutes."""
    return reports.active_window_size(region_window_size_switch(spark, tables_dir))


def active_window_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the active size with New York window starts."""
    return reports.active_window_series(region_window_size_switch(spark, tables_dir))


def pings_by_region_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings per New York window start and region of the active size."""
    return reports.pings_by_local_start(active_window_series(spark, tables_dir))


def geofence_reflag_after_box_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions re-checked against a changed box with no new pings."""
    layout = _layout(spark, "geofence_reflag_after_box_change")
    _clean(spark, tables_dir, layout)
    _positions(spark, tables_dir, layout, DEFAULT_BOX)
    before = read_positions(spark, layout.positions).select("truck_id", F.col("in_geofence").alias("_before"))
    before = before.checkpoint(eager=True)
    _positions(spark, tables_dir, layout, CHANGED_BOX)
    after = read_positions(spark, layout.positions)
    return after.join(before, "truck_id").select(
        "truck_id", "in_geofence", (~F.col("in_geofence").eqNullSafe(F.col("_before"))).alias("reflagged"))
