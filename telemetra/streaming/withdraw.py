"""Withdrawal of landed files that turn out to be bad, and the repair of every table that their rows reached.

The files are named once for the raw, quarantine and clean tables, whose readers
leave their rows out from then on. What other files delivered for the same pings
then takes their place in the clean table, and the serving tables are brought
back in line with it, for the trucks and times concerned. A job that stops in
between goes on when it is called again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions.geo import DEFAULT_BOX, Box, parse_box
from telemetra.operators import quality
from telemetra.operators.positions import POSITION_COLUMNS, build_positions
from telemetra.operators.windows import touched_window_bounds
from telemetra.sources import fs, tables
from telemetra.streaming.clean import insert_clean_batch, read_silver
from telemetra.streaming.layout import SILVER_STORED, FleetLayout
from telemetra.streaming.positions import DimensionLoader, read_positions
from telemetra.streaming.windows import read_windows, recount_range


def repair_positions(spark: SparkSession, layout: FleetLayout, trucks: DataFrame, dimension: DimensionLoader, box: Box) -> None:
    """Give ``trucks`` (truck_id) the position that the clean table tells, or none; a position that still holds keeps its row."""
    stored = read_positions(spark, layout.positions)
    latest = build_positions(read_silver(spark, layout.silver).join(trucks, "truck_id", "left_semi"), dimension(), box).checkpoint()
    unchanged = stored.join(latest, POSITION_COLUMNS, "left_semi")
    others = stored.join(trucks, "truck_id", "left_anti")
    moved = latest.join(stored, POSITION_COLUMNS, "left_anti")
    tables.write_version(schemas.conform_to_schema(others.unionByName(unchanged).unionByName(moved), schemas.GOLD_TRUCK_POSITION), layout.positions)


def repair_windows(spark: SparkSession, layout: FleetLayout, lost: DataFrame, dimension: DimensionLoader) -> None:
    """Recount the windows of every stored size that ``lost`` pings touched."""
    for row in read_windows(spark, layout.windows).select("window_minutes").distinct().collect():  # one row per size in use
        minutes = row["window_minutes"]
        span = touched_window_bounds(lost, minutes).select(F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
        recount_range(spark, layout.silver, layout.windows, dimension, minutes, span["lo"], span["hi"])


def withdraw_landed_files(spark: SparkSession, layout: FleetLayout, files: DataFrame, dimension: DimensionLoader,
                          box: Box | str = DEFAULT_BOX) -> None:
    """Leave all tables as if ``files`` (_source_file) had never landed; doing it again changes nothing."""
    box = parse_box(box)
    files = files.select(tables.SOURCE_FILE).distinct().checkpoint()
    # The clean table's list comes last: once it has the files, the others have them too.
    for path in (layout.bronze, layout.quarantine, layout.silver):
        tables.withdraw_files(files, path)
    repaired = layout.checkpoint(f"withdrawn/{tables.withdrawn_version(spark, layout.silver)}")
    if fs.exists(spark, repaired):
        return
    stored = tables.scan_table(spark, layout.silver, SILVER_STORED, ["truck_id", "event_ts", tables.SOURCE_FILE], withdrawn=True)
    lost = stored.join(tables.withdrawn_files(spark, layout.silver), tables.SOURCE_FILE, "left_semi").select("truck_id", "event_ts").distinct().checkpoint()
    if not lost.isEmpty():
        raw = tables.scan_batched_table(spark, layout.bronze, schemas.BRONZE_PINGS)
        copies = quality.valid_rows(quality.classify(raw)).join(lost, quality.CLEAN_KEY, "left_semi")
        insert_clean_batch(spark, copies, layout.silver)
        repair_positions(spark, layout, lost.select("truck_id").distinct(), dimension, box)
        repair_windows(spark, layout, lost, dimension)
    fs.touch(spark, repaired)
