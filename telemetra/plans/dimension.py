"""Queries on the truck dimension: upserts, their counts, and attribute history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.history import asof_join, scd2_versions
from telemetra.operators.merge import merge_counts, merge_if_changed
from telemetra.operators.windows import UNKNOWN_REGION
from telemetra.functions.timecols import window_end, window_start
from telemetra.plans import inputs, layers
from telemetra.schemas import TRUCK_ATTRIBUTES
from telemetra.session import new_work_dir
from telemetra.streaming.dimension import read_dimension, seed_dimension, upsert_dimension


def upsert_truck_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored truck dimension after upserting the fleet snapshot; unchanged rows keep their update time."""
    stored = new_work_dir(spark, "truck_details")
    seed_dimension(spark, stored, inputs.truck_details(spark, tables_dir))
    upsert_dimension(spark, stored, inputs.truck_roster(spark, tables_dir))
    return read_dimension(spark, stored)


def truck_details_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks the snapshot upsert inserts and updates."""
    merged = merge_if_changed(inputs.truck_details(spark, tables_dir), inputs.truck_roster(spark, tables_dir),
                              ["truck_id"], TRUCK_ATTRIBUTES, with_action=True)
    return merge_counts(merged)


def truck_details_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute history: stored rows as versions, the snapshot applied at its instant."""
    return scd2_versions(inputs.truck_details(spark, tables_dir), inputs.truck_roster(spark, tables_dir),
                         "truck_id", TRUCK_ATTRIBUTES, F.lit(inputs.SNAPSHOT_AT))


def region_windows_as_of_dimension(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Region window counts where each ping takes the region its truck had at the ping's time."""
    versions = truck_details_scd2(spark, tables_dir)
    clean = layers.silver(spark, tables_dir).select("truck_id", "event_ts")
    located = asof_join(clean, versions, "truck_id", "event_ts", ["region"])
    located = located.select(window_start("event_ts", minutes).alias("window_start"), "truck_id",
                             F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"))
    per_region = located.groupBy("window_start", "region").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("truck_id").alias("trucks"))
    return per_region.select(F.lit(minutes).cast("int").alias("window_minutes"), "window_start",
                             window_end("window_start", minutes).alias("window_end"), "region", "pings", "trucks")
