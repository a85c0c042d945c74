"""Queries on each truck's latest position, its attributes and its geofence flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.geo import DEFAULT_BOX, parse_box
from telemetra.operators import reports
from telemetra.operators.merge import merge_counts, merge_if_newer
from telemetra.operators.positions import (
    build_positions,
    enrich,
    geofence_flag as _flag,
    latest_positions,
)
from telemetra.plans import inputs, layers
from telemetra.schemas import TRUCK_ATTRIBUTES
from telemetra.session import new_work_dir
from telemetra.streaming.dimension import read_dimension, seed_dimension, upsert_dimension
from telemetra.streaming.positions import position_batch, read_positions


def latest_ping_per_truck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest clean ping of every truck."""
    return latest_positions(layers.silver(spark, tables_dir))


def enrich_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest positions with the six truck attributes (NULL without a dimension row)."""
    return enrich(latest_ping_per_truck(spark, tables_dir), inputs.truck_details(spark, tables_dir))


def geofence_flag(spark: SparkSession, tables_dir: str, box: str = DEFAULT_BOX) -> DataFrame:
    """Latest positions flagged inside or outside the box; the box is validated first."""
    parsed = parse_box(box)
    latest = latest_ping_per_truck(spark, tables_dir)
    return _flag(latest, parsed).select("truck_id", "latitude", "longitude", "in_geofence")


def _positions_by_batch(spark: SparkSession, tables_dir: str):
    # Both batches are read from one row per truck and batch, which is all that goes to the shared checkpoint folder.
    early = F.col("_ingested_at") < F.lit(inputs.SECOND_BATCH_FROM)
    newest = [F.max_by(c, "event_ts").alias(c) for c in ("latitude", "longitude")]
    latest = (layers.silver(spark, tables_dir).groupBy("truck_id", early.alias("early"))
              .agg(F.max("event_ts").alias("event_ts"), *newest).checkpoint())
    dim = inputs.truck_details(spark, tables_dir)
    return build_positions(latest.where("early"), dim, DEFAULT_BOX), build_positions(latest.where("not early"), dim, DEFAULT_BOX)


def merge_newer_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions after merging the second delivery's latest pings into the first's."""
    target, source = _positions_by_batch(spark, tables_dir)
    merged = merge_if_newer(target, source.withColumn("_from_source", F.lit(True)), ["truck_id"], "event_ts")
    return merged.select("truck_id", "event_ts", "latitude", "longitude", "region", "in_geofence",
                         F.coalesce(F.col("_from_source"), F.lit(False)).alias("from_source"))


def position_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks that position merge inserted and moved forward in time."""
    target, source = _positions_by_batch(spark, tables_dir)
    return merge_counts(merge_if_newer(target, source, ["truck_id"], "event_ts", with_action=True))


def positions_without_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks with clean pings but no dimension row."""
    return reports.positions_without_details(layers.silver(spark, tables_dir), inputs.truck_details(spark, tables_dir))


def fleet_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet positions numbered by region, then truck id."""
    return reports.fleet_listing(layers.positions(spark, tables_dir))


def geofence_first_trucks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first k trucks, those inside the geofence first."""
    return reports.geofence_first(layers.positions(spark, tables_dir), k)


def positions_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet positions with the last ping as New York wall-clock time."""
    return reports.positions_local_time(layers.positions(spark, tables_dir))


def fleet_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks tracked and trucks inside the geofence."""
    return reports.fleet_counters(layers.positions(spark, tables_dir))


def geofence_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks per geofence flag value."""
    return reports.geofence_breakdown(layers.positions(spark, tables_dir))


def positions_after_dimension_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions when the fleet snapshot is upserted between two deliveries.

    Only trucks whose latest ping arrives after the upsert carry the new
    attributes; silent trucks keep the ones stored with their position. Each
    delivery goes through the position job, which reads the stored dimension anew.
    """
    work = new_work_dir(spark, "positions_after_dimension_change")
    dimension, positions = f"{work}/truck_details", f"{work}/positions"
    seed_dimension(spark, dimension, inputs.truck_details(spark, tables_dir))
    clean = layers.silver(spark, tables_dir)
    early = F.col("_ingested_at") < F.lit(inputs.SECOND_BATCH_FROM)
    position_batch(clean.where(early), positions, lambda: read_dimension(spark, dimension), parse_box(DEFAULT_BOX))
    upsert_dimension(spark, dimension, inputs.truck_roster(spark, tables_dir))
    position_batch(clean.where(~early), positions, lambda: read_dimension(spark, dimension), parse_box(DEFAULT_BOX))
    return read_positions(spark, positions).select("truck_id", "event_ts", "latitude", "longitude", *TRUCK_ATTRIBUTES, "in_geofence")
