"""Latest position per truck, its enrichment and its geofence flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.geo import Box, in_box, parse_box
from telemetra.functions.timecols import hour_start
from telemetra.operators.joins import DEFAULT_BROADCAST_ROWS, dimension_join
from telemetra.operators.quality import keep_latest
from telemetra.schemas import TRUCK_ATTRIBUTES

POSITION_COLUMNS = ["truck_id", "event_ts", "latitude", "longitude"]


def latest_per_key(df: DataFrame, keys=("truck_id",), order: str = "event_ts") -> DataFrame:
    """The newest row per key by ``order``. The clean key (truck, instant) rules out ties."""
    return keep_latest(df, list(keys), order)


def latest_positions(clean: DataFrame) -> DataFrame:
    """Each truck's newest clean ping: truck_id, event_ts, latitude, longitude."""
    # Fixed-size aggregates keep to hash aggregation, where one over a struct would sort every ping.
    values = [F.max_by(c, "event_ts").alias(c) for c in ("latitude", "longitude")]
    return clean.groupBy("truck_id").agg(F.max("event_ts").alias("event_ts"), *values)


def accepted_pings(pings: DataFrame, last: DataFrame) -> DataFrame:
    """Pings that moved their truck forward in time when they arrived.

    Pings arrive by ``_ingested_at``, then ``_source_file``, then ``event_ts``;
    one is accepted if it is later than all of its truck that came before, and
    than the truck's row in ``last`` (truck_id, event_ts). The running maximum is
    taken within hours of arrival and then over hours, so that no task orders
    all pings of a truck.
    """
    hourly = pings.withColumn("_hour", hour_start("_ingested_at"))
    within = Window.partitionBy("truck_id", "_hour").orderBy("_ingested_at", "_source_file", "event_ts").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("truck_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (hourly.groupBy("truck_id", "_hour").agg(F.max("event_ts").alias("_latest"))
             .join(last.select("truck_id", F.col("event_ts").alias("_stored")), "truck_id", "left")
             .select("truck_id", "_hour", F.greatest(F.max("_latest").over(before), "_stored").alias("_before")))
    judged = hourly.withColumn("_within", F.max("event_ts").over(within)).join(hours, ["truck_id", "_hour"])
    newest = F.greatest("_within", "_before")
    return judged.where(newest.isNull() | (F.col("event_ts") > newest)).select(*pings.columns)


def enrich(positions: DataFrame, dim: DataFrame, key: str = "truck_id",
           attributes=TRUCK_ATTRIBUTES, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join the dimension's attributes; keys without a dimension row keep NULLs.

    The dimension must be unique on ``key``, so the row count is unchanged.
    """
    return dimension_join(positions, dim.select(key, *attributes), key, "left", max_broadcast_rows)


def geofence_flag(df: DataFrame, box: Box | str, name: str = "in_geofence") -> DataFrame:
    """Add the box test for each row's latitude and longitude, edges inside.

    The box is validated first, so an invalid box fails before any output.
    """
    return df.withColumn(name, in_box(parse_box(box)))


def stale_flags(positions: DataFrame, box: Box | str, flag: str = "in_geofence") -> DataFrame:
    """Rows whose stored flag differs NULL-safely from the box test; a NULL flag is stale."""
    test = in_box(parse_box(box))
    return positions.where(~F.col(flag).eqNullSafe(test))


def reflag_geofence(positions: DataFrame, box: Box | str, now: Column | None = None,
                    flag: str = "in_geofence") -> DataFrame:
    """Apply a box to every stored position; only stale rows get the new flag and update time."""
    test = in_box(parse_box(box))
    stale = ~F.col(flag).eqNullSafe(test)
    now = now if now is not None else F.current_timestamp()
    return positions.withColumns({
        flag: F.when(stale, test).otherwise(F.col(flag)),
        "updated_at": F.when(stale, now).otherwise(F.col("updated_at")),
    })


def build_positions(clean: DataFrame, dim: DataFrame, box: Box | str, updated_at: Column | None = None,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Latest enriched position per truck with its flag, in the stored column order.

    Latest-per-truck runs before the join, so the join sees one row per truck.
    """
    box = parse_box(box)
    latest = latest_positions(clean)
    enriched = enrich(latest, dim, max_broadcast_rows=max_broadcast_rows)
    return geofence_flag(enriched, box).select(
        *POSITION_COLUMNS, *TRUCK_ATTRIBUTES,
        (updated_at if updated_at is not None else F.current_timestamp()).alias("updated_at"),
        "in_geofence",
    )
