"""Queries on region window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_date, window_start
from telemetra.operators import reports
from telemetra.operators.merge import merge_counts, merge_if_changed, merge_replace_range, without_action
from telemetra.operators.windows import (
    WINDOW_COLUMNS,
    count_truck_windows,
    recount_spans,
    region_lookup,
    region_window_counts as _counts,
    region_window_counts_approx as _approx,
    region_window_counts_multi,
    time_range_filter,
    touched_window_bounds as _bounds,
)
from telemetra.plans import inputs, layers
from telemetra.schemas import TRUCK_ATTRIBUTES

MULTI_SIZES = (5, 10, 60)


def region_lookup_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean ping with its truck's region, or 'unknown'."""
    clean = layers.silver(spark, tables_dir).select("truck_id", "event_ts")
    return region_lookup(clean, inputs.truck_details(spark, tables_dir)).select("truck_id", "event_ts", "region")


def touched_window_bounds(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Per landed file of clean pings, the window range its pings touch."""
    return _bounds(layers.silver(spark, tables_dir), minutes, group=["_source_file"])


def region_window_counts(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Pings and exact distinct trucks per region per 5-minute window."""
    return _counts(layers.silver(spark, tables_dir), inputs.truck_details(spark, tables_dir), minutes)


def region_window_counts_approx(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Region window counts with an approximate distinct-truck count."""
    return _approx(layers.silver(spark, tables_dir), inputs.truck_details(spark, tables_dir), minutes)


def region_window_counts_multi_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region window counts for 5, 10 and 60 minutes."""
    return region_window_counts_multi(layers.silver(spark, tables_dir), inputs.truck_details(spark, tables_dir),
                                      MULTI_SIZES)


def _range_replacement(spark: SparkSession, tables_dir: str, minutes: int = 5):
    # Read three times (target, bounds, source): one row per window, truck and delivery goes to the shared checkpoint folder.
    early = F.col("_ingested_at") < F.lit(inputs.SECOND_BATCH_FROM)
    clean = (layers.silver(spark, tables_dir).groupBy(window_start("event_ts", minutes).alias("window_start"), "truck_id", early.alias("early"))
             .agg(F.count(F.lit(1)).alias("pings")).checkpoint())
    dim1 = inputs.truck_details(spark, tables_dir)
    dim2 = merge_if_changed(dim1, inputs.truck_roster(spark, tables_dir), ["truck_id"], TRUCK_ATTRIBUTES)
    target = count_truck_windows(clean.where("early").drop("early"), dim1, minutes)
    bounds = _bounds(clean.where("not early"), minutes, "window_start").select(F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return target, None, None, None
    lo, hi = (F.timestamp_micros(F.lit(bounds[x])) for x in ("lo", "hi"))
    both = time_range_filter(clean, lo, hi, "window_start").groupBy("window_start", "truck_id").agg(F.sum("pings").alias("pings"))
    source = count_truck_windows(both, dim2, minutes)
    scope = (F.col("window_minutes") == F.lit(minutes)) & (F.col("window_start") >= F.lit(lo)) & (F.col("window_start") < F.lit(hi))
    return target, source, scope, (lo, hi)


def region_window_recount_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's delivery makes the window stream rewrite, to size recount cost under late data."""
    clean = layers.silver(spark, tables_dir).select("truck_id", "event_ts", utc_date("_ingested_at").alias("ingest_date"))
    return recount_spans(clean, inputs.truck_details(spark, tables_dir), MULTI_SIZES)


def replace_window_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows after recounting the range the second delivery touches, with the upserted dimension."""
    target, source, scope, _ = _range_replacement(spark, tables_dir)
    if source is None:
        return target
    return merge_replace_range(target, source, ["window_minutes", "window_start", "region"], scope).select(*WINDOW_COLUMNS)


def window_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows that range replacement updated, inserted and deleted."""
    target, source, scope, _ = _range_replacement(spark, tables_dir)
    if source is None:
        source = target.limit(0)
        scope = F.lit(False)
    merged = merge_replace_range(target, source, ["window_minutes", "window_start", "region"], scope, with_action=True)
    return merge_counts(merged, ("update", "insert", "delete"))


def window_summary(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Row count and total pings of the windows of one size."""
    return reports.window_summary(region_window_counts_multi_size(spark, tables_dir), minutes)


def recent_region_windows(spark: SparkSession, tables_dir: str, minutes: int = 5, k: int = 20) -> DataFrame:
    """The newest k region windows of one size."""
    return reports.recent_windows(region_window_counts_multi_size(spark, tables_dir), minutes, k)


def window_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window size, rows and summed pings beside the clean row count."""
    return reports.window_reconciliation(region_window_counts_multi_size(spark, tables_dir), layers.silver(spark, tables_dir))
