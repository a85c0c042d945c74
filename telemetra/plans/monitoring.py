"""Data-quality, lag and reconciliation queries, and run-parameter checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.functions.params import box_check_columns, window_check_columns
from telemetra.operators import reports
from telemetra.plans import inputs, layers


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per rejection reason."""
    return reports.rejects_by_reason(layers.quarantine(spark, tables_dir))


def quarantine_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and quarantined counts and the quarantined percentage."""
    return reports.quarantine_rate(layers.classified(spark, tables_dir))


def quarantine_rate_by_ingest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rate per UTC hour of ingestion."""
    return reports.quarantine_rate_by_hour(layers.classified(spark, tables_dir))


def ingest_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings per ingest hour, how many were late and the largest lag."""
    return reports.ingest_lag_by_hour(layers.valid(spark, tables_dir))


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail ingest lag per ingest day."""
    return reports.ingest_lag_percentiles(layers.valid(spark, tables_dir))


def flow_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row showing raw = clean + quarantined + dropped duplicates."""
    return reports.flow_of_pings(layers.classified(spark, tables_dir))


def flow_reconciliation_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, how its raw rows split into kept, quarantined and dropped."""
    return reports.flow_by_file(layers.classified(spark, tables_dir), layers.silver(spark, tables_dir))


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row count per fleet table."""
    trucks = inputs.truck_details(spark, tables_dir)
    return reports.layer_counts_of_pings(layers.classified(spark, tables_dir), trucks, 5).unionByName(reports.layer_counts({"truck_details": trucks}))


def validate_run_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's geofence box and window size parsed, or the reason they are invalid."""
    params = inputs.run_params(spark, tables_dir)
    box = box_check_columns(params["geofence_box"])
    win = window_check_columns(params["region_window_minutes"])
    return params.select("run_id", box["lat_min"].alias("lat_min"), box["lat_max"].alias("lat_max"),
                         box["lon_min"].alias("lon_min"), box["lon_max"].alias("lon_max"),
                         box["box_error"].alias("box_error"), win["window_minutes"].alias("window_minutes"),
                         win["window_error"].alias("window_error"))
