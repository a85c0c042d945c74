"""Readers for the input tables, with declared schemas (no inference)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemetra import schemas
from telemetra.sources.tables import balanced

RUN_PARAMS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("geofence_box", T.StringType()),
    T.StructField("region_window_minutes", T.StringType()),
])

# Instant at which the second delivery of the sample tables starts: rows
# ingested before it form the first batch of the two-batch merges.
SECOND_BATCH_FROM = datetime(2026, 11, 6, tzinfo=timezone.utc)
# Instant at which the fleet snapshot is applied to the attribute history.
SNAPSHOT_AT = datetime(2026, 11, 2, tzinfo=timezone.utc)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    plain = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(plain).parquet(table_path(tables_dir, name))


def raw_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balanced(_read(spark, tables_dir, "raw_pings", schemas.BRONZE_PINGS))


def ping_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balanced(_read(spark, tables_dir, "ping_lines", schemas.PING_LINES))


def truck_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "truck_details", schemas.TRUCK_DETAILS)


def truck_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "truck_roster", schemas.TRUCK_ROSTER)


def run_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "run_params", RUN_PARAMS)
