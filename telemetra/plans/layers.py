"""The fleet tables computed in one batch pass from the raw pings.

The streaming jobs reach the same contents batch by batch; reports that only
need the contents use these one-pass versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.geo import DEFAULT_BOX
from telemetra.operators import quality
from telemetra.operators.positions import build_positions
from telemetra.operators.windows import region_window_counts
from telemetra.plans import inputs


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.classify(inputs.raw_pings(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.valid_rows(classified(spark, tables_dir))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejected_rows(classified(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_pings(inputs.raw_pings(spark, tables_dir))


def positions(spark: SparkSession, tables_dir: str, box: str = DEFAULT_BOX) -> DataFrame:
    return build_positions(silver(spark, tables_dir), inputs.truck_details(spark, tables_dir), box)


def windows(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    return region_window_counts(silver(spark, tables_dir), inputs.truck_details(spark, tables_dir), minutes) \
        .withColumn("updated_at", F.current_timestamp())
