"""Promotion of a rescued field to a column of the raw table.

When the feed begins to send a new field, it first lands in ``_rescued_data``.
Promoting it declares a column of that name. No stored file is touched: rows
stored earlier get the value from their own rescued text when they are read, and
streams that follow the table go on as if nothing had happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemetra.schemas import BRONZE_PINGS, add_column_backfill
from telemetra.sources import tables
from telemetra.sources.landing import rescued_number

_FIELDS = T.StructType([T.StructField("name", T.StringType())])


def promoted_fields(spark: SparkSession, path: str) -> list[str]:
    """Fields of the raw table at ``path`` that were promoted, by name."""
    return sorted(r["name"] for r in tables.read_current(spark, f"{path}/_promoted", _FIELDS).collect())


def promote_field(spark: SparkSession, path: str, name: str) -> bool:
    """Declare ``name`` as a DOUBLE column of the raw table; False when it has the column already."""
    known = promoted_fields(spark, path)
    if name in [*known, *BRONZE_PINGS.names]:
        return False
    tables.write_version(spark.createDataFrame([(n,) for n in [*known, name]], _FIELDS), f"{path}/_promoted")
    return True


def with_promoted(rows: DataFrame, path: str) -> DataFrame:
    """Raw rows with every promoted column, each NULL filled from the row's own rescued text."""
    for name in promoted_fields(rows.sparkSession, path):
        rows = add_column_backfill(rows, name, rescued_number(name), T.DoubleType())
    return rows


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with its promoted columns."""
    added = [T.StructField(name, T.DoubleType()) for name in promoted_fields(spark, path)]
    return with_promoted(tables.scan_batched_table(spark, path, T.StructType([*BRONZE_PINGS.fields, *added])), path)
