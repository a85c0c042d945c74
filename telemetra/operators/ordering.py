"""Global row numbers without funnelling a table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number all rows from 1 in ``order`` (ties broken arbitrarily but consistently).

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row count of all earlier partitions. Only the
    per-partition counts (one row per partition) meet in one place. The
    numbered partitions are checkpointed to the shared checkpoint folder so
    that counting and numbering see the same partitioning.
    """
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
    return numbered.drop("_part", "_local", "_offset")
