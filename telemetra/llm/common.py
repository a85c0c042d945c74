"""Helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import new_work_dir

#: A word is a run of characters other than ASCII white space. ``bytes.split()`` cuts UTF-8 text the same way.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: str):
    """The text of a column as bytes, null as empty."""
    return F.encode(F.coalesce(F.col(column), F.lit("")), "UTF-8")
