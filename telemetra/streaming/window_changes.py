"""A feed of all changes of the region windows table, for systems that follow late corrections.

Every batch of the window stream publishes a new state of the table, and a
state's changes are what sets it apart from the state before. They are therefore
derived from the two states, not noted on the way: a batch that is repeated
publishes equal counts and adds no change, and a feed that has fallen behind
catches up. Applied in order to an empty table, the feed gives the table.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.sources import fs, tables
from telemetra.streaming.layout import WINDOWS_STORED

_KEY = ["window_minutes", "window_start", "region"]
_FEED = "windows"


def window_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Windows that were added, deleted or got other counts; a row written again with equal counts is no change."""
    sides = [df.select(*_KEY, *(F.col(c).alias(f"{c}_{when}") for c in ("pings", "trucks"))) for df, when in ((before, "before"), (after, "after"))]
    same = F.col("pings_before").eqNullSafe(F.col("pings_after")) & F.col("trucks_before").eqNullSafe(F.col("trucks_after"))
    return sides[0].join(sides[1], _KEY, "full_outer").where(~same)


def publish_window_changes(spark: SparkSession, windows_path: str, feed_path: str) -> list[int]:
    """Append the changes of all states that the feed lacks, each once and for good; return the states' numbers."""
    latest_first = reversed(tables.published_states(spark, windows_path))
    missing = list(takewhile(lambda n: not fs.exists(spark, f"{feed_path}/stream={_FEED}/batch_id={n}/_SUCCESS"), latest_first))[::-1]
    for number in missing:
        changes = window_changes(*tables.replaced_rows(spark, windows_path, WINDOWS_STORED, number))
        rows = schemas.conform_to_schema(changes.withColumn("state", F.lit(number).cast("long")), schemas.WINDOW_CHANGES)
        tables.append_once(rows, feed_path, _FEED, number)
    return missing


def read_window_changes(spark: SparkSession, feed_path: str) -> DataFrame:
    return tables.scan_batched_table(spark, feed_path, schemas.WINDOW_CHANGES)
