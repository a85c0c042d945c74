"""A clean table that keeps the pings of the last days only, under windows that keep their whole history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from telemetra.functions.params import parse_window_minutes
from telemetra.schemas import BRONZE_PINGS
from telemetra.sources import tables
from telemetra.streaming.clean import run_clean_stream, silver_stream
from telemetra.streaming.layout import FleetLayout
from telemetra.streaming.positions import DimensionLoader
from telemetra.streaming.windows import run_window_stream


def run_with_retention(spark: SparkSession, layout: FleetLayout, dimension: DimensionLoader, minutes, today: dt.date, keep_days: int = 3) -> None:
    """Clean what has arrived, fold it into the region windows, then expire pings from before ``today`` less ``keep_days``.

    A ping that is too old when it arrives is neither stored nor counted, also
    if an earlier copy of it was. Days expire only once all their pings are in
    the windows, and no window is recounted from then on; late pings of the days
    kept still correct theirs. A run that stopped is made up for by the next one.
    Window sizes must divide a day: a window over midnight would be recounted
    from one of its days alone.
    """
    minutes = parse_window_minutes(minutes)
    if 1440 % minutes:
        raise ValueError(f"a window of {minutes} minutes doesn't divide a day")
    oldest = today - dt.timedelta(days=keep_days)
    bronze = tables.stream_table(spark, layout.bronze, BRONZE_PINGS, batched=True)
    run_clean_stream(spark, bronze, layout.silver, layout.quarantine, layout.checkpoint("silver"), oldest=oldest)
    run_window_stream(spark, silver_stream(spark, layout.silver), layout.silver, layout.windows, dimension, f"{layout.root}/checkpoints", minutes)
    tables.expire_before(spark, layout.silver, oldest)
