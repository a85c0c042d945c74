"""Raw pings to the clean table and the quarantine table.

Per micro-batch: classify once (persisted), append the rejects to quarantine
under the batch's own folder, then insert the valid pings whose key is not
stored yet. The clean table is partitioned by UTC event date and the
already-stored check reads only the dates the batch touches. Both writes are
safe to repeat, so a stop between them, or after them but before the offset
commit, neither loses nor doubles a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions.timecols import utc_date
from telemetra.operators import quality
from telemetra.operators.merge import merge_insert_new
from telemetra.sources import fs, tables
from telemetra.streaming.layout import SILVER_STORED

# Called after each stage of a batch with the stage name ("quarantined",
# "stored") and the batch id; for progress reporting.
StageCallback = Callable[[str, int], None]
# The outcome of rows that fail no rule.
VALID = "valid"


def stored_keys_for_dates(spark: SparkSession, silver_path: str, dates: list) -> DataFrame:
    """Keys stored in the clean table on the given event dates; only those partitions are read."""
    stored = tables.scan_table(spark, silver_path, SILVER_STORED, ["truck_id", "event_ts", "event_date"])
    return stored.where(F.col("event_date").isin(dates))


def unstored_pings(spark: SparkSession, valid: DataFrame, silver_path: str) -> DataFrame | None:
    """One row for each key of ``valid`` that the clean table lacks, in its columns; None without any valid ping.

    Pings of days that have expired in the clean table don't come back.
    """
    first = tables.expired_before(spark, silver_path)
    if first is not None:
        valid = valid.where(utc_date("event_ts") >= F.lit(first))
    # A batch spans a bounded number of days; their list prunes the stored side to those partitions.
    dates = [r[0] for r in valid.select(utc_date("event_ts")).distinct().collect()]
    if not dates:
        return None
    deduped = quality.keep_first(valid, quality.CLEAN_KEY, quality.CLEAN_SURVIVOR_ORDER).withColumn("event_date", utc_date("event_ts"))
    stored = stored_keys_for_dates(spark, silver_path, dates)
    new = merge_insert_new(stored, deduped, ["truck_id", "event_ts", "event_date"])
    return schemas.conform_to_schema(new.withColumn("_processed_at", F.current_timestamp()), schemas.SILVER_PINGS)


def append_clean(rows: DataFrame, silver_path: str) -> None:
    tables.append_partitioned(rows.withColumn("event_date", utc_date("event_ts")), silver_path, ["event_date"])


def insert_clean_batch(spark: SparkSession, valid: DataFrame, silver_path: str) -> None:
    """Insert-only write of valid pings into the partitioned clean table."""
    rows = unstored_pings(spark, valid, silver_path)
    if rows is not None:
        append_clean(rows, silver_path)


def redrive_quarantine(spark: SparkSession, silver_path: str, quarantine_path: str) -> DataFrame:
    """Give quarantined pings with a known odd spelling a second chance; return the rows that the clean table gained.

    The quarantine table stays as it is. A ping that the clean table has in the
    meantime is not inserted, so a second run inserts nothing.
    """
    repaired = quality.valid_rows(quality.reject_reason(quality.parse_respelled(read_quarantine(spark, quarantine_path))))
    rows = unstored_pings(spark, repaired, silver_path)
    if rows is None:
        return read_silver(spark, silver_path).limit(0)
    rows = rows.checkpoint()  # the clean table changes below
    append_clean(rows, silver_path)
    return rows


def clean_batch(batch: DataFrame, batch_id: int, silver_path: str, quarantine_path: str, stream_name: str,
                on_stage: StageCallback | None = None, ledger_path: str | None = None, oldest: dt.date | None = None) -> None:
    spark = batch.sparkSession
    classified = quality.classify(tables.balanced(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if ledger_path:
            outcomes = classified.groupBy(F.coalesce("reason", F.lit(VALID)).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
            tables.append_once(outcomes, ledger_path, stream_name, batch_id)
        rejects = schemas.conform_to_schema(quality.rejected_rows(classified), schemas.QUARANTINE_PINGS)
        tables.append_once(rejects, quarantine_path, stream_name, batch_id)
        if on_stage:
            on_stage("quarantined", batch_id)
        valid = quality.valid_rows(classified)
        insert_clean_batch(spark, valid if oldest is None else valid.where(utc_date("event_ts") >= F.lit(oldest)), silver_path)
        if on_stage:
            on_stage("stored", batch_id)
    finally:
        classified.unpersist()


def run_clean_stream(spark: SparkSession, bronze: DataFrame, silver_path: str, quarantine_path: str,
                     checkpoint: str, stream_name: str = "silver", on_stage: StageCallback | None = None,
                     ledger_path: str | None = None, oldest: dt.date | None = None) -> None:
    """Drain the raw stream into the clean and quarantine tables, then stop.

    ``stream_name`` guards the quarantine writes; a new name with a new
    checkpoint replays from the start, leaving the clean table as it is and
    quarantining the rejects again. ``ledger_path`` names a table that gets the
    number of rows of each outcome in each batch, to prove what was read. Valid
    pings of event dates before ``oldest`` are not stored.
    """
    fs.mkdirs(spark, silver_path)
    query = (bronze.writeStream
             .foreachBatch(lambda df, bid: clean_batch(df, bid, silver_path, quarantine_path, stream_name, on_stage, ledger_path, oldest))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The clean table without its partition column."""
    return tables.scan_table(spark, silver_path, SILVER_STORED).select(*[f.name for f in schemas.SILVER_PINGS.fields])


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return tables.scan_batched_table(spark, quarantine_path, schemas.QUARANTINE_PINGS)


def silver_stream(spark: SparkSession, silver_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean table read incrementally (new files only), for the serving jobs."""
    fs.mkdirs(spark, silver_path)
    return tables.stream_table(spark, silver_path, SILVER_STORED, max_files_per_trigger)
