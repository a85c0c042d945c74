"""Two logs of the ping stream: every move of every truck, and alerts for trucks that fall silent.

Both read clean pings in the order of their arrival and remember each truck's
newest ping. That memory is a small table with one state for each batch, so a
repeated batch starts from the same state and comes to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra import schemas
from telemetra.functions.geo import Box, in_box, parse_box
from telemetra.operators.merge import merge_insert_new
from telemetra.operators.positions import accepted_pings
from telemetra.operators.quality import keep_latest
from telemetra.sources import tables

_NEWS = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.POSITION_LOG.fields if f.name != "in_geofence"])


def _state(path: str) -> str:
    return f"{path}/_newest"  # Spark doesn't read folders whose names begin with an underscore


def _drain(stream: DataFrame, checkpoint: str, on_batch) -> None:
    stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_position_log(spark: SparkSession, silver: DataFrame, log_path: str, checkpoint: str, box: Box | str) -> None:
    """Append each ping that moves its truck forward in time to the log, once and for good."""
    inside = in_box(parse_box(box))

    def log(batch: DataFrame, batch_id: int) -> None:
        last = tables.read_current(spark, _state(log_path), _NEWS, batch_id)
        accepted = accepted_pings(batch, last)
        rows = schemas.conform_to_schema(accepted.withColumn("in_geofence", inside), schemas.POSITION_LOG)
        tables.append_once(rows, log_path, "positions", batch_id, replace=False)
        newest = keep_latest(last.unionByName(batch.select(*_NEWS.names)), ["truck_id"], "event_ts")
        tables.write_version(newest, _state(log_path), batch_id + 1)

    _drain(silver.select(*_NEWS.names, "_source_file"), checkpoint, log)


def read_position_log(spark: SparkSession, log_path: str) -> DataFrame:
    return tables.scan_batched_table(spark, log_path, schemas.POSITION_LOG)


def silences(news: DataFrame, clock_micros: int, hours: int) -> DataFrame:
    """Alerts for news (one truck's in order of arrival) that nothing newer followed within ``hours``, by the clock at the latest."""
    patience = hours * 3_600_000_000
    following = F.lead("_ingested_at").over(Window.partitionBy("truck_id").orderBy("event_ts"))
    due = F.unix_micros("event_ts") + patience
    return news.withColumn("_until", F.coalesce(F.unix_micros(following), F.lit(clock_micros))).where(F.col("_until") > due).select(
        "truck_id", F.col("event_ts").alias("last_event_ts"), "latitude", "longitude",
        F.timestamp_micros(F.greatest(due, F.unix_micros("_ingested_at"))).alias("alert_at"))


def run_silence_alerts(spark: SparkSession, silver: DataFrame, alerts_path: str, checkpoint: str,
                       clock_micros: int | None = None, hours: int = 24) -> None:
    """Raise an alert for every truck that has sent nothing new for ``hours``, without waiting for its next ping.

    A ping is news if no ping that arrived before or with it is newer. The clock
    is the arrival of the latest ping, and at the end of the run ``clock_micros``
    (microseconds since 1970). Pings
    that arrived at the same instant must not be split between batches. An
    alert is raised once, however often a batch is repeated.
    """

    def raise_alerts(news: DataFrame, clock_micros: int) -> None:
        raised = tables.scan_table(spark, alerts_path, schemas.SILENCE_ALERTS)
        new = merge_insert_new(raised, silences(news, clock_micros, hours), ["truck_id", "last_event_ts"]).checkpoint()
        if not new.isEmpty():
            new.write.mode("append").parquet(alerts_path)

    def watch(batch: DataFrame, batch_id: int) -> None:
        last = tables.read_current(spark, _state(alerts_path), _NEWS, batch_id)
        together = keep_latest(batch.withColumn("_source_file", F.lit("")), ["truck_id", "_ingested_at"], "event_ts")
        news = last.unionByName(accepted_pings(together, last).select(*_NEWS.names)).checkpoint()
        clock = batch.agg(F.unix_micros(F.max("_ingested_at"))).first()[0]
        if clock is not None:
            raise_alerts(news, clock)
        tables.write_version(keep_latest(news, ["truck_id"], "event_ts"), _state(alerts_path), batch_id + 1)

    _drain(silver.select(*_NEWS.names), checkpoint, watch)
    if clock_micros is not None:
        raise_alerts(tables.read_current(spark, _state(alerts_path), _NEWS), clock_micros)


def read_silence_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return tables.scan_table(spark, alerts_path, schemas.SILENCE_ALERTS)
