"""Pings from a message broker topic instead of landed files.

A broker record carries the same JSON text a landed line does, so the raw
columns, the rescue of unknown fields and the exactly-once append are those
of file ingest. The record's topic, partition and offset stand in for the
source file, so every raw row can be traced to its message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.landing import BLANK_LINE, append_stream_once, parse_ping_line


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """The topic as a stream of records (needs Spark's Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def pings_from_records(records: DataFrame) -> DataFrame:
    """Raw ping rows from broker records (``value``, ``topic``, ``partition``, ``offset``).

    Blank payloads are dropped; ``_source_file`` is ``topic/partition/offset``
    and ``_ingested_at`` the time of the micro-batch.
    """
    text = records.select(F.col("value").cast("string").alias("value"), "topic", "partition", "offset")
    text = text.where(F.col("value").isNotNull() & ~F.col("value").rlike(BLANK_LINE))
    return text.select(
        *parse_ping_line("value"),
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias("_source_file"),
        F.current_timestamp().alias("_ingested_at"),
    )


def ingest_records(records: DataFrame, bronze: str, checkpoint: str, stream_name: str = "broker") -> None:
    """Append parsed broker records to the bronze table exactly once, draining what is available."""
    append_stream_once(pings_from_records(records), bronze, checkpoint, stream_name).awaitTermination()
