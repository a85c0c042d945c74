"""Typing, validation, the quarantine split and duplicate removal of raw pings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.parsing import parse_coordinate, parse_event_time
from telemetra.functions.rules import first_failed_rule, ping_rules

RAW_COLUMNS = ["truck_id", "latitude", "longitude", "event_ts", "_rescued_data", "_source_file", "_ingested_at"]
CLEAN_KEY = ["truck_id", "event_ts"]
# Survivor of valid copies of one key when cleaning: the earliest ingest wins,
# then the lowest file name, then the lowest coordinates.
CLEAN_SURVIVOR_ORDER = ["_ingested_at", "_source_file", "latitude", "longitude"]
# Survivor within one batch when ingest times are not compared.
BATCH_SURVIVOR_ORDER = ["_source_file", "latitude", "longitude"]


def parse_typed(df: DataFrame, parsers: dict[str, Column] | None = None) -> DataFrame:
    """Add typed columns next to the raw text, which stays as received.

    By default adds ``lat`` and ``lon`` (DOUBLE) and ``ts`` (the UTC instant).
    A value that does not parse is NULL.
    """
    parsers = parsers or {
        "lat": parse_coordinate("latitude"),
        "lon": parse_coordinate("longitude"),
        "ts": parse_event_time("event_ts"),
    }
    return df.withColumns(parsers)


def parse_respelled(df: DataFrame) -> DataFrame:
    """As :func:`parse_typed`, with two known faults of senders mended.

    A comma in a coordinate is a decimal point, and a time of ten digits counts
    seconds since 1970 in UTC. The raw text stays as received.
    """
    seconds = F.regexp_extract("event_ts", r"^\s*([0-9]{10})\s*$", 1)
    return parse_typed(df, {
        "lat": parse_coordinate(F.translate("latitude", ",", ".")),
        "lon": parse_coordinate(F.translate("longitude", ",", ".")),
        "ts": F.when(seconds != "", F.timestamp_seconds(seconds.try_cast("bigint"))).otherwise(parse_event_time("event_ts")),
    })


def reject_reason(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None, name: str = "reason") -> DataFrame:
    """Add the first rule each row fails, or NULL when it passes every rule."""
    return df.withColumn(name, first_failed_rule(rules if rules is not None else ping_rules()))


def classify(raw: DataFrame) -> DataFrame:
    """Raw pings with ``lat``, ``lon``, ``ts`` and ``reason`` added."""
    return reject_reason(parse_typed(raw))


def rejected_rows(classified: DataFrame, quarantined_at: Column | None = None) -> DataFrame:
    """Rejects exactly as received, with their reason and the quarantine time."""
    return classified.where(F.col("reason").isNotNull()).select(
        *RAW_COLUMNS,
        "reason",
        (quarantined_at if quarantined_at is not None else F.current_timestamp()).alias("_quarantined_at"),
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Valid rows, typed: the id as received, the parsed instant and coordinates."""
    return classified.where(F.col("reason").isNull()).select(
        "truck_id",
        F.col("ts").alias("event_ts"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "_source_file",
        "_ingested_at",
    )


def split_quarantine(raw: DataFrame, quarantined_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) sides of one batch of raw pings.

    Both come from one classification; callers that write both should persist
    the batch first so the source is read once.
    """
    classified = classify(raw)
    return valid_rows(classified), rejected_rows(classified, quarantined_at)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the lowest ``order`` values (then the lowest remaining columns).

    Written as a grouped ``min`` over a struct, so each task combines its rows
    before the shuffle: a key repeated many times moves one row per task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    firsts = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c not in keys]).select(*df.columns)


def keep_latest(df: DataFrame, keys: Sequence[str], order: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    A grouped ``max`` over a struct led by ``order``, combined before the
    shuffle, so a truck sending a third of all pings still moves one row per task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order and c not in tiebreak]
    packed = F.struct(F.col(order), *[F.col(c) for c in tiebreak], *[F.col(c) for c in rest])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in df.columns if c not in keys]).select(*df.columns)


def dedup_by_key(df: DataFrame, keys: Sequence[str] = CLEAN_KEY, order: Sequence[str] = BATCH_SURVIVOR_ORDER) -> DataFrame:
    """Keep one valid ping per key within one batch; the survivor follows ``order``."""
    return keep_first(df, keys, order)


def clean_pings(raw: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The clean table of a set of raw pings, computed in one pass.

    Equal to what the cleaning stream stores for any split into batches in
    ingest order: one row per (truck_id, event_ts) among valid rows, the
    survivor being the earliest ingested copy.
    """
    deduped = keep_first(valid_rows(classify(raw)), CLEAN_KEY, CLEAN_SURVIVOR_ORDER)
    return deduped.withColumn(
        "_processed_at", processed_at if processed_at is not None else F.current_timestamp()
    )
