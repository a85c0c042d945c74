"""Report, reconciliation and dashboard queries over the fleet tables.

All are aggregates or ordered listings of tables the jobs maintain; the
listings that return the first k rows use a global top-k, which Spark runs as
a per-task top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import hour_start, local_wall_clock, seconds_between, utc_date, window_start
from telemetra.operators.ordering import global_row_number
from telemetra.operators.windows import region_lookup


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def percent(part, whole):
    """100 * part / whole rounded half up to one decimal as DECIMAL(26,1); NULL when whole is 0.

    Tenths are counted in whole numbers, so the value is rounded only once.
    """
    whole = F.nullif(whole, F.lit(0)).cast("decimal(20,0)")
    doubled = part.cast("decimal(20,0)") * F.lit(2000).cast("decimal(5,0)") + whole
    twice = whole * F.lit(2).cast("decimal(1,0)")
    tenths = (doubled - doubled % twice) / twice
    return (tenths.cast("decimal(24,0)") * F.lit("0.1").cast("decimal(2,1)")).cast("decimal(26,1)")


def window_summary(windows: DataFrame, minutes: int) -> DataFrame:
    """Row count and total pings of one window size; the total is 0 when there are no rows."""
    return windows.where(F.col("window_minutes") == F.lit(minutes)).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("pings"), F.lit(0)).cast("bigint").alias("pings"),
    ).select(F.lit(minutes).cast("int").alias("window_minutes"), "rows", "pings")


def rejects_by_reason(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def _judged(classified: DataFrame, **rejects_by: Column) -> DataFrame:
    """Group classified pings so that each clean ping is one group, and rejects by ``rejects_by`` alone."""
    valid = F.col("reason").isNull()
    return classified.groupBy(valid.alias("valid"), F.when(valid, F.col("truck_id")).alias("truck_id"), F.when(valid, F.col("ts")).alias("ts"),
                              *(F.when(~valid, column).alias(name) for name, column in rejects_by.items()))


def quarantine_rate(classified: DataFrame) -> DataFrame:
    """Clean and quarantined counts and the quarantined share of their sum, in percent, in one pass over the raw pings."""
    counts = _judged(classified).count().agg(
        F.count_if("valid").alias("clean"), F.coalesce(F.sum(F.when(~F.col("valid"), F.col("count"))), F.lit(0)).alias("quarantined"))
    return counts.select("clean", "quarantined", percent(F.col("quarantined"), F.col("clean") + F.col("quarantined")).alias("quarantine_pct"))


def quarantine_rate_by_hour(classified: DataFrame, ts: str = "_ingested_at") -> DataFrame:
    """Quarantine rate per UTC hour of ingestion, for every hour holding raw rows, in one pass over them.

    Of the copies of a ping the first ingested is the clean one; an hour with nothing but later copies has zeros.
    """
    hour = hour_start(ts)
    groups = _judged(classified, rejected_in=hour).agg(
        F.count(F.lit(1)).alias("rows"), F.min(hour).alias("first_hour"), F.collect_set(hour).alias("hours"))
    per_hour = groups.select("valid", "rows", "first_hour", F.explode("hours").alias("ingest_hour")).groupBy("ingest_hour").agg(
        F.count_if(F.col("valid") & (F.col("ingest_hour") == F.col("first_hour"))).alias("clean"),
        F.coalesce(F.sum(F.when(~F.col("valid"), F.col("rows"))), F.lit(0)).alias("quarantined"))
    return per_hour.select("ingest_hour", "clean", "quarantined",
                           percent(F.col("quarantined"), F.col("clean") + F.col("quarantined")).alias("quarantine_pct"))


def ingest_lag_by_hour(valid: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Valid pings per UTC ingest hour: how many, how many arrived late, and the largest lag."""
    lag = seconds_between("_ingested_at", "event_ts")
    return valid.groupBy(hour_start("_ingested_at").alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(lag > F.lit(late_seconds)).cast("bigint").alias("late_pings"),
        F.max(lag).alias("max_lag_seconds"),
    )


def ingest_lag_percentiles(valid: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate lag quantiles per UTC ingest day (Greenwald-Khanna sketches, mergeable per task).

    Rank error is at most ``1 / accuracy`` of the day's count.
    """
    lag = seconds_between("_ingested_at", "event_ts")
    agg = valid.groupBy(utc_date("_ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.percentile_approx(lag, list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("ingest_date", "pings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def fleet_counters(positions: DataFrame) -> DataFrame:
    return positions.agg(F.count(F.lit(1)).alias("trucks"),
                         F.count_if(F.col("in_geofence")).cast("bigint").alias("in_geofence"))


def geofence_breakdown(positions: DataFrame) -> DataFrame:
    return positions.groupBy("in_geofence").agg(F.count(F.lit(1)).alias("trucks"))


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count next to the number of distinct keys; equal when the key holds."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("keys"))


def window_reconciliation(windows: DataFrame, silver: DataFrame) -> DataFrame:
    """Per window size: region window rows, their summed pings and the clean row count."""
    per_size = windows.groupBy("window_minutes").agg(F.count(F.lit(1)).alias("rows"),
                                                     F.sum("pings").cast("bigint").alias("pings"))
    return per_size.crossJoin(count_rows(silver, "silver_rows"))


def flow_reconciliation(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, positions: DataFrame) -> DataFrame:
    """One row showing bronze = silver + quarantine + dropped duplicates, with keys and trucks."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("_source_file").alias("source_files"))
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"),
                   F.count_distinct("truck_id", "event_ts").alias("silver_keys"),
                   F.count_distinct("truck_id").alias("trucks"))
    q = count_rows(quarantine, "quarantine_rows")
    p = count_rows(positions, "positions")
    out = b.crossJoin(s).crossJoin(q).crossJoin(p)
    return out.select("bronze_rows", "source_files", "silver_rows", "silver_keys", "quarantine_rows",
                      (F.col("bronze_rows") - F.col("silver_rows") - F.col("quarantine_rows")).alias("duplicates"),
                      "positions", "trucks")


def flow_of_pings(classified: DataFrame) -> DataFrame:
    """:func:`flow_reconciliation` of the tables that classified raw pings lead to, in one pass over them."""
    valid = F.col("reason").isNull()
    truck, ts = (F.when(valid, F.col(c)) for c in ("truck_id", "ts"))
    counts = classified.agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("_source_file").alias("source_files"), F.count_distinct(truck, ts).alias("silver_rows"),
        F.count("reason").alias("quarantine_rows"), F.count_distinct(truck).alias("trucks"))
    return counts.select("bronze_rows", "source_files", "silver_rows", F.col("silver_rows").alias("silver_keys"), "quarantine_rows",
                         (F.col("bronze_rows") - F.col("silver_rows") - F.col("quarantine_rows")).alias("duplicates"), F.col("trucks").alias("positions"), "trucks")


def layer_counts_of_pings(classified: DataFrame, dim: DataFrame, minutes: int) -> DataFrame:
    """Row counts of the tables that classified raw pings lead to (layer, rows), in one pass over them.

    Copies of a ping are combined first, then each truck's pings of a window.
    """
    pings = _judged(classified).count()
    grouped = pings.groupBy("valid", "truck_id", window_start("ts", minutes).alias("window_start")).agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("keys"))
    valid = F.col("valid")
    counts = region_lookup(grouped, dim).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("bronze"), F.coalesce(F.sum(F.when(valid, F.col("keys"))), F.lit(0)).alias("silver"),
        F.coalesce(F.sum(F.when(~valid, F.col("rows"))), F.lit(0)).alias("quarantine"), F.count_distinct(F.when(valid, F.col("truck_id"))).alias("gold_truck_position"),
        F.count_distinct(F.when(valid, F.col("window_start")), F.when(valid, F.col("region"))).alias("gold_region_pings"))
    return counts.unpivot([], counts.columns, "layer", "rows")


def flow_by_file(classified: DataFrame, silver: DataFrame) -> DataFrame:
    """Per landed file: raw rows, quarantined, valid, kept as first delivery, and dropped."""
    f = "_source_file"
    raw = classified.groupBy(f).agg(F.count(F.lit(1)).alias("raw_rows"), F.count("reason").alias("quarantined"))
    kept = silver.groupBy(f).agg(F.count(F.lit(1)).alias("kept"))
    out = raw.withColumn("valid_rows", F.col("raw_rows") - F.col("quarantined")).join(kept, f, "left").fillna(0, ["kept"])
    return out.select(f, "raw_rows", "quarantined", "valid_rows", "kept", (F.col("valid_rows") - F.col("kept")).alias("dropped"))


def layer_counts(tables: Mapping[str, DataFrame], label: str = "layer") -> DataFrame:
    """One labelled row count per table, stacked."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def active_window_size(windows: DataFrame) -> DataFrame:
    """The size of the most recently written window row; on a tie the smaller size wins."""
    return windows.orderBy(F.col("updated_at").desc_nulls_last(), F.col("window_minutes").asc()).limit(1).select("window_minutes")


def active_window_series(windows: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Rows of the active size with local window starts.

    The active size is a one-row top-1 broadcast into a semi join.
    """
    active = F.broadcast(active_window_size(windows))
    return windows.join(active, "window_minutes", "left_semi").select(
        local_wall_clock("window_start", tz).alias("window_start"), "region", "pings")


def pings_by_local_start(series: DataFrame) -> DataFrame:
    """Pings per local window start and region; windows sharing a local label add up."""
    return series.groupBy("window_start", "region").agg(F.sum("pings").cast("bigint").alias("pings"))


def fleet_listing(positions: DataFrame) -> DataFrame:
    """Positions numbered by region (NULL first), then truck id.

    Trucks are numbered within ranges of that order, so no task holds them all.
    """
    order = [F.col("region").asc_nulls_first(), F.col("truck_id").asc()]
    return global_row_number(positions, order, "pos").select(
        "pos", "truck_id", "region", "driver", "make", "latitude", "longitude", "in_geofence")


def geofence_first(positions: DataFrame, k: int) -> DataFrame:
    """The first k trucks: inside the box first, then outside, then unflagged; then by id."""
    order = [F.col("in_geofence").desc_nulls_last(), F.col("truck_id").asc()]
    top = positions.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "truck_id", "in_geofence", "region")


def recent_windows(windows: DataFrame, minutes: int | None = None, k: int | None = None) -> DataFrame:
    """Windows newest first, then by region; optionally one size and the first k."""
    if minutes is not None:
        windows = windows.where(F.col("window_minutes") == F.lit(minutes))
    order = [F.col("window_start").desc(), F.col("region").asc()]
    if k is None:
        ranked = global_row_number(windows, order, "rank").withColumn("rank", F.col("rank").cast("int"))
    else:
        top = windows.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "window_start", "window_end", "region", "pings", "trucks")


def positions_local_time(positions: DataFrame, tz: str = "America/New_York") -> DataFrame:
    return positions.select("truck_id", "driver", "region", "home_depot", "make", "model",
                            local_wall_clock("event_ts", tz).alias("last_ping_et"),
                            "latitude", "longitude", "in_geofence")


def rescued_field_counts(raw: DataFrame) -> DataFrame:
    """Top-level field names of the rescued JSON objects, with row counts and first ingest time."""
    keys = F.array_distinct(F.json_object_keys("_rescued_data"))
    fields = raw.where(F.col("_rescued_data").isNotNull()).select(F.explode(keys).alias("field"), "_ingested_at")
    return fields.groupBy("field").agg(F.count(F.lit(1)).alias("rows"), F.min("_ingested_at").alias("first_ingested_at"))


def conflicting_keys(valid: DataFrame, keys: Sequence[str] = ("truck_id", "event_ts"),
                     survivor_order: Sequence[str] = ("_ingested_at", "_source_file", "latitude", "longitude")) -> DataFrame:
    """Keys delivered with at least two distinct coordinate pairs, and the pair the clean table kept.

    Two grouped aggregates, each combined before its shuffle: first per
    (key, coordinates), then per key. The kept pair is the clean survivor, so
    no join back to the clean table is needed.
    """
    keys = list(keys)
    per_pair = valid.groupBy(*keys, "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*[F.col(c) for c in survivor_order])).alias("_first"))
    per_key = per_pair.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.min("_first").alias("_kept"))
    return per_key.where(F.col("variants") >= 2).select(
        *keys, "copies", "variants", F.col("_kept.latitude").alias("kept_latitude"),
        F.col("_kept.longitude").alias("kept_longitude"))


def positions_without_details(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Trucks with clean pings but no dimension row, with their ping count and last ping time.

    Pings are combined per truck first; the anti join then sees one row per truck.
    """
    per_truck = silver.groupBy("truck_id").agg(F.count(F.lit(1)).alias("pings"), F.max("event_ts").alias("last_event_ts"))
    return per_truck.join(dim.select("truck_id"), "truck_id", "left_anti")
